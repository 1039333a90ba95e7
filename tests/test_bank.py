"""Bank defaulters against SQL and the scoring rules' boundary cases."""

from __future__ import annotations

import datetime
import os

import pytest

from compare import assert_same
from eventflow.plans import bank as B
from eventflow.sources.tables import CARD_STATEMENTS, LOAN_PAYMENTS

CASES = [
    (B.card_statement_points_query, B.CARD_STATEMENT_POINTS_SQL),
    (B.card_defaulters_query, B.CARD_DEFAULTERS_SQL),
    (B.loan_late_flags_query, B.LOAN_LATE_FLAGS_SQL),
    (B.medical_loan_defaulters_query, B.MEDICAL_LOAN_DEFAULTERS_SQL),
    (B.personal_loan_months_query, B.PERSONAL_LOAN_MONTHS_SQL),
    (B.personal_loan_longest_gap_query, B.PERSONAL_LOAN_LONGEST_GAP_SQL),
    (B.personal_loan_defaulters_query, B.PERSONAL_LOAN_DEFAULTERS_SQL),
    (B.personal_loan_defaulters_written_rule_query, B.PERSONAL_LOAN_DEFAULTERS_WRITTEN_RULE_SQL),
    (B.loan_defaulters_query, B.LOAN_DEFAULTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, base), sql, base)


def _cards(spark, rows):
    # Made-up card statements for the test.
    full = [(f"CT{i}", "Ann", "Lee", "R_1", "Gold", lim, spent, 0, cleared, datetime.date(2025, 1, 1))
            for i, (lim, spent, cleared) in enumerate(rows)]
    return spark.createDataFrame(full, CARD_STATEMENTS)


def test_card_points_table(spark):
    table = [(500, 490, 101, 1), (500, 400, 280, 0), (500, 400, 279, 1), (500, 500, 500, 0),
             (500, 500, 350, 1), (500, 500, 349, 3), (500, 600, 599, 0)]
    got = B.card_statement_points(_cards(spark, [t[:3] for t in table])).orderBy("customer_id").collect()
    by_id = {r.customer_id: r.points for r in got}
    assert [by_id[f"CT{i}"] for i in range(len(table))] == [t[3] for t in table]


def _loans(spark, kind, months, customer="CT1", late=False):
    # Made-up installment payments for the test.
    rows = []
    for i, m in enumerate(months):
        due = datetime.date(2025, m, 10)
        paid = datetime.date(2025, m, 12 if late else 10)
        rows.append((customer, "Ann", "Lee", "Salaried", f"LN_{i}", kind, due, 100, paid))
    return spark.createDataFrame(rows, LOAN_PAYMENTS)


PERSONAL_TABLE = [
    (list(range(1, 13)), None, None),
    ([1, 5, 6, 7, 8, 9, 10, 11, 12], 3, 3),
    ([4, 5, 6, 7, 8, 9, 10, 11, 12], 3, 3),
    ([1, 2, 3, 4, 5, 6, 7, 8, 9], 3, 3),
    ([1, 4, 5, 6, 7, 8, 9, 10, 11, 12], None, 2),
    ([1, 3, 5, 7, 9, 10, 11, 12], None, 4),
    ([1, 3, 5, 7, 9, 11, 12], 5, 5),
    ([1, 1, 3, 3, 5, 7, 9, 11, 12], None, None),
]


@pytest.mark.parametrize("months,code_rule,written_rule", PERSONAL_TABLE)
def test_personal_loan_rules(spark, months, code_rule, written_rule):
    loans = _loans(spark, " Personal Loan ", months)
    got = [r.missed for r in B.personal_loan_defaulters(loans).collect()]
    assert got == ([] if code_rule is None else [code_rule])
    got = [r.missed for r in B.personal_loan_defaulters(loans, B.WRITTEN_MAX_MISSED, B.WRITTEN_MAX_GAP).collect()]
    assert got == ([] if written_rule is None else [written_rule])


def test_longest_gap_and_months(spark):
    loans = _loans(spark, "Personal Loan", [4, 5, 6, 7, 8, 9, 10, 11, 12, 12])
    assert B.personal_loan_longest_gap(loans).first().longest_gap == 3
    row = B.personal_loan_months(loans).first()
    assert row.months == [4, 5, 6, 7, 8, 9, 10, 11, 12, 12] and row.n_payments == 10


def test_medical_two_late_not_reported_three_reported(spark):
    assert B.medical_loan_defaulters(_loans(spark, "Medical Loan", [1, 2], late=True)).count() == 0
    got = B.medical_loan_defaulters(_loans(spark, "Medical Loan", [1, 2, 3], late=True)).collect()
    assert [(r.customer_id, r.name, r.missed) for r in got] == [("CT1", "Ann Lee", 3)]
    on_time = _loans(spark, "Medical Loan", [1, 2, 3, 4])
    assert B.medical_loan_defaulters(on_time).count() == 0
    assert {r.late for r in B.loan_late_flags(on_time).collect()} == {0}


def test_all_defaulters_is_a_union(spark):
    cards = _cards(spark, [(500, 500, 349)])
    loans = _loans(spark, "Medical Loan", [1, 2, 3], customer="CT9", late=True)
    got = {r.customer_id: (len(r.card_defaulter), len(r.loan_defaulter))
           for r in B.all_defaulters(cards, loans).collect()}
    assert got == {"CT0": (1, 0), "CT9": (0, 1)}


def test_bank_job_over_exports(spark, tiny, tmp_path):
    from eventflow.sources.exports import write_export
    from eventflow.sources.tables import read_table
    cards, loans = str(tmp_path / "cards"), str(tmp_path / "loans")
    write_export(read_table(spark, tiny, "card_statements"), cards, header=True)
    write_export(read_table(spark, tiny, "loan_payments"), loans, header=True)
    out = str(tmp_path / "out")
    B.bank_defaulters_job(spark, f"{cards}/*.csv", f"{loans}/*.csv", out)
    expected = B.all_defaulters_query(spark, tiny).count()
    assert spark.read.text(f"{out}/both").count() == expected
    assert spark.read.text(f"{out}/card_defaulters").count() == B.card_defaulters_query(spark, tiny).count()
    line = spark.read.text(f"{out}/card_defaulters").first().value
    assert line.endswith(" fraud_points")
    loans = spark.read.text(f"{out}/loan_defaulters").collect()
    got = {(r.kind, r.value) for r in loans}
    want = {(r.kind, f"{r.customer_id}, {r.name}, {r.missed} missed") for r in B.loan_defaulters_query(spark, tiny).collect()}
    assert got == want and len(loans) == len(want)
