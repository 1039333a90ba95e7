"""Bank defaulters: card statements scored for short payment, loans for late or missed installments.

A customer is keyed by ``customer_id`` and ``name`` (first name, one space,
last name, exactly as stored), so one id under two spellings is two keys.
Loan kinds are compared after removing edge white space from ``loan_type``.
Every aggregate here is a single hash aggregation with partial results
combined before the shuffle; no customer's rows are ever gathered in one
place except as the bounded per-month counts of ``personal_loan_months``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import py_str_literal, strip_edges
from eventflow.operators import relational as rel
from eventflow.operators.calendar import longest_missing_run, month_bit
from eventflow.sources import exports, sinks
from eventflow.sources.tables import CARD_STATEMENTS, LOAN_PAYMENTS, read_table

MEDICAL, PERSONAL = "Medical Loan", "Personal Loan"
# Late medical installments from which a customer is reported.
MEDICAL_MIN_LATE = 3
# Personal loan thresholds as the job applies them: report more than 4
# missed installments, else a run of more than 2 missed months.
MAX_MISSED, MAX_GAP = 4, 2
# The thresholds of the written rule: 4 or more missed, or 2 in a row.
WRITTEN_MAX_MISSED, WRITTEN_MAX_GAP = 3, 1
MONTHS_PER_YEAR = 12


def customer_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def statement_points() -> Column:
    """Defaulter points of one card statement: 0, 1 or 3.

    +1 when less than 70% of the amount spent was cleared, +1 when the limit
    was reached and anything is unpaid, +1 more when the limit was reached
    and less than 70% was cleared. The 70% test is ``10 * cleared < 7 * spent``
    in integers, so no rounding enters.
    """
    short = F.lit(10) * F.col("payment_cleared") < F.lit(7) * F.col("spent")
    maxed = F.col("spent") == F.col("max_limit")
    return (F.when(short, 1).otherwise(0)
            + F.when(maxed & (F.col("payment_cleared") < F.col("spent")), 1).otherwise(0)
            + F.when(maxed & short, 1).otherwise(0)).cast("int")


def card_statement_points(cards: DataFrame) -> DataFrame:
    """Every statement with its defaulter points."""
    return cards.select("customer_id", "first_name", "last_name", "max_limit", "spent", "payment_cleared",
                        statement_points().alias("points"))


def card_defaulters(cards: DataFrame) -> DataFrame:
    """Customers whose statement points add up to more than 0."""
    scored = cards.select("customer_id", customer_name().alias("name"), statement_points().alias("points"))
    return (scored.groupBy("customer_id", "name").agg(F.sum("points").cast("long").alias("points"))
            .where(F.col("points") > 0))


def loans_of_kind(loans: DataFrame, kind: str) -> DataFrame:
    return loans.where(strip_edges("loan_type") == kind)


def loan_late_flags(loans: DataFrame) -> DataFrame:
    """Each medical installment with ``late`` = 1 when paid strictly after its due date."""
    medical = loans_of_kind(loans, MEDICAL)
    return medical.select("customer_id", "loan_id", "due_date", "payment_date",
                          (F.col("payment_date") > F.col("due_date")).cast("int").alias("late"))


def medical_loan_defaulters(loans: DataFrame, min_late: int = MEDICAL_MIN_LATE) -> DataFrame:
    """Customers with at least ``min_late`` late medical installments over all their medical loans."""
    medical = loans_of_kind(loans, MEDICAL)
    late = F.count_if(F.col("payment_date") > F.col("due_date")).cast("long")
    return (medical.groupBy("customer_id", customer_name().alias("name")).agg(late.alias("missed"))
            .where(F.col("missed") >= min_late))


def _personal(loans: DataFrame) -> DataFrame:
    return loans_of_kind(loans, PERSONAL).select(
        "customer_id", customer_name().alias("name"), F.month("payment_date").alias("month"))


def personal_loan_months(loans: DataFrame) -> DataFrame:
    """Per customer, the month of each personal installment payment, sorted, repeats kept."""
    listed = rel.sorted_values_with_repeats(_personal(loans), ["customer_id", "name"], "month", "months")
    return listed.select("customer_id", "name", "months", F.size("months").cast("long").alias("n_payments"))


def _payment_summary(loans: DataFrame) -> DataFrame:
    """Per customer: payment rows and the set of months paid, as a bit set."""
    return (_personal(loans).groupBy("customer_id", "name")
            .agg(F.count(F.lit(1)).alias("n"), F.bit_or(month_bit(F.col("month"))).alias("mask")))


def personal_loan_longest_gap(loans: DataFrame) -> DataFrame:
    """Longest run of months in 1..12 without a personal installment payment."""
    summary = _payment_summary(loans)
    return summary.select("customer_id", "name",
                          longest_missing_run(F.col("mask"), MONTHS_PER_YEAR).cast("int").alias("longest_gap"))


def personal_loan_defaulters(loans: DataFrame, max_missed: int = MAX_MISSED, max_gap: int = MAX_GAP) -> DataFrame:
    """Customers missing too many installments, or too long a run of months.

    ``missed`` is ``12 - rows`` when that exceeds ``max_missed``; otherwise
    the longest run of unpaid months when it exceeds ``max_gap``; otherwise
    the customer is not reported. Rows are counted, not distinct months.
    """
    summary = _payment_summary(loans)
    missed = F.lit(MONTHS_PER_YEAR) - F.col("n")
    gap = longest_missing_run(F.col("mask"), MONTHS_PER_YEAR)
    result = F.when(missed > max_missed, missed).when(gap > max_gap, gap)
    return (summary.select("customer_id", "name", result.cast("long").alias("missed"))
            .where(F.col("missed").isNotNull()))


def loan_defaulters(loans: DataFrame, min_late: int = MEDICAL_MIN_LATE, max_missed: int = MAX_MISSED,
                    max_gap: int = MAX_GAP) -> DataFrame:
    """Medical and personal defaulters side by side; a customer may appear once per kind.

    Both findings come from one scan and one aggregation per customer:
    late medical installments, personal payment rows and the set of personal
    payment months are gathered together, then each customer yields up to
    two rows.
    """
    kind = strip_edges("loan_type")
    medical, personal = kind == MEDICAL, kind == PERSONAL
    summary = (loans.where(medical | personal)
               .groupBy("customer_id", customer_name().alias("name"))
               .agg(F.count_if(medical & (F.col("payment_date") > F.col("due_date"))).alias("late"),
                    F.count_if(personal).alias("n"),
                    F.bit_or(F.when(personal, month_bit(F.month("payment_date")))).alias("mask")))
    missed = F.lit(MONTHS_PER_YEAR) - F.col("n")
    gap = longest_missing_run(F.col("mask"), MONTHS_PER_YEAR)
    personal_missed = F.when(F.col("n") > 0, F.when(missed > max_missed, missed).when(gap > max_gap, gap))
    findings = F.array(
        F.struct(F.lit("medical").alias("kind"),
                 F.when(F.col("late") >= min_late, F.col("late")).cast("long").alias("missed")),
        F.struct(F.lit("personal").alias("kind"), personal_missed.cast("long").alias("missed")))
    return (summary.select("customer_id", "name", F.inline(findings))
            .where(F.col("missed").isNotNull())
            .select("kind", "customer_id", "name", "missed"))


def all_defaulters(cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Per customer id, card findings and loan findings as two lists; either may be empty."""
    grouped = rel.cogroup({
        "card_defaulter": (card_defaulters(cards), ["name", "points"]),
        "loan_defaulter": (loan_defaulters(loans), ["name", "missed"]),
    }, "customer_id")
    return grouped.select("customer_id", F.array_sort("card_defaulter").alias("card_defaulter"),
                          F.array_sort("loan_defaulter").alias("loan_defaulter"))


# ---------------------------------------------------------------------------
# Report lines and the job over the exports.

def card_defaulter_lines(defaulters: DataFrame) -> Column:
    return F.format_string("%s, %s, %d fraud_points", "customer_id", "name", "points")


def loan_defaulter_lines(defaulters: DataFrame) -> Column:
    return F.format_string("%s, %s, %d missed", "customer_id", "name", "missed")


def _pairs_text(arr: str, value: str) -> Column:
    items = F.transform(F.col(arr), lambda x: F.concat(
        F.lit("("), py_str_literal(x["name"]), F.lit(", "), x[value].cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def all_defaulter_lines() -> Column:
    """``('ID', {'card_defaulter': [...], 'loan_defaulter': [...]})`` per customer."""
    return F.concat(F.lit("("), py_str_literal(F.col("customer_id")), F.lit(", {'card_defaulter': "),
                    _pairs_text("card_defaulter", "points"), F.lit(", 'loan_defaulter': "),
                    _pairs_text("loan_defaulter", "missed"), F.lit("})"))


def read_card_export(spark: SparkSession, pattern: str) -> DataFrame:
    """Card statements export: one header line, then comma-separated rows."""
    return exports.read_export(spark, pattern, CARD_STATEMENTS, header=True)


def read_loan_export(spark: SparkSession, pattern: str) -> DataFrame:
    """Loan payments export: one header line, then comma-separated rows."""
    return exports.read_export(spark, pattern, LOAN_PAYMENTS, header=True)


def bank_defaulters_job(spark: SparkSession, cards_pattern: str, loans_pattern: str, output: str) -> DataFrame:
    """Read both exports and write the per-customer defaulter findings as text lines.

    Card and loan reports are written under ``output/card_defaulters``,
    ``output/loan_defaulters/kind=medical``, ``output/loan_defaulters/kind=personal``
    and ``output/both``.
    """
    cards = read_card_export(spark, cards_pattern)
    loans = read_loan_export(spark, loans_pattern)
    cd = card_defaulters(cards)
    ld = loan_defaulters(loans)
    sinks.write_lines(cd, card_defaulter_lines(cd), f"{output}/card_defaulters")
    sinks.write_lines_by_tag(ld.withColumn("line", loan_defaulter_lines(ld)), "kind", "line",
                             f"{output}/loan_defaulters")
    both = all_defaulters(cards, loans)
    sinks.write_lines(both, all_defaulter_lines(), f"{output}/both")
    return both


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Card and loan defaulters.")
    parser.add_argument("--cards", required=True)
    parser.add_argument("--loans", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("bank-defaulters").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    bank_defaulters_job(spark, args.cards, args.loans, args.output)


# ---------------------------------------------------------------------------
# Queries over the tables of a data folder.

def card_statement_points_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_statement_points(read_table(spark, base_dir, "card_statements"))


def card_defaulters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_defaulters(read_table(spark, base_dir, "card_statements"))


def loan_late_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_late_flags(read_table(spark, base_dir, "loan_payments"))


def medical_loan_defaulters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return medical_loan_defaulters(read_table(spark, base_dir, "loan_payments"))


def personal_loan_months_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_loan_months(read_table(spark, base_dir, "loan_payments"))


def personal_loan_longest_gap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_loan_longest_gap(read_table(spark, base_dir, "loan_payments"))


def personal_loan_defaulters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_loan_defaulters(read_table(spark, base_dir, "loan_payments"))


def personal_loan_defaulters_written_rule_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_loan_defaulters(read_table(spark, base_dir, "loan_payments"),
                                    WRITTEN_MAX_MISSED, WRITTEN_MAX_GAP)


def loan_defaulters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_defaulters(read_table(spark, base_dir, "loan_payments"))


def all_defaulters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_defaulters(read_table(spark, base_dir, "card_statements"),
                          read_table(spark, base_dir, "loan_payments"))


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs.

_POINTS_SQL = """CAST((CASE WHEN 10 * payment_cleared < 7 * spent THEN 1 ELSE 0 END)
 + (CASE WHEN spent = max_limit AND payment_cleared < spent THEN 1 ELSE 0 END)
 + (CASE WHEN spent = max_limit AND 10 * payment_cleared < 7 * spent THEN 1 ELSE 0 END) AS INTEGER)"""

_KIND_SQL = "trim(loan_type, ' ' || chr(9) || chr(13) || chr(10))"

CARD_STATEMENT_POINTS_SQL = f"""
SELECT customer_id, first_name, last_name, max_limit, spent, payment_cleared, {_POINTS_SQL} AS points
FROM card_statements
"""

CARD_DEFAULTERS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name, CAST(sum({_POINTS_SQL}) AS BIGINT) AS points
FROM card_statements GROUP BY 1, 2 HAVING sum({_POINTS_SQL}) > 0
"""

LOAN_LATE_FLAGS_SQL = f"""
SELECT customer_id, loan_id, due_date, payment_date,
       CAST(CASE WHEN payment_date > due_date THEN 1 ELSE 0 END AS INTEGER) AS late
FROM loan_payments WHERE {_KIND_SQL} = 'Medical Loan'
"""

MEDICAL_LOAN_DEFAULTERS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name,
       CAST(count(*) FILTER (WHERE payment_date > due_date) AS BIGINT) AS missed
FROM loan_payments WHERE {_KIND_SQL} = 'Medical Loan'
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE payment_date > due_date) >= 3
"""

PERSONAL_LOAN_MONTHS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name,
       list_sort(list(CAST(month(payment_date) AS INTEGER))) AS months, CAST(count(*) AS BIGINT) AS n_payments
FROM loan_payments WHERE {_KIND_SQL} = 'Personal Loan' GROUP BY 1, 2
"""

_PERSONAL_SUMMARY_SQL = f"""
WITH p AS (SELECT customer_id, first_name || ' ' || last_name AS name, month(payment_date) AS m
           FROM loan_payments WHERE {_KIND_SQL} = 'Personal Loan'),
d AS (SELECT customer_id, name, m,
             m - lag(m) OVER (PARTITION BY customer_id, name ORDER BY m) - 1 AS inner_gap FROM p),
s AS (SELECT customer_id, name, count(*) AS n,
             greatest(min(m) - 1, 12 - max(m), coalesce(max(inner_gap), 0)) AS gap
      FROM d GROUP BY customer_id, name)
"""

PERSONAL_LOAN_LONGEST_GAP_SQL = _PERSONAL_SUMMARY_SQL + """
SELECT customer_id, name, CAST(gap AS INTEGER) AS longest_gap FROM s
"""


def personal_loan_defaulters_sql(max_missed: int, max_gap: int) -> str:
    return _PERSONAL_SUMMARY_SQL + f"""
SELECT customer_id, name, CAST(CASE WHEN 12 - n > {max_missed} THEN 12 - n ELSE gap END AS BIGINT) AS missed
FROM s WHERE 12 - n > {max_missed} OR gap > {max_gap}
"""


PERSONAL_LOAN_DEFAULTERS_SQL = personal_loan_defaulters_sql(MAX_MISSED, MAX_GAP)
PERSONAL_LOAN_DEFAULTERS_WRITTEN_RULE_SQL = personal_loan_defaulters_sql(WRITTEN_MAX_MISSED, WRITTEN_MAX_GAP)

LOAN_DEFAULTERS_SQL = f"""
SELECT 'medical' AS kind, customer_id, name, missed FROM ({MEDICAL_LOAN_DEFAULTERS_SQL})
UNION ALL
SELECT 'personal' AS kind, customer_id, name, missed FROM ({PERSONAL_LOAN_DEFAULTERS_SQL})
"""
