"""Attendance reports against SQL, on the regular and the irregular tables, plus boundary cases."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from eventflow.plans import attendance as A
from eventflow.sources.tables import ATTENDANCE, EXCLUDED_STAFF

CASES = [
    (A.attendance_by_name_query, A.ATTENDANCE_BY_NAME_SQL),
    (A.attendance_by_dept_name_query, A.ATTENDANCE_BY_DEPT_NAME_SQL),
    (A.attendance_two_depts_query, A.ATTENDANCE_TWO_DEPTS_SQL),
    (A.regular_employees_query, A.REGULAR_EMPLOYEES_SQL),
    (A.attendance_excluding_ids_query, A.ATTENDANCE_EXCLUDING_IDS_SQL),
    (A.names_by_length_query, A.NAMES_BY_LENGTH_SQL),
    (A.attendance_top_names_query, A.ATTENDANCE_TOP_NAMES_SQL),
    (A.dept_rosters_query, A.DEPT_ROSTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, base), sql, base)


def _rows(spark, rows):
    # Made-up attendance rows for the test.
    return spark.createDataFrame(rows, ATTENDANCE)


DAY = datetime.date(2025, 1, 1)


def test_regular_keeps_31_drops_30(spark):
    rows = [("E1", "Ana", 10, "Accounts", DAY)] * 31 + [("E2", "Bo", 20, "HR", DAY)] * 30
    got = A.regular_employees(_rows(spark, rows)).collect()
    assert [(r.dept, r.name, r.days, r.label) for r in got] == [
        ("Accounts", "Ana", 31, "Accounts, Ana, 31, Regular employee")]


def test_exact_matching_of_dept_and_name(spark):
    rows = [("E1", "Ana", 10, "Accounts", DAY), ("E1", "Ana ", 10, "Accounts", None),
            ("E2", "Ana", 10, " Accounts", DAY), ("E3", "Ana", None, "accounts", DAY),
            ("E4", "Ana", 10, "Accounts", DAY)]
    got = {(r.name, r.days) for r in A.attendance_by_name(_rows(spark, rows)).collect()}
    assert got == {("Ana", 2), ("Ana ", 1)}


def test_excluding_ids_bounds_and_list_cleaning(spark):
    rows = [("E1", "Al", 10, "Accounts", DAY), ("E2", "Ali", 10, "Accounts", DAY),
            ("E3", "Abcdefghij", 10, "Accounts", DAY), ("E4", "Abcdefghijk", 10, "Accounts", DAY),
            ("E5", "Bob", 10, "Accounts", DAY), ("E6", "Cy z", 10, "Accounts", DAY)]
    listed = spark.createDataFrame([("E5\r",), ("E5 ",), ("E9",)], EXCLUDED_STAFF)
    got = {(r.emp_id, r.name) for r in A.attendance_excluding_ids(_rows(spark, rows), listed).collect()}
    assert got == {("E2", "Ali"), ("E3", "Abcdefghij"), ("E6", "Cy z")}
    empty = spark.createDataFrame([], EXCLUDED_STAFF)
    assert A.attendance_excluding_ids(_rows(spark, rows), empty).count() == 4


def test_names_by_length_routes_every_row(spark):
    rows = [("E1", "Anna", 10, "HR", DAY), ("E2", "Annabel", 10, "HR", DAY), ("E3", "anna", 10, "HR", DAY),
            ("E2", "Annabel", 10, "HR", DAY)]
    got = sorted(tuple(r) for r in A.names_by_length(_rows(spark, rows)).collect())
    assert got == sorted([("Short_Names", "Anna"), ("Names_A", "Anna"), ("Long_Names", "Annabel"),
                          ("Names_A", "Annabel"), ("Short_Names", "anna"), ("Long_Names", "Annabel"),
                          ("Names_A", "Annabel")])
    assert A.names_by_length(_rows(spark, rows), marker=None).where("tag = 'Names_A'").count() == 0


def test_cogroup_lists_add_up(spark, sf001):
    from eventflow.sources.tables import read_table
    att, contacts = read_table(spark, sf001, "attendance"), read_table(spark, sf001, "staff_contacts")
    grouped = A.employee_contacts_cogroup(att, contacts)
    sizes = grouped.agg(F.sum(F.size("dep_data")), F.sum(F.size("loc_data")), F.count("*"),
                        F.count_distinct("emp_id")).first()
    assert sizes[0] == att.count() and sizes[1] == contacts.count()
    assert sizes[2] == sizes[3]
    ids = att.select("emp_id").union(contacts.select("emp_id")).distinct().count()
    assert sizes[2] == ids


def test_top_names_tie_break(spark):
    rows = [("E1", "Bo", 10, "Accounts", DAY)] * 2 + [("E2", "Al", 10, "Accounts", DAY)] * 2 + [
        ("E3", "Cy", 10, "Accounts", DAY)]
    got = [tuple(r) for r in A.attendance_top_names(_rows(spark, rows), k=2).collect()]
    assert got == [(1, "Al", 2), (2, "Bo", 2)]


def test_report_job_round_trip(spark, tiny, tmp_path):
    from eventflow.sources.exports import write_export
    from eventflow.sources.tables import read_table
    export = str(tmp_path / "export")
    write_export(read_table(spark, tiny, "attendance"), export)
    out = str(tmp_path / "report")
    result = A.attendance_report_job(spark, f"{export}/*.csv", out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    expected = sorted(f"('{r.label}', {r.days})" if "'" not in r.label else f'("{r.label}", {r.days})'
                      for r in result.collect())
    assert lines == expected
    assert_same(result, A.ATTENDANCE_REPORT_JOB_SQL, tiny)
    with pytest.raises(Exception):
        A.attendance_report_job(spark, f"{export}/*.csv", out)
    assert spark.read.text(out).count() == len(lines)


def test_report_lines_quote_like_python(spark):
    from eventflow.functions import format_pair
    # Made-up names for the test, with quotes, escapes and control characters.
    names = ["Marco", "O'Neil", 'say "hi"', "back\\slash", "tab\there", "bell\x07", "nul\x00end", "del\x7f",
             "both ' and \"", "Zoë-Ådne"]
    df = spark.createDataFrame([(n, 31) for n in names], "name string, days long")
    got = [r[0] for r in df.select(format_pair("name", "days")).collect()]
    assert got == [str((n, 31)) for n in names]


def test_per_department_folders(spark, tiny, tmp_path):
    from eventflow.sources.tables import read_table
    out = str(tmp_path / "regular")
    att = read_table(spark, tiny, "attendance")
    A.regular_employees_report(att, out)
    written = spark.read.text(out)
    assert set(written.columns) == {"value", "dept"}
    assert written.count() == A.regular_employees(att).count()


def test_export_reader_handles_crlf_and_padding(spark, tmp_path):
    from eventflow.sources.exports import read_export
    from eventflow.sources.tables import CARD_STATEMENTS
    # Made-up export lines for the test, with CRLF endings, padded numbers and dates, and a quote character.
    path = tmp_path / "att.csv"
    path.write_bytes(b"0001AB,Ana, 10,Accounts,1-3-2025 \r\n0002CD, O'Neil ,,Accounts,\r\n0003EF,Bo,20,HR, 12-11-2025")
    rows = read_export(spark, str(path), ATTENDANCE).orderBy("emp_id").collect()
    assert [tuple(r) for r in rows] == [
        ("0001AB", "Ana", 10, "Accounts", datetime.date(2025, 3, 1)),
        ("0002CD", " O'Neil ", None, "Accounts", None),
        ("0003EF", "Bo", 20, "HR", datetime.date(2025, 11, 12))]
    counts = {r.name: r.days for r in A.attendance_by_name(read_export(spark, str(path), ATTENDANCE)).collect()}
    assert counts == {"Ana": 1, " O'Neil ": 1}
    cards = tmp_path / "cards.csv"
    cards.write_bytes(b"customer_id,first_name,last_name,relationship_id,card_type,max_limit,spent,"
                      b"cash_withdrawn,payment_cleared,payment_date\r\n"
                      b"CT1,Ann,Lee,R_1, Gold,500,500,,349,30-1-2025\r\n")
    card = read_export(spark, str(cards), CARD_STATEMENTS, header=True).first()
    assert (card.card_type, card.spent, card.cash_withdrawn, card.payment_cleared) == (" Gold", 500, None, 349)


def test_report_writers_line_shapes(spark, tiny, tmp_path):
    from eventflow.sources.exports import write_export
    from eventflow.sources.tables import read_table
    export = str(tmp_path / "export")
    att = read_table(spark, tiny, "attendance")
    write_export(att, export)
    by_name = A.attendance_by_name_report(spark, f"{export}/*.csv", str(tmp_path / "by_name"))
    lines = {r.value for r in spark.read.text(str(tmp_path / "by_name")).collect()}
    assert lines == {str((r.name, r.days)) for r in by_name.collect()}
    by_dept = A.attendance_by_dept_name_report(spark, f"{export}/*.csv", str(tmp_path / "by_dept"))
    lines = {r.value for r in spark.read.text(str(tmp_path / "by_dept")).collect()}
    assert lines == {str((f"{r.dept},{r.name}", r.days)) for r in by_dept.collect()}
    excluded = read_table(spark, tiny, "excluded_staff")
    counts = A.attendance_excluding_ids_report(att, excluded, str(tmp_path / "excl"))
    lines = {r.value for r in spark.read.text(str(tmp_path / "excl")).collect()}
    assert lines == {str((f"{r.emp_id} {r.name}", r.days)) for r in counts.collect()}
