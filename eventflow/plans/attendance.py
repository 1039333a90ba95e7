"""Attendance reports: counts per employee name and department, rosters and routing.

Department and name values are compared exactly as stored (case, edge spaces
and Unicode all matter) and every attendance row counts, repeats included.
Each report is a ``DataFrame -> DataFrame`` function; the ``*_query``
functions read the tables of a data folder, and the ``*_report`` functions
read comma-separated exports and write text lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import format_pair, strip_trailing
from eventflow.operators import relational as rel
from eventflow.sources import exports, sinks
from eventflow.sources.tables import ATTENDANCE, read_table

ACCOUNTS = "Accounts"
HR = "HR"
# Attendance count above which an employee is reported as regular.
REGULAR_MIN_DAYS = 30
# Name length bounds (characters, inclusive) of the exclusion report.
NAME_MIN_CHARS, NAME_MAX_CHARS = 3, 10
# Routing of names by length: at most this many characters is short.
SHORT_NAME_MAX_CHARS = 4
SHORT_TAG, LONG_TAG, MARKER_TAG = "Short_Names", "Long_Names", "Names_A"


def attendance_by_name(attendance: DataFrame, dept: str = ACCOUNTS) -> DataFrame:
    """Rows of one department counted per name; namesakes add up."""
    kept = attendance.where(F.col("dept") == dept)
    return rel.count_per_key(kept, ["name"], "days")


def attendance_by_dept_name(attendance: DataFrame, dept: str = ACCOUNTS) -> DataFrame:
    """Per-name counts of one department, with the department as part of the key."""
    return attendance_by_name(attendance, dept).select(F.lit(dept).alias("dept"), "name", "days")


def attendance_two_depts(attendance: DataFrame, depts: tuple[str, ...] = (ACCOUNTS, HR)) -> DataFrame:
    """Counts per (dept, name) for several departments in one aggregation."""
    kept = attendance.where(F.col("dept").isin(*depts))
    return rel.count_per_key(kept, ["dept", "name"], "days")


def regular_employees(attendance: DataFrame, min_days: int = REGULAR_MIN_DAYS) -> DataFrame:
    """Accounts and HR employees with strictly more than ``min_days`` records."""
    counts = attendance_two_depts(attendance).where(F.col("days") > min_days)
    label = F.concat_ws(", ", F.col("dept"), F.col("name"), F.col("days").cast("string"),
                        F.lit("Regular employee"))
    return counts.select("dept", "name", "days", label.alias("label"))


def attendance_excluding_ids(attendance: DataFrame, excluded: DataFrame,
                             min_chars: int = NAME_MIN_CHARS, max_chars: int = NAME_MAX_CHARS) -> DataFrame:
    """Accounts counts per (emp_id, name) for names of 3-10 characters, minus listed ids.

    List entries lose trailing white space (CR, LF, tabs, spaces) before the
    match; attendance ids are matched as stored.
    """
    listed = excluded.select(strip_trailing("emp_id").alias("emp_id"))
    kept = rel.filter_length(attendance.where(F.col("dept") == ACCOUNTS), "name", min_chars, max_chars)
    kept = rel.exclude_listed(kept, listed, "emp_id")
    return rel.count_per_key(kept, ["emp_id", "name"], "days")


def names_by_length(attendance: DataFrame, cutoff: int = SHORT_NAME_MAX_CHARS,
                    marker: str | None = "A") -> DataFrame:
    """Tag every row's name short or long by length, and also by a leading marker.

    ``marker=None`` leaves the marker output empty.
    """
    n = F.char_length(F.col("name"))
    rules = [(SHORT_TAG, n <= cutoff), (LONG_TAG, n > cutoff)]
    if marker is not None:
        rules.append((MARKER_TAG, F.col("name").startswith(marker)))
    return rel.route_tagged(attendance.select("name"), rules).select("tag", "name")


def employee_contacts_cogroup(attendance: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per emp_id, all its attendance rows and all its contact rows, as two lists."""
    grouped = rel.cogroup({
        "dep_data": (attendance, ["name", "dept_no", "dept", "day"]),
        "loc_data": (contacts, ["phone", "city"]),
    }, "emp_id")
    return grouped.select("emp_id", "dep_data", "loc_data")


def attendance_top_names(attendance: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with most Accounts records; ties broken by name."""
    counts = attendance_by_name(attendance)
    return rel.top_k(counts, [F.col("days").desc(), F.col("name").asc()], k).select("rank", "name", "days")


def dept_rosters(attendance: DataFrame) -> DataFrame:
    """Department value (as stored) to its sorted distinct employee ids.

    Repeated (department, id) pairs are removed first, spread over all tasks, so the
    task that builds a department's list receives each id once.
    """
    return (attendance.select("dept", "emp_id").distinct().groupBy("dept").agg(F.array_sort(F.collect_set("emp_id")).alias("emp_ids"))
            .select("dept", "emp_ids", F.size("emp_ids").cast("long").alias("n_ids")))


# ---------------------------------------------------------------------------
# Jobs over comma-separated exports.

def attendance_by_name_report(spark: SparkSession, export_pattern: str, output: str) -> DataFrame:
    """Read the header-less attendance export, count Accounts rows per name, write lines."""
    attendance = exports.read_export(spark, export_pattern, ATTENDANCE)
    counts = attendance_by_name(attendance)
    sinks.write_lines(counts, format_pair("name", "days"), output)
    return counts


def attendance_by_dept_name_report(spark: SparkSession, export_pattern: str, output: str) -> DataFrame:
    """As above with ``('Accounts,NAME', DAYS)`` lines."""
    counts = attendance_by_dept_name(exports.read_export(spark, export_pattern, ATTENDANCE))
    sinks.write_lines(counts, format_pair(F.concat(F.col("dept"), F.lit(","), F.col("name")), "days"), output)
    return counts


def attendance_report_job(spark: SparkSession, input_pattern: str, output: str) -> DataFrame:
    """Submitted job: Accounts counts per name from every file matching ``input_pattern``.

    Writes text shards of ``('Accounts, NAME', DAYS)`` lines to ``output``,
    which must not exist yet: a rerun is given a new output location and no
    earlier output is ever deleted. Returns the rows it wrote.
    """
    attendance = exports.read_export(spark, input_pattern, ATTENDANCE)
    result = attendance_by_name(attendance).select(
        F.concat(F.lit(f"{ACCOUNTS}, "), F.col("name")).alias("label"), "days")
    sinks.write_lines(result, format_pair("label", "days"), output)
    return result


def regular_employees_report(attendance: DataFrame, output: str) -> None:
    """Write each department's regular-employee lines to its own folder."""
    sinks.write_lines_by_tag(regular_employees(attendance), "dept", "label", output)


def names_by_length_report(attendance: DataFrame, output: str) -> None:
    """Write each tag's names to its own folder."""
    sinks.write_lines_by_tag(names_by_length(attendance), "tag", "name", output)


def attendance_excluding_ids_report(attendance: DataFrame, excluded: DataFrame, output: str) -> DataFrame:
    """Write ``('EMP_ID NAME', DAYS)`` lines of the exclusion report."""
    counts = attendance_excluding_ids(attendance, excluded)
    sinks.write_lines(counts, format_pair(F.concat_ws(" ", "emp_id", "name"), "days"), output)
    return counts


def main(argv: list[str] | None = None) -> None:
    """``spark-submit eventflow/plans/attendance.py --input PATTERN --output DIR``."""
    parser = argparse.ArgumentParser(description="Count Accounts attendance records per name.")
    parser.add_argument("--input", required=True, help="attendance export file or pattern")
    parser.add_argument("--output", required=True, help="output folder for the text shards")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("attendance-report").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    attendance_report_job(spark, args.input, args.output)


# ---------------------------------------------------------------------------
# Queries over the tables of a data folder.

def attendance_by_name_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_by_name(read_table(spark, base_dir, "attendance"))


def attendance_by_dept_name_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_by_dept_name(read_table(spark, base_dir, "attendance"))


def attendance_two_depts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_two_depts(read_table(spark, base_dir, "attendance"))


def regular_employees_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return regular_employees(read_table(spark, base_dir, "attendance"))


def attendance_excluding_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_excluding_ids(read_table(spark, base_dir, "attendance"),
                                    read_table(spark, base_dir, "excluded_staff"))


def names_by_length_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return names_by_length(read_table(spark, base_dir, "attendance"))


def employee_contacts_cogroup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_contacts_cogroup(read_table(spark, base_dir, "attendance"),
                                     read_table(spark, base_dir, "staff_contacts"))


def attendance_top_names_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_top_names(read_table(spark, base_dir, "attendance"))


def dept_rosters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dept_rosters(read_table(spark, base_dir, "attendance"))


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs, used to
# check the jobs.

ATTENDANCE_BY_NAME_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS days
FROM attendance WHERE dept = 'Accounts' GROUP BY name
"""

ATTENDANCE_BY_DEPT_NAME_SQL = """
SELECT 'Accounts' AS dept, name, CAST(count(*) AS BIGINT) AS days
FROM attendance WHERE dept = 'Accounts' GROUP BY name
"""

ATTENDANCE_TWO_DEPTS_SQL = """
SELECT dept, name, CAST(count(*) AS BIGINT) AS days
FROM attendance WHERE dept IN ('Accounts', 'HR') GROUP BY dept, name
"""

REGULAR_EMPLOYEES_SQL = """
SELECT dept, name, days, dept || ', ' || name || ', ' || CAST(days AS VARCHAR) || ', Regular employee' AS label
FROM (SELECT dept, name, CAST(count(*) AS BIGINT) AS days
      FROM attendance WHERE dept IN ('Accounts', 'HR') GROUP BY dept, name)
WHERE days > 30
"""

ATTENDANCE_EXCLUDING_IDS_SQL = """
SELECT emp_id, name, CAST(count(*) AS BIGINT) AS days
FROM attendance
WHERE dept = 'Accounts' AND length(name) BETWEEN 3 AND 10
  AND emp_id NOT IN (SELECT rtrim(emp_id, ' ' || chr(9) || chr(13) || chr(10))
                     FROM excluded_staff WHERE emp_id IS NOT NULL)
GROUP BY emp_id, name
"""

NAMES_BY_LENGTH_SQL = """
SELECT CASE WHEN length(name) <= 4 THEN 'Short_Names' ELSE 'Long_Names' END AS tag, name FROM attendance
UNION ALL
SELECT 'Names_A' AS tag, name FROM attendance WHERE starts_with(name, 'A')
"""

ATTENDANCE_TOP_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY days DESC, name ASC) AS INTEGER) AS rank, name, days
FROM (SELECT name, CAST(count(*) AS BIGINT) AS days FROM attendance WHERE dept = 'Accounts' GROUP BY name)
ORDER BY days DESC, name ASC
LIMIT 20
"""

DEPT_ROSTERS_SQL = """
SELECT dept, list_sort(list(DISTINCT emp_id)) AS emp_ids, CAST(count(DISTINCT emp_id) AS BIGINT) AS n_ids
FROM attendance GROUP BY dept
"""

ATTENDANCE_REPORT_JOB_SQL = """
SELECT 'Accounts, ' || name AS label, CAST(count(*) AS BIGINT) AS days
FROM attendance WHERE dept = 'Accounts' GROUP BY name
"""
