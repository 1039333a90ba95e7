"""Payroll and contact-list jobs: salary totals and means, typed filters, keyed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import strip_edges
from eventflow.operators import relational as rel
from eventflow.operators.aggregates import Mean, aggregate_per_key
from eventflow.sources.tables import read_table, table_path


def payroll_by_employee(payroll: DataFrame) -> DataFrame:
    """Total salary per (emp_id, name) as stored, corrections included.

    The key is a record of two fields; grouping on both columns gives the
    same partitioning a composite record key would.
    """
    return rel.sum_per_key(payroll, ["emp_id", "name"], F.col("salary"), "total_salary").select(
        "emp_id", "name", F.col("total_salary").cast("long").alias("total_salary"))


def even_salaries_typed(payroll: DataFrame) -> DataFrame:
    """Payroll records with an even salary; a non-integer salary column is refused."""
    return rel.filter_even(payroll, "salary").select("name", "emp_id", "salary")


def payroll_mean_salary(payroll: DataFrame) -> DataFrame:
    """Mean salary over all records (NaN when there are none) and the record count."""
    return rel.mean_global(payroll, "salary", "mean_salary", "n_records")


def payroll_mean_by_employee(payroll: DataFrame) -> DataFrame:
    """Mean salary of each employee, computed by the user-defined mean."""
    return aggregate_per_key(payroll, ["emp_id"], ["salary"], Mean("salary", "mean_salary"))


def contacts_by_first_field(contacts: DataFrame) -> DataFrame:
    """Each contact record keyed by its first field, the rest kept as a list in file order."""
    return rel.key_by_first_field(contacts, ["emp_id", "phone", "city"], rest="rest")


def _facts(table: DataFrame, present: bool, **values: Column) -> DataFrame:
    """(emp_id, kind, value) rows of one export: one for each given value, and one for the record itself."""
    emp_id = strip_edges("emp_id")
    facts = F.array(F.struct(F.lit("record" if present else "excluded").alias("kind"), F.lit("").alias("value")),
                    *[F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value")) for kind, value in values.items()])
    return table.select(emp_id.alias("emp_id"), F.inline(facts)).where((F.col("emp_id") != "") & F.col("value").isNotNull())


def _text(column: str) -> Column:
    """A text without edge white space, null if nothing is left."""
    return F.nullif(strip_edges(column), F.lit(""))


def employee_master(attendance: DataFrame, payroll: DataFrame, contacts: DataFrame, excluded: DataFrame) -> DataFrame:
    """One record per employee id of the attendance, payroll and contact exports.

    The most frequent spelling gives name and department, the smallest of equally
    frequent ones. All exports are turned into counted (id, kind, value) facts first, so
    the exports are shuffled once and an id with very many rows arrives as a few counts.
    """
    facts = (_facts(attendance, True, name=_text("name"), dept=_text("dept"), day=F.col("day"))
             .unionByName(_facts(payroll, True, name=_text("name"), salary=F.col("salary")))
             .unionByName(_facts(contacts, True, phone=_text("phone"), city=_text("city")))
             .unionByName(_facts(excluded, False)))
    counted = facts.groupBy("emp_id", "kind", "value").agg(F.count("*").alias("n"))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    def most_frequent(kind: str) -> Column:
        return F.min(of(kind, F.struct(-F.col("n"), "value")))["value"].alias(kind)

    def listed(kind: str, name: str) -> Column:
        return F.array_sort(F.collect_list(of(kind, F.col("value")))).alias(name)

    return (counted.groupBy("emp_id").agg(
        most_frequent("name"), most_frequent("dept"), F.count(of("day", F.col("value"))).alias("days_present"),
        F.sum(of("salary", F.col("value").cast("long") * F.col("n"))).alias("total_salary"),
        listed("phone", "phones"), listed("city", "cities"), F.max(F.col("kind") == "excluded").alias("excluded"),
        F.max(F.col("kind") == "record").alias("known")).where("known").drop("known"))


def payroll_by_employee_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payroll_by_employee(read_table(spark, base_dir, "payroll"))


def even_salaries_typed_query(spark: SparkSession, base_dir: str) -> DataFrame:
    # The stored types count here, so no schema is declared.
    return even_salaries_typed(spark.read.parquet(table_path(base_dir, "payroll")))


def payroll_mean_salary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payroll_mean_salary(read_table(spark, base_dir, "payroll"))


def payroll_mean_by_employee_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payroll_mean_by_employee(read_table(spark, base_dir, "payroll"))


def contacts_by_first_field_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return contacts_by_first_field(read_table(spark, base_dir, "staff_contacts"))


def employee_master_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_master(*(read_table(spark, base_dir, name)
                             for name in ("attendance", "payroll", "staff_contacts", "excluded_staff")))


PAYROLL_BY_EMPLOYEE_SQL = """
SELECT emp_id, name, CAST(sum(salary) AS BIGINT) AS total_salary FROM payroll GROUP BY emp_id, name
"""

EVEN_SALARIES_SQL = """
SELECT name, emp_id, salary FROM payroll WHERE salary % 2 = 0
"""

PAYROLL_MEAN_SALARY_SQL = """
SELECT coalesce(avg(CAST(salary AS DOUBLE)), CAST('NaN' AS DOUBLE)) AS mean_salary,
       CAST(count(*) AS BIGINT) AS n_records
FROM payroll
"""

PAYROLL_MEAN_BY_EMPLOYEE_SQL = """
SELECT emp_id, coalesce(avg(CAST(salary AS DOUBLE)), CAST('NaN' AS DOUBLE)) AS mean_salary FROM payroll GROUP BY emp_id
"""

CONTACTS_BY_FIRST_FIELD_SQL = """
SELECT emp_id, [phone, city] AS rest FROM staff_contacts
"""

_EDGES = "' ' || chr(9) || chr(13) || chr(10)"

EMPLOYEE_MASTER_SQL = f"""
WITH a AS (SELECT trim(emp_id, {_EDGES}) AS emp_id, nullif(trim(name, {_EDGES}), '') AS name,
                  nullif(trim(dept, {_EDGES}), '') AS dept, day FROM attendance),
p AS (SELECT trim(emp_id, {_EDGES}) AS emp_id, nullif(trim(name, {_EDGES}), '') AS name, salary FROM payroll),
c AS (SELECT trim(emp_id, {_EDGES}) AS emp_id, nullif(trim(phone, {_EDGES}), '') AS phone,
             nullif(trim(city, {_EDGES}), '') AS city FROM staff_contacts),
ids AS (SELECT emp_id FROM a UNION SELECT emp_id FROM p UNION SELECT emp_id FROM c),
names AS (SELECT DISTINCT ON (emp_id) emp_id, name FROM
          (SELECT emp_id, name, count(*) AS n FROM (SELECT emp_id, name FROM a UNION ALL SELECT emp_id, name FROM p)
           WHERE name IS NOT NULL GROUP BY ALL) ORDER BY emp_id, n DESC, name),
depts AS (SELECT DISTINCT ON (emp_id) emp_id, dept FROM
          (SELECT emp_id, dept, count(*) AS n FROM a WHERE dept IS NOT NULL GROUP BY ALL) ORDER BY emp_id, n DESC, dept)
SELECT emp_id, name, dept, (SELECT count(DISTINCT day) FROM a WHERE a.emp_id = ids.emp_id) AS days_present,
       (SELECT CAST(sum(salary) AS BIGINT) FROM p WHERE p.emp_id = ids.emp_id) AS total_salary,
       coalesce((SELECT list_sort(list(DISTINCT phone)) FROM c WHERE c.emp_id = ids.emp_id AND phone IS NOT NULL), []) AS phones,
       coalesce((SELECT list_sort(list(DISTINCT city)) FROM c WHERE c.emp_id = ids.emp_id AND city IS NOT NULL), []) AS cities,
       emp_id IN (SELECT trim(emp_id, {_EDGES}) FROM excluded_staff) AS excluded
FROM ids LEFT JOIN names USING (emp_id) LEFT JOIN depts USING (emp_id) WHERE emp_id <> ''
"""
