"""Payroll and contact jobs against SQL, the typed filter and the empty mean."""

from __future__ import annotations

import math
import os

import pytest

from compare import assert_same
from eventflow.plans import staff as S
from eventflow.sources.tables import PAYROLL

CASES = [
    (S.payroll_by_employee_query, S.PAYROLL_BY_EMPLOYEE_SQL),
    (S.even_salaries_typed_query, S.EVEN_SALARIES_SQL),
    (S.payroll_mean_salary_query, S.PAYROLL_MEAN_SALARY_SQL),
    (S.payroll_mean_by_employee_query, S.PAYROLL_MEAN_BY_EMPLOYEE_SQL),
    (S.contacts_by_first_field_query, S.CONTACTS_BY_FIRST_FIELD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, base), sql, base)


def test_mean_example_and_empty(spark):
    # Made-up payroll rows for the test.
    rows = [("N", "E1", s) for s in (15, 5, 7, 7, 9, 23, 13, 5)]
    got = S.payroll_mean_salary(spark.createDataFrame(rows, PAYROLL)).first()
    assert got.mean_salary == 10.5 and got.n_records == 8
    empty = S.payroll_mean_salary(spark.createDataFrame([], PAYROLL)).first()
    assert math.isnan(empty.mean_salary) and empty.n_records == 0


def test_even_salaries_refuses_non_integer_columns(spark):
    text = spark.createDataFrame([("N", "E1", "2")], "name string, emp_id string, salary string")
    with pytest.raises(TypeError):
        S.even_salaries_typed(text)
    floating = spark.createDataFrame([("N", "E1", 2.0)], "name string, emp_id string, salary double")
    with pytest.raises(TypeError):
        S.even_salaries_typed(floating)
    ints = spark.createDataFrame([("N", "E1", v) for v in (1, 2, 3, 0, -4, 2)], PAYROLL)
    assert sorted(r.salary for r in S.even_salaries_typed(ints).collect()) == [-4, 0, 2, 2]


def test_contacts_keep_nulls_and_carriage_returns(spark):
    # Made-up contact rows for the test.
    df = spark.createDataFrame([("E1", "555", "Pune\r"), ("E1", None, "Delhi"), ("E2", "556", None)],
                               "emp_id string, phone string, city string")
    got = sorted(((r.emp_id, tuple(r.rest)) for r in S.contacts_by_first_field(df).collect()), key=repr)
    assert got == sorted([("E1", ("555", "Pune\r")), ("E1", (None, "Delhi")), ("E2", ("556", None))], key=repr)
