"""Plan checks: batch jobs stay in the JVM, never form cross products, and push filters into the scan."""

from __future__ import annotations

import pytest

from eventflow.plans import attendance as A
from eventflow.plans import bank as B
from eventflow.plans import games as G
from eventflow.plans import relay as RL
from eventflow.plans import retail as R
from eventflow.plans import staff as S

BATCH_QUERIES = [
    A.attendance_by_name_query, A.attendance_by_dept_name_query, A.attendance_two_depts_query,
    A.regular_employees_query, A.attendance_excluding_ids_query, A.names_by_length_query,
    A.employee_contacts_cogroup_query, A.attendance_top_names_query, A.dept_rosters_query,
    B.card_statement_points_query, B.card_defaulters_query, B.loan_late_flags_query,
    B.medical_loan_defaulters_query, B.personal_loan_months_query, B.personal_loan_longest_gap_query,
    B.personal_loan_defaulters_query, B.loan_defaulters_query, B.all_defaulters_query,
    S.payroll_by_employee_query, S.even_salaries_typed_query, S.payroll_mean_salary_query,
    S.contacts_by_first_field_query,
    R.sales_parse_validate_query, R.sales_profit_query, R.store_profit_tumbling_query,
    R.store_profit_sliding_query, R.category_units_session_query, R.category_units_every_n_query,
    G.battle_parse_validate_query, G.battle_points_query, G.weapon_skill_sessions_query,
    G.player_scores_query, G.team_scores_query, G.player_weapon_mean_points_query, G.game_scores_query,
    RL.payload_lines_query, RL.relay_payloads_query,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_plan_is_jvm_only_and_has_no_cross_product(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in CROSS_NODES), plan


@pytest.mark.parametrize("query,pushed", [
    (A.attendance_by_name_query, "EqualTo(dept,Accounts)"),
    (A.attendance_two_depts_query, "In(dept, [Accounts,HR])"),
])
def test_filters_reach_the_scan(spark, tiny, query, pushed):
    plan = _plan(query(spark, tiny))
    assert "PushedFilters" in plan and pushed in plan.replace("'", ""), plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(A.attendance_by_name_query(spark, tiny))
    assert "ReadSchema: struct<name:string,dept:string>" in plan, plan
