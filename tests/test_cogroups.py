"""Co-grouped results against a brute-force grouping of the same rows in Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from eventflow.plans import attendance as A
from eventflow.plans import bank as B
from eventflow.sources.tables import read_table


def _bag(items):
    return Counter(tuple(x) for x in items)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_employee_contacts_equal_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    att = read_table(spark, base, "attendance").collect()
    contacts = read_table(spark, base, "staff_contacts").collect()
    want = defaultdict(lambda: (Counter(), Counter()))
    for r in att:
        want[r.emp_id][0][(r.name, r.dept_no, r.dept, r.day)] += 1
    for r in contacts:
        want[r.emp_id][1][(r.phone, r.city)] += 1
    got = {r.emp_id: (_bag(r.dep_data), _bag(r.loc_data))
           for r in A.employee_contacts_cogroup_query(spark, base).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_defaulters_equal_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cards = read_table(spark, base, "card_statements").collect()
    points = Counter()
    for r in cards:
        short = 10 * r.payment_cleared < 7 * r.spent
        maxed = r.spent == r.max_limit
        points[(r.customer_id, f"{r.first_name} {r.last_name}")] += (
            int(short) + int(maxed and r.payment_cleared < r.spent) + int(maxed and short))
    want = defaultdict(lambda: (Counter(), Counter()))
    for (cid, name), p in points.items():
        if p > 0:
            want[cid][0][(name, p)] += 1
    for r in B.loan_defaulters_query(spark, base).collect():
        want[r.customer_id][1][(r.name, r.missed)] += 1
    got = {r.customer_id: (_bag(r.card_defaulter), _bag(r.loan_defaulter))
           for r in B.all_defaulters_query(spark, base).collect()}
    assert got == dict(want)
