"""Month arithmetic for payment schedules within one calendar year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bit(month: Column) -> Column:
    """Bit ``month - 1`` set: OR-ing these over rows gives the set of months seen."""
    return F.call_function("shiftleft", F.lit(1), month - 1)


def longest_missing_run(mask: Column, months: int = 12) -> Column:
    """Longest run of consecutive months 1..``months`` absent from a month bit set.

    For a non-empty set this equals the largest of ``first - 1``,
    ``months - last`` and ``next - previous - 1`` over the sorted months; a
    repeated month never raises it. Working on the set keeps the per-key
    state to one integer, combined before any shuffle.
    """
    def step(acc, m):
        present = F.call_function("shiftright", mask, m - 1).bitwiseAND(F.lit(1)) == 1
        run = F.when(present, F.lit(0)).otherwise(acc["run"] + 1)
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(months)), zero, step, lambda acc: acc["best"])
