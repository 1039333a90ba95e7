"""Event-time windows, sessions and count-based panes on tables.

Tumbling and sliding windows are Spark's own ``window`` grouping, which is a
hash aggregation with partial sums before the shuffle.

Sessions and count panes need an order within a key. Ordering a whole key in
one task breaks down when a single key holds a large share of the rows, so
both are computed in time buckets: every (key, bucket) is ordered on its own,
in parallel, and only a small per-bucket summary is ordered per key to stitch
the buckets together. The result is exact for any bucket width; the width
only trades parallelism against the size of the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of the time buckets used to split hot keys (seconds). A
# (key, bucket) is ordered in one task, so the width should keep the busiest
# key's rows per bucket within what a task sorts comfortably (tens of millions);
# narrower buckets only add up to two summary rows each.
DEFAULT_BUCKET_SECONDS = 300


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def _window_sums(df: DataFrame, keys: Sequence[str], win: Column, sums: Mapping[str, Column],
                 unique_rows: bool) -> DataFrame:
    if unique_rows:
        # Repeated rows (redelivered copies) are dropped inside the shuffle on
        # (key, window) that the sums need anyway.
        rows = df.select("*", win.alias("w"))
        rows = rows.repartition(*keys, "w").dropDuplicates()
        grouped = rows.groupBy(*keys, "w")
    else:
        grouped = df.groupBy(*keys, win.alias("w"))
    return (grouped.agg(*[F.sum(v).alias(k) for k, v in sums.items()])
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *sums.keys()))


def tumbling_window_sum(df: DataFrame, keys: Sequence[str], ts: str, seconds: int,
                        sums: Mapping[str, Column], unique_rows: bool = False) -> DataFrame:
    """Sums per key in epoch-aligned windows ``[start, start + seconds)``.

    With ``unique_rows`` repeated input rows count once.
    """
    return _window_sums(df, keys, F.window(F.col(ts), f"{seconds} seconds"), sums, unique_rows)


def sliding_window_sum(df: DataFrame, keys: Sequence[str], ts: str, seconds: int, every: int,
                       sums: Mapping[str, Column], unique_rows: bool = False) -> DataFrame:
    """Sums per key in windows ``[start, start + seconds)`` for every start that is a multiple of ``every``.

    With ``unique_rows`` repeated input rows count once. Where windows consist of whole
    slices of ``every`` seconds, rows are summed per slice first and only those sums are
    copied into each window.
    """
    if seconds % every == 0:
        slices = tumbling_window_sum(df, keys, ts, every, sums, unique_rows).drop("window_end")
        whole = _window_sums(slices, keys, F.window("window_start", f"{seconds} seconds", f"{every} seconds"),
                             {k: F.col(k) for k in sums}, False)
        return whole.select(*[F.col(c).cast(slices.schema[c].dataType) if c in sums else c for c in whole.columns])
    return _window_sums(df, keys, F.window(F.col(ts), f"{seconds} seconds", f"{every} seconds"), sums,
                        unique_rows)


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
               sums: Mapping[str, Column], count_name: str = "n_events",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, unique_by: str | None = None) -> DataFrame:
    """Gap sessions per key: rows less than ``gap`` apart share a session.

    A session spans ``[first ts, last ts + gap)``; rows exactly ``gap`` apart
    start a new one. Returns the keys, ``session_start``, ``session_end``, the
    row count and the requested sums per session.

    Rows are sessionized per (key, time bucket) in parallel. Only the first
    and last session of each bucket can continue into a neighbouring bucket,
    so just those (at most two per bucket) are ordered per key and merged.
    The others keep their bucket as a further key (null for the first and
    last ones), so one pass serves both and a hot key stays spread over buckets.

    With ``unique_by`` (a row id such as a message id), repeated rows count
    once; they are dropped inside the (key, bucket) shuffle.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    bucket_us = int(bucket_seconds) * 1_000_000
    measure_names = list(sums)
    rows = df.select(*keys, _micros(ts).alias("_t"), *([unique_by] if unique_by else []),
                     *[v.alias(k) for k, v in sums.items()])
    rows = rows.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    if unique_by:
        rows = rows.repartition(*keys, "_b").dropDuplicates().drop(unique_by)

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(in_bucket)) >= F.lit(gap_us), F.lit(True))
    rows = rows.withColumn("_new", starts.cast("int"))
    rows = rows.withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    local = (rows.groupBy(*keys, "_b", "_local")
             .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias(count_name),
                  *[F.sum(m).alias(m) for m in measure_names]))
    n_local = F.max("_local").over(Window.partitionBy(*keys, "_b"))
    is_edge = (F.col("_local") == 1) | (F.col("_local") == n_local)
    local = local.withColumn("_inner", F.when(~is_edge, F.col("_b")))

    in_order = Window.partitionBy(*keys, "_inner").orderBy("_first")
    starts = F.coalesce((F.col("_first") - F.lag("_last").over(in_order)) >= F.lit(gap_us), F.lit(True))
    local = local.withColumn("_new", starts.cast("int"))
    local = local.withColumn("_gid", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = (local.groupBy(*keys, "_inner", "_gid")
                .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                     F.sum(count_name).alias(count_name), *[F.sum(m).alias(m) for m in measure_names]))
    return sessions.select(
        *keys,
        F.timestamp_micros(F.col("_first")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        F.col(count_name).cast("long").alias(count_name),
        *measure_names)


def number_in_order(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                    running: Mapping[str, Column] | None = None,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS, unique_rows: bool = False) -> DataFrame:
    """Number each key's rows 1, 2, ... in order of (ts, tiebreak) as column ``pos``.

    For each entry of ``running`` a column of the same name holds the running
    total up to and including the row. Rows are numbered within (key, time
    bucket) in parallel; each bucket's offset comes from a per-key running
    total over the small table of bucket counts. With ``unique_rows``
    repeated rows are numbered once; they are dropped inside the (key,
    bucket) shuffle that the numbering needs anyway.
    """
    running = dict(running or {})
    bucket_us = int(bucket_seconds) * 1_000_000
    rows = df.withColumn("_b", F.floor(_micros(ts) / F.lit(bucket_us)))
    if unique_rows:
        rows = rows.repartition(*keys, "_b").dropDuplicates()
    for name, value in running.items():
        rows = rows.withColumn(f"_v_{name}", value)

    counts = rows.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in running])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in running])

    joined = rows.join(offsets, on=[*keys, "_b"], how="inner")
    local = Window.partitionBy(*keys, "_b").orderBy(ts, tiebreak)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("pos", F.col("_off") + F.row_number().over(local))
    for n in running:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto))
    drop = ["_b", "_off", *[f"_v_{n}" for n in running], *[f"_o_{n}" for n in running]]
    return out.drop(*drop)


def count_panes_discarding(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, n: int,
                           sums: Mapping[str, Column],
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS, unique_rows: bool = False) -> DataFrame:
    """One pane per complete run of ``n`` consecutive rows of a key.

    Pane ``k`` holds rows ``n*k - n + 1 .. n*k`` in (ts, tiebreak) order and
    reports the sums over those rows only, plus ``closed_at``, the ts of its
    last row. A final incomplete run emits nothing.
    """
    numbered = number_in_order(df.select(*keys, ts, tiebreak, *[v.alias(k) for k, v in sums.items()]),
                               keys, ts, tiebreak, bucket_seconds=bucket_seconds, unique_rows=unique_rows)
    numbered = numbered.withColumn("pane_index", F.floor((F.col("pos") - 1) / F.lit(n)).cast("long") + 1)
    panes = (numbered.groupBy(*keys, "pane_index")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.sum(k).alias(k) for k in sums],
                  F.max_by(F.col(ts), F.col("pos")).alias("closed_at")))
    return panes.where(F.col("_rows") == n).select(*keys, "pane_index", *sums.keys(), "closed_at")


def count_panes_accumulating(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, n: int,
                             totals: Mapping[str, Column],
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS, unique_rows: bool = False) -> DataFrame:
    """After every ``n``-th row of a key, the running totals so far.

    Pane ``k`` is emitted at row ``n*k`` with the totals over rows 1..n*k and
    ``closed_at``, that row's ts. Rows after the last multiple of ``n`` are
    pending and emit nothing.
    """
    numbered = number_in_order(df.select(*keys, ts, tiebreak, *[v.alias(f"_in_{k}") for k, v in totals.items()]),
                               keys, ts, tiebreak,
                               running={k: F.col(f"_in_{k}") for k in totals},
                               bucket_seconds=bucket_seconds, unique_rows=unique_rows)
    return (numbered.where(F.col("pos") % F.lit(n) == 0)
            .select(*keys, (F.col("pos") / F.lit(n)).cast("long").alias("pane_index"),
                    *totals.keys(), F.col(ts).alias("closed_at")))
