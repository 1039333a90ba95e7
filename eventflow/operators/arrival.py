"""Running values over the order in which rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("publish_ts", "message_id")


def with_latest_before(df: DataFrame, value: str, name: str, bucket_seconds: int = 60) -> DataFrame:
    """Add the largest ``value`` among all rows that arrived earlier; null for the first.

    Rows arrive in the order (publish_ts, message_id). No task orders the whole
    table: rows are ordered within buckets of arrival time, and only one row per
    bucket takes part in the running maximum over buckets. The result does not
    depend on the bucket width.
    """
    rows = df.withColumn("_bucket", F.floor(F.unix_micros("publish_ts") / (1_000_000 * bucket_seconds)))
    so_far = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_bucket").agg(F.max(value).alias("_most"))
              .select("_bucket", F.max("_most").over(so_far).alias("_before")))
    within = Window.partitionBy("_bucket").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(before, "_bucket")
            .withColumn(name, F.greatest("_before", F.max(value).over(within))).drop("_bucket", "_before"))
