"""Stream sources, exactly-once batch sinks and end-of-input draining.

Sources: message envelopes (``message_id``, ``publish_ts``, ``payload``)
arriving as Parquet files in a folder; on a cluster the same jobs read a
message bus through ``readStream.format(...)`` with the same projection.

Sinks: every attempt at a micro-batch is written to a new folder
``batch_id=N/attempt=T`` (T grows with time). A re-run of the same batch
after a failure writes another attempt and nothing is deleted; readers take,
per batch, only the latest attempt, so a replay never duplicates rows. An
attempt whose write job failed leaves no visible files (Spark commits files
only when the job succeeds).

Draining: Spark's windowed aggregations in append mode emit a window only
once it has closed and keep the still-open ones in the checkpointed state
store. When a bounded input has been fully read, ``open_state`` reads that
state back (Spark's state data source) so the job can write the remaining
results once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.tables import MESSAGES

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: T.StructType = MESSAGES) -> DataFrame:
    """Stream of message envelopes from Parquet files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each message id, however late a message or its copy arrives.

    Without a watermark on the messages the state store keeps one small row per message for good.
    Under one it forgets old messages, and whatever arrives behind the watermark is dropped.
    """
    return messages.dropDuplicates(["message_id", "publish_ts"])


def _attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt at a micro-batch into a new folder under ``path``."""
    df.write.mode("errorifexists").parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={_attempt()}")


def latest_attempts(df: DataFrame) -> DataFrame:
    """Keep, for every batch, only the rows of its latest attempt."""
    latest = df.groupBy(BATCH_COLUMN).agg(F.max(ATTEMPT_COLUMN).alias("_latest"))
    kept = df.join(latest, on=BATCH_COLUMN).where(F.col(ATTEMPT_COLUMN) == F.col("_latest"))
    return kept.drop("_latest", ATTEMPT_COLUMN)


def batch_writer(targets: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing each target's view of the batch to its folder.

    The batch is persisted while it feeds several targets, so it is computed
    once per micro-batch.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        many = len(targets) > 1
        if many:
            df.persist()
        try:
            for path, view in targets:
                write_batch(view(df), path, batch_id)
        finally:
            if many:
                df.unpersist()
    return write


def _with_batch_columns(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()),
                         T.StructField(ATTEMPT_COLUMN, T.StringType())])


def read_batches_with_id(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far by a batch sink, one attempt per batch, with the batch column.

    A sink that nothing has been written to yet is empty.
    """
    fields = _with_batch_columns(schema)
    try:
        rows = spark.read.schema(fields).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], fields)
    return latest_attempts(rows)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far by a batch sink (without the batch column)."""
    return read_batches_with_id(spark, path, schema).drop(BATCH_COLUMN)


def latest_batch(spark: SparkSession, path: str) -> int | None:
    """Id of the last batch written to a batch sink, also when it had no rows; None before the first."""
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files.agg(F.max(BATCH_COLUMN)).first()[0]


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of one batch (its latest attempt); fails when the batch was never written."""
    one = spark.read.schema(T.StructType([*schema.fields, T.StructField(ATTEMPT_COLUMN, T.StringType())]))
    rows = one.parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    latest = rows.agg(F.max(ATTEMPT_COLUMN)).first()[0]
    return rows.where(F.col(ATTEMPT_COLUMN) == latest).drop(ATTEMPT_COLUMN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = BATCH_COLUMN) -> DataFrame:
    """The most recent row per key, for sinks that receive running updates."""
    others = [c for c in df.columns if c not in keys and c != version]
    latest = F.max_by(F.struct(*others), F.col(version)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def run_to_end(query: StreamingQuery, timeout_seconds: float = 600) -> None:
    """Wait for an ``availableNow`` query to finish its input; raise if it failed."""
    finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()


def state_operator_id(spark: SparkSession, checkpoint: str, operator_name: str) -> int:
    """Id of the stateful operator of a query whose name contains ``operator_name``."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.lower("operatorName").contains(operator_name.lower())).select("operatorId").collect()
    if not rows:
        raise ValueError(f"no stateful operator like {operator_name!r} in {checkpoint}")
    return int(rows[0]["operatorId"])


def open_state(spark: SparkSession, checkpoint: str, operator_name: str) -> DataFrame:
    """The state (``key`` and ``value`` structs) an operator holds after the last committed batch."""
    op = state_operator_id(spark, checkpoint, operator_name)
    return spark.read.format("statestore").option("operatorId", op).load(checkpoint)
