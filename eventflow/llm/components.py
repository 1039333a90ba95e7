"""Row keys, shared tables that cut lineage, and connected components over link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import checkpoint_root, fresh_dir


def row_key() -> Column:
    """Key of a document row by content, so equal rows share it and repeats of an id do not."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def with_plain_names(documents: DataFrame) -> DataFrame:
    """The documents with every column but doc_id and text renamed by its place, so no added column clashes."""
    return documents.toDF(*(name if name in ("doc_id", "text") else f"kept_{i}"
                            for i, name in enumerate(documents.columns)))


def schema_of(rows: DataFrame, *added: str) -> str:
    """Schema text of the rows, with more columns after them."""
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), *added])


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Checkpoint rows in the shared folder; unlike a table they keep their partitions and order."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return rows.checkpoint()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every end of the links (a, b) with the smallest value it is connected to.

    Each round points every neighbour of a node at the smallest of them, first
    among larger neighbours, then among smaller ones, so paths shrink to stars
    in a logarithmic number of rounds. Returns node, component.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.where("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to")))
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        edges = stored(spark, smaller.select("node", F.col("least").alias("to")).union(
            smaller.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))).distinct(),
            "components")
        ends = edges.select("node", F.lit(1).alias("points"), F.lit(0).alias("is_root")).union(
            edges.select("to", F.lit(0), F.lit(1)))
        unsettled = (ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("is_root").alias("is_root"))
                     .where("points + is_root > 1"))
        if unsettled.isEmpty():  # every node points straight at its root
            return edges.select("node", F.col("to").alias("component"))
