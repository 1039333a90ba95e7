"""Exact Jaccard join on word shingles, returned as groups of linked documents.

Each document is a set of hashed word shingles. The hash universe is cut into
segments; their number depends on the document's size band. Two sets that
differ in at most H shingles agree on at least one of any H + 1 segments, so a
document publishes one signature for each of its first H + 1 segments and only
documents with a common signature are compared.

Segments holding no shingle or one are skipped: their posting lists would be the
longest and say the least. Each skipped segment is paid for by one segment that
is also published with every single shingle left out in turn, which finds
partners that differ by one there, so a miss costs two differences. When a
document has too few segments to pay with, it publishes the skipped ones too.
Both rules depend on a segment's content only, so partners always agree on them
and no link is lost.

Within a signature's posting list, documents are not paired with each other but
with a few pivots. First every document meets one pivot only, the least of all its
lists. Lists whose members are all connected then need no more work; for the others
the next rounds use more pivots, until every pair that could still join two groups
has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components, row_key, stored, with_plain_names
from eventflow.llm.texts import Words, mixed, text_slices
from eventflow.operators.relational import broadcast_if_small
from eventflow.sources.tables import read_table

BAND_RATIO = 1.5
FIRST_PIVOTS = 32
PIVOT_GROWTH = 64


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    found = Words(texts)
    grams = found.grams(words)
    sets = []
    for begin, end in zip(found.bounds[:-1], found.bounds[1:]):
        if end - begin >= words:
            sets.append(np.unique(grams[begin:end - words + 1]))
        elif end > begin:
            short = Words([texts[len(sets)]]).grams(int(end - begin))[:1]
            sets.append(mixed(short + np.uint64(end - begin)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a set; equal sets share it."""
    total = np.uint64(len(shingles)) + mixed(shingles).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0].astype(np.int64))


def outline(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 parts of the hash universe, whether it holds an odd number of shingles, as eight integers.

    Two outlines differ in no more bits than the sets differ in shingles, so most pairs
    that are not linked are told apart without their sets.
    """
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_outline(shingles: np.ndarray) -> np.ndarray:
    """An outline with at least as many parts as shingles, which also tells large sets apart."""
    parts = 512
    while parts < len(shingles):
        parts *= 2
    odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def segments_needed(size: int, percent: int) -> int:
    """One more than the most shingles by which a set and a linked, larger one can differ."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent) + 1


def band_top(band: int) -> int:
    """Largest set size of a band."""
    return int(8 * BAND_RATIO ** band)


def bands_of(size: int, percent: int) -> list[int]:
    """The set's own band, and the next one if a larger partner can be there."""
    band = 0
    while band_top(band) < size:
        band += 1
    return [band, band + 1] if size * 100 // percent > band_top(band) else [band]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; any two linked different sets share one."""
    size = len(shingles)
    needed = segments_needed(size, percent)
    if needed == 1:
        return np.empty(0, np.uint64)  # only an equal set can be linked
    fewest = segments_needed(size * percent // 100, percent)  # of the smallest partner
    result = []
    for band in bands_of(size, percent):
        segments = np.uint64(segments_needed(band_top(band), percent))
        segment = ((shingles >> np.uint64(32)) * segments) >> np.uint64(32)
        edges = np.searchsorted(segment, np.arange(needed + 1, dtype=np.uint64))
        sizes = np.diff(edges)
        spread = mixed(shingles + np.uint64(band))
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)))
        sums = running[edges[1:]] - running[edges[:-1]]
        salt = mixed(np.arange(needed, dtype=np.uint64) * np.uint64(1009) + np.uint64(band + 1))
        light = sizes <= 1
        unpaid = int(light.sum())
        if unpaid:
            able = sizes >= 3
            if (np.cumsum(able) < np.cumsum(light))[fewest - 1:].any():
                light = np.zeros(needed, bool)  # too few segments to pay with: skip none
            paying = np.flatnonzero(able)[:unpaid]
            member = np.repeat(paying, sizes[paying])
            if len(member):
                within = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in paying])
                result.append(mixed(sums[member] - spread[within] + salt[member]))
        result.append(mixed(sums[~light] + salt[~light]))
    return np.unique(np.concatenate(result))


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = shingle_sets(texts, words)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("row_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([outline(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "row_key", "size", "node", "outline"])
    return run


def _signature_rows(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task publish once
        for _, texts in text_slices(batches):
            keys, sizes, parts = [], [], []
            for shingles in shingle_sets(texts, words):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    parts.append(signatures(shingles, percent))
            sizes = [len(p) for p in parts]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(parts).view(np.int64)),
                    pa.array(np.repeat(np.array(keys, np.int64), sizes))], ["signature", "node"])
    return run


def _set_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            sets = [s for s in shingle_sets(texts, words) if len(s)]
            if sets:
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([set_key(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([full_outline(s) for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["node", "size", "outline", "shingles"])
    return run


def _room(apart: Column, percent: int) -> Column:
    """Whether sets of ``size`` and ``size_a`` shingles can be linked if at least ``apart`` shingles tell them apart."""
    least, most = F.least("size", "size_a"), F.greatest("size", "size_a")
    return (100 * least >= percent * most) & ((100 + percent) * apart <= (100 - percent) * (least + most))


def _near(percent: int) -> Column:
    """Whether the outlines of two sets (size, outline and size_a, outline_a) leave room for a link."""
    apart = sum((F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("outline_a")[i])) for i in range(8)), F.lit(0))
    return _room(apart, percent)


def _near_in_full(percent: int) -> Column:
    """The same for full outlines; the longer one is folded to the length of the other."""
    def folded(name: str, other: str) -> Column:
        half = (F.size(name) / 2).cast("int")
        parts = F.zip_with(F.slice(name, 1, half), F.slice(name, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(name) > F.size(other), parts).otherwise(F.col(name))

    bits = F.zip_with(folded("outline", "outline_a"), folded("outline_a", "outline"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _room(F.aggregate(bits, F.lit(0), lambda total, n: total + n), percent)


def _linked(spark: SparkSession, docs: DataFrame, nodes: DataFrame, pairs: DataFrame,
            words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose exact Jaccard similarity reaches the limit."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = broadcast_if_small(stored(spark, nodes.join(wanted, "node").select("row_key"), "compared"))
    sets = stored(spark, docs.join(owners, "row_key", "left_semi").select("text").mapInArrow(
        _set_rows(words), "node long, size long, outline array<long>, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    # Outlines are a hundredth of the sets' size and leave few pairs that are not linked.
    pairs = stored(spark, pairs.join(sets.select(F.col("node").alias("b"), "size", "outline"), "b")
                   .join(sets.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("outline").alias("outline_a")), "a")
                   .where(_near_in_full(percent)).select("a", "b"), "near-pairs")
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    both = pairs.join(right, "b").join(left, "a")
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def similar_documents(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle similarity.

    Texts are lower-cased in A-Z and cut at ASCII white space. Two documents are
    linked when 100 * |common shingles| >= ``percent`` * |all shingles|.

    Returns one row per row of ``documents``: doc_id, n_shingles (size of the
    set), component_id (smallest doc_id reachable by links), row_key and group_key (equal
    in a group). A null or blank text has no shingles and stays alone; repeated rows are
    linked as copies.
    Sets are told apart by 64-bit keys.
    """
    docs = documents.select("doc_id", "text", row_key().alias("row_key"))
    profiles = stored(spark, docs.mapInArrow(
        _profiles(words), "doc_id long, row_key long, size long, node long, outline array<long>"), "profiles")
    nodes = stored(spark, profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.max("size").alias("size"),
        F.first("outline").alias("outline")), "nodes")

    lists = Window.partitionBy("signature")
    members = (docs.select("text").mapInArrow(_signature_rows(words, percent), "signature long, node long")
               .withColumns({"low": F.min("node").over(lists), "high": F.max("node").over(lists)})
               .where("low <> high").select("signature", "node", "low").distinct()
               .withColumn("place", F.row_number().over(lists.orderBy("node"))))
    members = stored(spark, members.join(nodes.select("node", "size", "outline"), "node"), "postings")

    # One comparison for each set settles most members of a large group.
    least = members.where("low < node").groupBy(F.col("node").alias("b")).agg(F.min("low").alias("a"))
    pairs = (least.join(nodes.select(F.col("node").alias("b"), "size", "outline"), "b")
             .join(nodes.select(F.col("node").alias("a"), F.col("size").alias("size_a"),
                                F.col("outline").alias("outline_a")), "a").where(_near(percent)).select("a", "b"))
    members = members.drop("low").withColumn("component", F.col("node"))
    labels = None
    done, pivots = 0, 0
    while True:
        pairs = stored(spark, pairs, "pairs")
        if not pairs.isEmpty():
            links = _linked(spark, docs, nodes, pairs, words, percent)
            if labels is not None:  # what was connected before stays so
                links = links.union(labels.select("node", "component"))
            labels = connected_components(spark, stored(spark, links, "links"))
            members = (members.drop("component").join(labels, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")))
        members = (members.withColumns({"least": F.min("component").over(lists), "most": F.max("component").over(lists),
                                        "last": F.max("place").over(lists)})
                   .where((F.col("least") != F.col("most")) & (F.col("last") > pivots + 1))
                   .drop("least", "most", "last"))
        members = stored(spark, members, "open-postings")
        if members.isEmpty():
            break
        done, pivots = pivots, max(FIRST_PIVOTS, pivots * PIVOT_GROWTH)
        chosen = members.where((F.col("place") > done) & (F.col("place") <= pivots)).select(
            "signature", F.col("node").alias("a"), F.col("place").alias("pivot"), F.col("component").alias("group"),
            F.col("size").alias("size_a"), F.col("outline").alias("outline_a"))
        pairs = (chosen.join(members, "signature").where(F.expr("place > pivot and component <> `group`") & _near(percent))
                 .select("a", F.col("node").alias("b")).distinct())

    if labels is None:
        nodes = nodes.withColumn("component", F.col("node"))
    else:
        nodes = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owners = nodes.select("node", "component").join(least, "component")
    return (profiles.join(owners, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        "row_key", F.coalesce("component", "row_key").alias("group_key")))


def without_near_copies(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones, the one with the smallest doc_id; all documents without words.

    Of rows that repeat both doc_id and text one is kept. Other columns may have any names.
    """
    groups = similar_documents(spark, documents, words, percent)
    first = F.min(F.struct("doc_id", "row_key"))
    kept = stored(spark, groups.where("n_shingles > 0").groupBy("group_key").agg(first.alias("first")).select("first.row_key")
                  .union(groups.where("n_shingles = 0").select("row_key").distinct()), "kept")
    rows = with_plain_names(documents).withColumn("row_key", row_key())
    rows = rows.join(broadcast_if_small(kept), "row_key", "left_semi")
    if groups.count() > groups.select("row_key").distinct().count():  # whole texts are shuffled only if rows repeat
        rows = rows.dropDuplicates(["row_key"])
    return rows.drop("row_key").toDF(*documents.columns)


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    groups = similar_documents(spark, read_table(spark, folder, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
