"""Near-duplicates by 64-bit similarity fingerprints, found through vantage-point trees.

Two fingerprints are linked when they differ in few bits. In 64 dimensions a
vantage-point tree over the whole distance would prune next to nothing at that radius,
so the bits are dealt into three parts with a tree each: fingerprints that differ in at
most 4 bits differ in at most one bit of some part, and within a part a tree has to
look only that far past its boundaries.

A tree is fitted on a bounded sample and splits space into shards by the distance to
vantage points. Every fingerprint has one home shard and is a guest in shards whose
boundary lies within its reach, by the triangle inequality. Of two shards only one gets
the other's guests, so each pair meets once. Within a shard the same search goes on with
vantage points of its own, down to small groups that are compared in full. Tasks report
links that connect a group's members, not all pairs in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components, stored
from eventflow.llm.texts import text_slices
from eventflow.sources.tables import read_table

WORDS = 4
BITS = 4
SEED = 42
TREES = 3
SHARD_ROWS = 16_384
MOST_SAMPLED = 1 << 18
GROUP_ROWS = 1_000_000
COMPARED = 512
BLOCK_BYTES = 1 << 20
BLANK = b" \t\n\x0b\f\r"


def word_blocks(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Words of a text in blocks of about a megabyte; each block repeats the last ``size - 1`` words before it."""
    begin, carried = 0, []
    while begin < len(text):
        end = min(begin + BLOCK_BYTES, len(text))
        while end < len(text) and text[end] not in BLANK:
            end += 1
        words = carried + text[begin:end].split()
        yield words
        begin, carried = end, words[-(size - 1):] if size > 1 else []


def shingle_hashes(text: bytes, size: int = WORDS) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included; a shorter text is one run, an empty one none."""
    seen = 0
    for words in word_blocks(text.lower(), size):
        if len(words) >= size:
            seen += 1
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words]).tolist()
            starts = [0, *ends]
            yield np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])], np.uint64)
    if not seen and (words := text.lower().split()):
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes, size: int = WORDS) -> int:
    """Each bit is the majority of that bit over all shingle hashes; zero without words."""
    counts, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, size):
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([fingerprint(text, size) for text in texts], pa.int64())],
                ["doc_id", "fingerprint"])
    return run


def part_mask(tree: int) -> np.uint64:
    """Every third bit."""
    return np.uint64(sum(1 << bit for bit in range(tree, 64, TREES)))


def bits_apart(values: np.ndarray, point: np.ndarray, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ point) & mask).astype(np.int64)


def boundary(values: np.ndarray, mask: np.uint64, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point among the values and the distance that halves them best; None if they lie all equally far."""
    best = None
    for point in values[np.random.default_rng(seed).integers(0, len(values), 4)]:
        inside = np.cumsum(np.bincount(bits_apart(values, point, mask), minlength=65))[:-1]
        limit = int(np.abs(2 * inside - len(values)).argmin())
        uneven = abs(2 * int(inside[limit]) - len(values))
        if 0 < inside[limit] < len(values) and (best is None or uneven < best[0]):
            best = uneven, point, limit
    return best and best[1:]


def split(homes: np.ndarray, guests: np.ndarray, mask: np.uint64, reach: int, point: np.uint64, limit: int):
    """Homes and guests of both sides of a boundary, as positions; inner homes near it are guests outside."""
    home, guest = bits_apart(homes, point, mask), bits_apart(guests, point, mask)
    return ((np.flatnonzero(home <= limit), np.empty(0, np.int64), np.flatnonzero(guest - reach <= limit)),
            (np.flatnonzero(home > limit), np.flatnonzero((home <= limit) & (home + reach > limit)),
             np.flatnonzero(guest + reach > limit)))


def fitted_tree(sample: np.ndarray, tree: int, depth: int) -> dict[int, tuple[np.uint64, int]]:
    """Vantage point and distance of every inner node; the children of node i are 2i and 2i + 1."""
    nodes, level = {}, {1: sample}
    for _ in range(depth):
        below = {}
        for node, values in level.items():
            found = boundary(values, part_mask(tree), node) if len(values) > 1 else None
            if found:
                nodes[node] = found
                inner = bits_apart(values, found[0], part_mask(tree)) <= found[1]
                below[2 * node], below[2 * node + 1] = values[inner], values[~inner]
        level = below
    return nodes


def placed(values: np.ndarray, nodes: dict[int, tuple[np.uint64, int]], tree: int,
           reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Shards of a tree with the values that live there and those that are guests."""
    waiting = [(1, values, values[:0])]
    while waiting:
        node, homes, guests = waiting.pop()
        if node in nodes:
            for child, (own, near, passing) in enumerate(split(homes, guests, part_mask(tree), reach, *nodes[node])):
                waiting.append((2 * node + child, homes[own], np.concatenate((homes[near], guests[passing]))))
        else:
            yield from ((node, some, at_home) for some, at_home in ((homes, True), (guests, False)) if len(some))


def _shards(trees: list[dict[int, tuple[np.uint64, int]]], reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for tree, nodes in enumerate(trees):
                for shard, some, at_home in placed(values, nodes, tree, reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), tree, np.int32)), pa.array(np.full(len(some), shard, np.int64)),
                         pa.array(some.view(np.int64)), pa.array(np.full(len(some), at_home))],
                        ["tree", "shard", "fingerprint", "at_home"])
    return run


def merged(groups: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Group numbers after uniting the groups ``one[i]`` and ``other[i]`` for every i."""
    while len(one):
        low, high = np.minimum(one, other), np.maximum(one, other)
        to = np.arange(len(groups))
        np.minimum.at(to, high, low)
        while (to[to] != to).any():
            to = to[to]
        groups, one, other = to[groups], to[one], to[other]
        open_links = one != other
        one, other = one[open_links], other[open_links]
    return groups


def links_in_full(homes: np.ndarray, guests: np.ndarray, bits: int) -> np.ndarray:
    """Links (a, b) that connect what all pairs of a home and any other value connect.

    Values close to one of up to 64 vantage points are united first, so that a dense
    group needs few comparisons; blocks that lie in one group already are passed over.
    """
    values = np.concatenate((homes, guests))
    every = np.uint64((1 << 64) - 1)
    groups = np.arange(len(values))
    if len(values) > COMPARED:
        for _ in range(64):
            alone = np.flatnonzero(groups[:len(homes)] == np.arange(len(homes)))[1:]
            point = int(alone[len(alone) // 2]) if len(alone) else 0
            near = np.flatnonzero(bits_apart(values, values[point], every) <= bits)
            groups = merged(groups, groups[near], np.full(len(near), groups[point]))
            if len(near) < 8:
                break
    order = np.argsort(groups, kind="stable")  # members of a group lie in the same blocks
    home_order = order[order < len(homes)]
    for begin in range(0, len(homes), COMPARED):
        rows = home_order[begin:begin + COMPARED]
        for start in range(0, len(values), 8 * COMPARED):
            columns = order[start:start + 8 * COMPARED]
            if (groups[columns] == groups[rows[0]]).all() and (groups[rows] == groups[rows[0]]).all():
                continue
            near = np.bitwise_count(values[rows, None] ^ values[None, columns]) <= bits
            row, column = np.nonzero(near)
            one, other = groups[rows[row]], groups[columns[column]]
            if (one != other).any():
                groups = merged(groups, one[one != other], other[one != other])
    linked = np.flatnonzero(groups != np.arange(len(values)))
    return np.stack((values[linked], values[groups[linked]]), axis=1)


def links_in_shard(homes: np.ndarray, guests: np.ndarray, mask: np.uint64, reach: int, bits: int) -> Iterator[np.ndarray]:
    """Links between a shard's homes and its homes and guests, by further vantage points of the same part."""
    waiting = [(homes, guests)]
    while waiting:
        homes, guests = waiting.pop()
        if not len(homes) or len(homes) + len(guests) < 2:
            continue
        found = boundary(homes, mask, len(homes)) if len(homes) > COMPARED else None
        if found is None:
            yield links_in_full(homes, guests, bits)
        else:
            for own, near, passing in split(homes, guests, mask, reach, *found):
                waiting.append((homes[own], np.concatenate((homes[near], guests[passing]))))


def _links(reach: int, bits: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        at_home = rows.column("at_home").to_numpy()
        found = list(links_in_shard(values[at_home], values[~at_home], part_mask(key[0].as_py()), reach, bits))
        pairs = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
        return pa.table([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])
    return run


def fingerprint_links(spark: SparkSession, nodes: DataFrame, bits: int = BITS, shard_rows: int = SHARD_ROWS,
                      group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs differing in at most ``bits`` bits.

    The trees are fitted on at most ``MOST_SAMPLED`` fingerprints; this decides how even
    the shards are, not which links are found. A shard of more than ``group_rows`` rows is
    cut into pieces, and every two pieces are a group of their own.
    """
    reach = bits // TREES
    depth = max(0, (nodes.count() // shard_rows).bit_length())
    sampled = min(64 << depth, MOST_SAMPLED)
    sample = (nodes.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sampled).select("fingerprint").toArrow()
              .column("fingerprint").to_numpy().view(np.uint64)) if depth else np.empty(0, np.uint64)
    trees = [fitted_tree(sample, tree, depth) for tree in range(TREES)]
    shards = stored(spark, nodes.select("fingerprint").mapInArrow(
        _shards(trees, reach), "tree int, shard long, fingerprint long, at_home boolean"), "shards")
    sizes = shards.groupBy("tree", "shard").agg(F.ceil(2 * F.count("*") / group_rows).cast("int").alias("pieces"))
    sizes = sizes.withColumn("pieces", F.when(F.col("pieces") > 2, F.col("pieces")).otherwise(1))
    piece = F.pmod(F.xxhash64("fingerprint"), "pieces").cast("int")
    groups = shards.join(sizes, ["tree", "shard"]).withColumn("piece", piece).select(
        "tree", "shard", "fingerprint", "at_home", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("with"))
    keys = ["tree", "shard", F.least("piece", "with").alias("low"), F.greatest("piece", "with").alias("high")]
    groups = groups.select(*keys, "fingerprint", "at_home").repartition(
        min(TREES << depth, 10_000), "tree", "shard", "low", "high")
    return groups.groupBy("tree", "shard", "low", "high").applyInArrow(_links(reach, bits), "a long, b long")


def fingerprint_groups(spark: SparkSession, documents: DataFrame, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """Group documents whose similarity fingerprints differ in at most ``bits`` bits, directly or through others.

    Texts are lower-cased in A-Z and cut at ASCII white space. A fingerprint bit is set if
    it is set in over half the XXH64 hashes of the text's shingles, repeats included.

    Returns for every row of ``documents``: doc_id, fingerprint (long) and component_id,
    the smallest doc_id of its group. Null, empty and blank texts share the fingerprint
    zero and are linked like any others; repeated rows are in one group. Long texts are
    hashed in blocks.
    """
    prints = stored(spark, documents.select("doc_id", "text").mapInArrow(
        _fingerprints(words), "doc_id long, fingerprint long"), "fingerprints")
    nodes = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    links = stored(spark, fingerprint_links(spark, nodes, bits), "links")
    labels = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    owners = nodes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    groups = fingerprint_groups(spark, read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
