"""Personal data: fixed patterns for four kinds, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns. They
seed a search for identifiers those miss: the word or label before a known entity is a
pattern, identifier-like tokens (six digits or more) after the same label are its
instances. A pattern counts only if most of what follows it over the whole corpus is an
identifier, so "the" never does and "account:" may. The instances of accepted patterns
are known from then on and may lead to further patterns, until no more are found. Tokens
after accepted patterns are reported as kind "id".

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import row_key, stored, with_plain_names
from eventflow.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "id"]

# A match is taken from the start of its run on and never gives back what it took, which
# finds the same as plain repetition but stays linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<![^\s=:])(?:[^\s=:0-9]*+[0-9]){6}[^\s]*+"

LEAST_CONFIDENCE = 0.8
LEAST_SEEDS = 3

_SPAN = "array<struct<start: int, kind: int, stop: int, value: string, label: string>>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the value's digits pass the check-digit rule of card numbers."""
    digits = F.regexp_extract_all(F.reverse(digits_of(value)), F.lit("[0-9]"), F.lit(0))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, "[.]"), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
        F.split(value, "[.]"), lambda part: F.right(part, F.lit(4)).cast("int") <= 255)


def label_before(gap: Column) -> Column:
    """The last word of the text before a match, in lower case, with the sign that ties them."""
    end = F.right(gap, F.lit(60))  # nearly always holds a whole word; otherwise all of the text is searched
    searched = F.when(end.rlike(r"\s\S+\s*$"), end).otherwise(gap)
    return F.lower(F.regexp_extract(searched, r"(?<!\S)(\S++)\s*+$", 1))


def spans_of(text: Column, pattern: str, kind: str, valid) -> Column:
    """All valid matches of a pattern with their positions in characters.

    The texts between the matches and the matches themselves are folded in turn, so
    positions are sums of lengths and the text is matched as a whole.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(F.coalesce(part["value"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"),
                        part["value"].alias("value"), label_before(part["gap"]).alias("label"))
        kept = F.when(part["value"].isNotNull() & valid(part["value"]), F.concat(state["spans"], F.array(span)))
        return F.struct(stop.alias("at"), kept.otherwise(state["spans"]).cast(_SPAN).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(parts, start, add, lambda state: state["spans"])


def located_entities(documents: DataFrame) -> DataFrame:
    """row_key, doc_id, ``base`` (spans of the four kinds) and ``tokens`` (other identifier-like tokens)."""
    text = F.col("text")
    none = F.array().cast(_SPAN)
    digits = text.rlike("[0-9]")
    size = lambda value: F.length(digits_of(value))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", row_key().alias("row_key"),
        F.when(F.contains(text, F.lit("@")), spans_of(text, EMAIL, "email", lambda v: F.lit(True)))
        .otherwise(none).alias("emails"),
        F.when(digits, spans_of(text, IP, "ip", valid_ip)).otherwise(none).alias("ips"),
        F.when(digits, spans_of(text, CARD, "card", lambda v: size(v).between(14, 19) & passes_luhn(v)))
        .otherwise(none).alias("cards"),
        F.when(F.contains(text, F.lit("+")), spans_of(text, PHONE, "phone", lambda v: size(v).between(10, 15)))
        .otherwise(none).alias("phones"),
        F.when(digits, spans_of(text, TOKEN, "id", lambda v: F.lit(True))).otherwise(none).alias("tokens"))
    return rows.select("row_key", "doc_id", F.array_sort(F.concat("emails", "ips", "cards", "phones")).alias("base"),
                       "tokens")


def free_tokens() -> Column:
    """Identifier-like tokens that touch no span of the fixed kinds."""
    return F.filter("tokens", lambda t: ~F.exists(
        "base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])))


def accepted_labels(spark: SparkSession, documents: DataFrame, entities: DataFrame) -> DataFrame:
    """Labels after which most words of the corpus are personal identifiers.

    A label's confidence is the share of known identifiers among what follows it, over all
    its occurrences in documents that can hold an entity. Tokens not known yet are left out:
    they are as likely identifiers as the label is reliable, so they do not change the share.
    Tokens after accepted labels become known, which can only raise other labels, so the
    search ends when a pass accepts no more of them.
    """
    seen = (entities.select(F.explode("base").alias("s")).select("s.label", "s.value", F.lit(True).alias("known"))
            .union(entities.select(F.explode(free_tokens()).alias("s"))
                   .select("s.label", "s.value", F.lit(False).alias("known")))
            .where("label <> ''").groupBy("label", "value")
            .agg(F.count("*").alias("times"), F.max("known").alias("known")))
    words = (documents.where(F.col("text").rlike("[0-9@]"))
             .select(F.explode(F.split(F.lower("text"), r"\s+|(?<=[=:])")).alias("label"))
             .groupBy("label").agg(F.count("*").alias("occurrences")))
    reliable = lambda known: known / (known + F.col("others")) >= LEAST_CONFIDENCE
    # Labels that would fail even if all tokens after them were known can never be accepted.
    labels = (seen.groupBy("label").agg(F.count("*").alias("values"), F.sum("times").alias("followers"))
              .where(F.col("values") >= LEAST_SEEDS).join(words, "label")
              .withColumn("others", F.greatest(F.col("occurrences") - F.col("followers"), F.lit(0)))
              .where(reliable(F.col("followers"))).select("label", "others"))
    graph = stored(spark, seen.join(labels, "label"), "labels-and-values")
    accepted, number = graph.select("label").where(F.lit(False)), 0
    while True:
        known = (graph.where("known").select("value")
                 .union(graph.join(accepted, "label", "left_semi").select("value")).distinct())
        accepted = stored(spark, graph.join(known, "value", "left_semi").groupBy("label", "others")
                          .agg(F.count("*").alias("seeds"), F.sum("times").alias("times"))
                          .where((F.col("seeds") >= LEAST_SEEDS) & reliable(F.col("times"))).select("label"),
                          "accepted-labels")
        before, number = number, accepted.count()
        if number == before:
            return accepted


def find_private_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """row_key, doc_id, base (spans of fixed kinds) and spans (those and the discovered ones) per document row.

    Spans are sorted by start and kind, in characters, with exclusive ends. Null and
    empty texts have none; repeated rows have equal ones.
    """
    docs = documents.select("doc_id", "text")
    entities = stored(spark, located_entities(docs), "entities")
    labels = accepted_labels(spark, docs, entities)
    found = (entities.select("row_key", F.explode(free_tokens()).alias("s"))
             .join(labels, F.col("s.label") == labels.label, "left_semi")
             .groupBy("row_key").agg(F.collect_set("s").alias("more")))
    return (entities.join(found, "row_key", "left")
            .select("row_key", "doc_id", "base", F.array_sort(
                F.concat("base", F.coalesce("more", F.array().cast(_SPAN)))).alias("spans")))


def span_list(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def masked(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; other texts stay as they are.

    Columns keep their names and values, whatever they are called.
    """
    rows = with_plain_names(documents)
    found = (find_private_data(spark, documents).where(F.size("spans") > 0)
             .select(F.col("row_key").alias("masked_key"), F.col("spans").alias("masked_spans")).dropDuplicates(["masked_key"]))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("text")

    def replace(state: Column, span: Column) -> Column:
        new = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                                               F.element_at(names, span["kind"] + 1)))
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(inside, state["parts"]).otherwise(new).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rebuilt = F.aggregate("masked_spans", start, replace, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    joined = rows.join(found, row_key() == F.col("masked_key"), "left")
    return joined.select(*(F.when(F.col("masked_spans").isNull(), text).otherwise(rebuilt).alias("text") if name == "text"
                           else name for name in rows.columns)).toDF(*documents.columns)


def private_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and positions."""
    found = find_private_data(spark, read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
                        F.sha2(span_list("base").cast("binary"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
