"""Decoding and validation of comma-separated message payloads.

A payload is valid when its bytes are UTF-8 and, with edge white space
removed from the whole text, it splits on ',' into the expected number of
fields whose integer fields are base-10 integers once their edge spaces are
removed. Everything is a column expression, so parsing runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import EDGE_WHITESPACE

# An integer field: optional sign and decimal digits, after removing edge spaces, up to the very end ("$" would allow a line break).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Epoch seconds that map to a timestamp (years 1 to 9999).
MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS = -62135596800, 253402300799


def payload_fields(payload: Column) -> Column:
    """The payload text, edge white space removed, split on every ','."""
    return F.split(F.btrim(payload.cast("string"), F.lit(EDGE_WHITESPACE)), ",", -1)


def integer_field(fields: Column, index: int) -> Column:
    """Field ``index`` as a bigint, or NULL when it is not a base-10 integer."""
    raw = F.btrim(F.get(fields, index), F.lit(" "))
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_payloads(messages: DataFrame, n_fields: int, strings: Mapping[str, int],
                   integers: Mapping[str, int], trimmed: Mapping[str, int] | None = None,
                   kept: Sequence[str] = ()) -> DataFrame:
    """Validate each message and bind its fields by position.

    Returns ``message_id``, ``publish_ts``, ``payload``, the columns ``kept``,
    ``valid`` and one column per requested field: ``strings`` as split,
    ``trimmed`` with edge white space removed, ``integers`` as bigint. Field
    columns are NULL for invalid messages.
    """
    envelope = ["message_id", "publish_ts", "payload", *kept]
    trimmed = dict(trimmed or {})
    is_text = F.is_valid_utf8(F.col("payload").cast("string"))
    fields = F.when(is_text, payload_fields(F.col("payload")))
    with_fields = messages.select(*envelope, fields.alias("_f"))
    names = [*strings, *trimmed, *integers]
    record = F.struct(
        F.size("_f").alias("_n"),
        *[F.get(F.col("_f"), i).alias(name) for name, i in strings.items()],
        *[F.btrim(F.get(F.col("_f"), i), F.lit(EDGE_WHITESPACE)).alias(name) for name, i in trimmed.items()],
        *[integer_field(F.col("_f"), i).alias(name) for name, i in integers.items()])
    # Each payload is split and its integers parsed once, inside a generator:
    # Spark does not push filters on generated columns below the generator,
    # so later filters (validity, city, ...) never re-run the parsing.
    parsed = with_fields.select(*envelope, F.inline(F.array(record)))
    valid = F.coalesce(F.col("_n") == n_fields, F.lit(False))
    for name in integers:
        valid = valid & F.col(name).isNotNull()
    checked = parsed.select(*envelope, valid.alias("valid"), *names)
    return checked.select(*envelope, "valid",
                          *[F.when(F.col("valid"), F.col(c)).alias(c) for c in names])


def event_time_from_attribute(attributes: Column, name: str, arrival: Column) -> Column:
    """Event time carried in a message attribute, 1 to 13 digits of epoch milliseconds.

    Without attributes or without this one it is the arrival time; any other
    value gives NULL, which makes the message invalid.
    """
    raw = attributes.getItem(name)
    return F.when(raw.isNull(), arrival).when(raw.rlike(r"^[0-9]{1,13}\z"), F.timestamp_millis(raw.try_cast("bigint")))


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per ``message_id``.

    Redelivered copies are identical rows, so removing repeated whole rows
    leaves exactly one row per id. Grouping on every column keeps the plan a
    hash aggregation with partial de-duplication before the shuffle, and
    filters on any column are pushed below it, so only rows that survive them
    are shuffled.
    """
    return df.dropDuplicates()
