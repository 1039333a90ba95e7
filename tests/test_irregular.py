"""Streams and text functions on irregular input: out of order, copies, stray bytes. All payloads here are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from eventflow.functions.messages import one_per_message
from eventflow.plans import games, relay as relay_plans, retail, validation
from eventflow.sources.exports import read_export
from eventflow.sources.tables import MESSAGES, PAYROLL, read_table
from eventflow.streaming import ingest, panes, relay, sessions
from eventflow.streaming.common import run_to_end


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def in_files(spark, odd, table, path):
    read_table(spark, odd, table).repartition(3).write.parquet(path)
    return path


def test_relay_keeps_messages_of_any_age(spark, odd, tmp_path):
    source = in_files(spark, odd, "relay_messages", f"{tmp_path}/source")
    run_to_end(relay.start_relay(spark, source, f"{tmp_path}/sink", f"{tmp_path}/ck", max_files_per_trigger=1))
    got = sorted((r.message_id, bytes(r.payload or b"")) for r in relay.relayed(spark, f"{tmp_path}/sink").collect())
    want = relay_plans.relay_payloads(read_table(spark, odd, "relay_messages")).collect()
    assert got == sorted((r.message_id, bytes(r.payload or b"")) for r in want)


def test_ingest_keeps_messages_of_any_age(spark, odd, tmp_path):
    source = in_files(spark, odd, "store_sale_messages", f"{tmp_path}/source")
    for query in ingest.start_sales_ingest(spark, source, f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/ck",
                                           max_files_per_trigger=1):
        run_to_end(query)
    got = ingest.ingested_sales(spark, f"{tmp_path}/t", f"{tmp_path}/q")
    want = one_per_message(retail.parse_sales(read_table(spark, odd, "store_sale_messages")))
    assert got.count() == want.count()
    assert got.where("valid").count() == want.where("valid").count()


def messages(spark, payloads, seconds=0):
    start = datetime(2025, 5, 1)
    return spark.createDataFrame([(seconds * 100 + i, start + timedelta(seconds=seconds + i), payload)
                                  for i, payload in enumerate(payloads)], MESSAGES)


SALE = b"STR_1,Mumbai,P1,Fashion,%d,10,20,1746057600\r\n"


@pytest.mark.parametrize("start,result", [
    (panes.start_category_units_every_n, panes.category_panes),
    (sessions.start_category_units_session, sessions.category_sessions)])
def test_first_batch_without_a_valid_row(spark, tmp_path, start, result):
    source, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "sink", "ck"))
    messages(spark, [b"broken"]).write.parquet(source)
    run_to_end(start(spark, source, sink, checkpoint))
    assert result(spark, sink).count() == 0
    messages(spark, [SALE % 1] * 5, 10).coalesce(1).write.mode("append").parquet(source)
    messages(spark, [SALE % 1] * 5, 900).coalesce(1).write.mode("append").parquet(source)
    run_to_end(start(spark, source, sink, checkpoint))
    assert result(spark, sink).count() > 0


def test_line_ends_and_stray_bytes(spark):
    payloads = [b"a\r\r\n", "x\r \n".encode(), "�".encode() + b"\xff\x1a0\x1a1", b"plain\r\n"]
    lines = {r.message_id: r.line for r in relay_plans.payload_lines(messages(spark, payloads)).collect()}
    assert lines == {0: "a\r", 1: "x\r ", 2: "�\x1a0\x1a1", 3: "plain"}


def test_integer_fields_end_where_the_field_ends(spark):
    bad = [(SALE % 8).replace(b",8,", b",8\r,"), (SALE % 8).replace(b",8,", b",8\n,")]
    rows = retail.parse_sales(messages(spark, [SALE % 8, *bad])).orderBy("message_id").collect()
    assert [r.valid for r in rows] == [True, False, False]


def test_counts_of_no_messages(spark):
    none = spark.createDataFrame([], MESSAGES)
    assert tuple(validation.message_counts(none, games.parse_battles).first()) == (0, 0, 0)


def test_export_with_a_wrong_field_count_is_refused(spark, tmp_path):
    for i, line in enumerate(["a,1,2,3\n", "a,1\n"]):
        path = tmp_path / f"{i}.csv"
        path.write_text("a,1,2\n" + line)
        with pytest.raises(Exception, match="MALFORMED|malformed"):
            read_export(spark, str(path), PAYROLL).select("name").collect()
