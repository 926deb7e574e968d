"""Only a text that is one JSON value, and nothing else, is a document.  All texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.functions.jsontypes import json_kind, parse_document
from tarmac.sources import files, topics

REASONS = {
    '{"a":1}': None, ' {"a":1,"a":2}\n': None,
    '{"a":1} trailing': "invalid_json", '{"a":1}{"b":2}': "invalid_json", '{"a":1}}': "invalid_json",
    '{"a":1},0] x': "invalid_json", '{"a":1},{"b":2}': "invalid_json", '{"a":1': "invalid_json",
    "[1]": "not_an_object", "null": "not_an_object", " \n": "empty_value", None: "null_value",
}


def test_messages_are_one_object_each(spark):
    df = spark.createDataFrame([(text,) for text in REASONS], "value string")
    rows = df.select("value", topics.unreadable_reason(F.col("value")).alias("reason")).collect()
    assert {r.value: r.reason for r in rows} == REASONS


def test_last_of_repeated_keys_counts(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "value string")
    assert df.select(F.to_json(parse_document(F.col("value")))).first()[0] == '{"a":2}'


def test_whole_numbers_in_any_notation(spark):
    kinds = {"90": "integer", "90.0": "integer", "1e2": "integer", "1.5": "number", "15e-1": "number"}
    df = spark.createDataFrame([(text,) for text in kinds], "value string")
    rows = df.select("value", json_kind(parse_document(F.col("value"))).alias("kind")).collect()
    assert {r.value: r.kind for r in rows} == kinds


def test_files_with_trailing_text_fail(spark):
    rows = [("irops_events", "a.json", '{"a":1} x'), ("irops_events", "b.json", '{"a":1,"a":2}'),
            ("irops_events", "c.json", "[1]"), ("schedules", "s.json", '{"schedules":[{}]} {}'),
            ("reference", "hotel_inventory_1.json", ""), ("reference", "hotel_inventory_2.json", "7")]
    landing = spark.createDataFrame([(f"/in/{folder}/{name}", name, folder, text) for folder, name, text in rows],
                                    "path string, file_name string, folder string, content string")
    loaded = {(r.topic, r.key, r.value) for r in files.load_feed_files(landing).collect()}
    assert loaded == {("irops_events", "b", '{"a":1,"a":2}'), ("irops_events", "c", "[1]"), ("hotel_inventory", None, "7")}
    report = {r.topic: (r.sent, r.failed) for r in files.ingest_report(files.file_records(landing)).collect()}
    assert report == {"irops_events": (2, 1), "flight_schedule": (0, 1), "hotel_inventory": (1, 1)}
