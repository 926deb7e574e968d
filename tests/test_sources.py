"""Landing folders read from real files, declared tables, and topic storage appends.

File names and contents below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.sources import files, topics
from tarmac.sources.sinks import KeyedTable, declare_table, insert_into


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_landing_folders_from_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    ev = {"event_id": "E1", "flight_number": "F1", "note": "unicode é"}
    write(f"{root}/irops_events/02_b.json", json.dumps(ev, indent=2))
    write(f"{root}/irops_events/01_a.json", json.dumps({"event_id": "E0"}))
    write(f"{root}/irops_events/03_c.json.nouse", json.dumps({"event_id": "E9"}))
    write(f"{root}/irops_events/04_d.json", "")
    write(f"{root}/irops_events/05 e+%20é.json", "")
    write(f"{root}/irops_events/06 f+%20é.json", "{}")
    write(f"{root}/schedules/empty.json", "")
    write(f"{root}/reference/flight_manifest_1.json", "")
    write(f"{root}/schedules/s.json", json.dumps({"schedules": [{"flight_number": "F1"}, {}]}))
    write(f"{root}/reference/hotel_inventory_1.json", json.dumps({"location": "OOL"}))
    landing = files.read_landing_files(spark, root)
    assert landing.count() == 10
    docs = {os.path.basename(r.path): r.value
            for r in files.scan_json_documents(landing).collect()}
    assert docs["02_b.json"] == json.dumps(ev, indent=2)
    assert docs["04_d.json"] == docs["05 e+%20é.json"] == ""
    scanned = files.scan_event_directory(landing).collect()
    assert [(r.key, r.seq) for r in sorted(scanned, key=lambda r: r.seq)] == \
        [("01_a", 1), ("02_b", 2), ("04_d", 3), ("05 e+%20é", 4), ("06 f+%20é", 5)]
    records = {(r.topic, r.key) for r in files.load_feed_files(landing).collect()}
    assert records == {("irops_events", "01_a"), ("irops_events", "02_b"), ("irops_events", "06 f+%20é"),
                       ("flight_schedule", "F1"), ("flight_schedule", "UNKNOWN"),
                       ("hotel_inventory", "OOL")}
    report = {r.topic: (r.sent, r.failed) for r in files.ingest_report(files.file_records(landing)).collect()}
    assert report == {"irops_events": (3, 2), "flight_schedule": (2, 1), "hotel_inventory": (1, 0),
                      "flight_manifest": (0, 1)}


def test_each_landing_file_is_parsed_once(spark):
    landing = spark.createDataFrame([], "path string, file_name string, folder string, content string")
    plan = files.file_records(landing)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") <= 2


def test_declared_table_is_filled_by_position(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="declared-"), "perf")
    declare_table(spark, path, schemas.FLIGHT_PERFORMANCE)
    assert spark.read.parquet(path).count() == 0
    rows = spark.createDataFrame(
        [("F1", "BNE", "2026-01-01T05:00:00Z", "BNE", "2026-01-01T05:10:00Z", 10,
          "ARRIVED_AT_SCHEDULED_DESTINATION")],
        "a string, b string, c string, d string, e string, f bigint, g string")
    insert_into(spark, path, rows)
    back = spark.read.parquet(path)
    assert back.schema == schemas.FLIGHT_PERFORMANCE
    assert back.first().arrival_delay_minutes == 10


def test_topic_store_appends_copies_with_new_offsets(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="topics-"), "store")
    store = topics.TopicStore(spark, path)
    recs = spark.createDataFrame(
        [("irops_events", "k1", "{}", "p1", 0), ("irops_events", "k2", "{}", "p2", 0),
         ("flight_schedule", "F1", "{}", "p3", 0)],
        "topic string, key string, value string, source_path string, position int")
    store.append(recs, ["source_path", "position"])
    store.append(recs, ["source_path", "position"])
    out = store.read().where(F.col("topic") == "irops_events").orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.key) for r in out] == [(0, "k1"), (1, "k2"), (2, "k1"), (3, "k2")]


def test_named_loads_are_stored_once(spark):
    store = topics.TopicStore(spark, os.path.join(tempfile.mkdtemp(prefix="loads-"), "store"))
    records = lambda key: spark.createDataFrame([("irops_events", key, "{}")], "topic string, key string, value string")
    for load in ["007", "007", "7", "1e3", "007", "1e3"]:
        store.append(records(f"k{load}"), ["key"], load=load)
    assert [(r.msg_offset, r.key) for r in store.read().orderBy("msg_offset").collect()] == \
        [(0, "k007"), (1, "k7"), (2, "k1e3")]


def test_last_write_wins_before_and_after_compaction(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    schema = spark.createDataFrame([], "id long, note string").schema
    table = KeyedTable(spark, f"{root}/table", schema, ["id"])
    assert table.read().count() == 0
    for batch in range(5):
        rows = [(key, None if batch == 4 else f"write {batch}") for key in range(batch, 6)] + [(None, f"write {batch}")]
        table.upsert(spark.createDataFrame(rows, schema), batch)
    expected = {0: "write 0", 1: "write 1", 2: "write 2", 3: "write 3", 4: None, 5: None, None: "write 4"}
    assert sorted(map(str, table.read().collect())) == sorted(map(str, table.compact_to(f"{root}/new").read().collect()))
    assert {r.id: r.note for r in table.read().collect()} == expected


def test_snapshots_leave_old_batches_unread(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    schema = spark.createDataFrame([], "id long, note string").schema
    table = KeyedTable(spark, root, schema, ["id"], compact_every=3)
    rows = lambda batch: spark.createDataFrame([(batch, f"own {batch}"), (-1, f"shared {batch}")], schema)
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # batches 2 and 5 run twice, as after a failure
        table.upsert(rows(batch), batch)
    current = lambda last: {i: f"own {i}" for i in range(last + 1)} | {-1: f"shared {last}"}
    assert {r.id: r.note for r in table.read().collect()} == current(6)
    for before in range(1, 8):
        assert {r.id: r.note for r in table.read(before=before).collect()} == current(before - 1)
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "(batch" in plan and "> 5)" in plan
    # A copy without any batch folder still has what the snapshot holds.
    copy = shutil.copytree(root, f"{root}-copy", ignore=shutil.ignore_patterns("batch=*"))
    assert {r.id: r.note for r in KeyedTable(spark, copy, schema, ["id"]).read().collect()} == current(5)


def test_declared_schema_and_keys_are_kept(spark):
    root = tempfile.mkdtemp(prefix="declared-keys-")
    schema = spark.createDataFrame([], "id long, note string").schema
    KeyedTable(spark, root, schema, ["id"]).declare().declare()
    other = spark.createDataFrame([], "id string, note string").schema
    for wrong in (KeyedTable(spark, root, schema, ["note"]), KeyedTable(spark, root, other, ["id"])):
        with pytest.raises(ValueError, match="declared"):
            wrong.upsert(spark.createDataFrame([], wrong.schema), 0)


def test_unreadable_topics_raise_and_keep_their_offsets(spark):
    root = tempfile.mkdtemp(prefix="topics-")
    write(f"{root}/topic=a/part-0.parquet", "these made-up bytes are no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        topics.TopicStore(spark, root).read().collect()
    assert topics.TopicStore(spark, f"{root}/none").read().count() == 0
