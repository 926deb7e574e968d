"""Streaming jobs on small rows built here, fed file by file with restarts.

Flight numbers, names and codes are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import enrichment
from tarmac.streaming import jobs

from feed_tables import spark_rows

EVENT_SCHEMA = ", ".join(
    ["msg_key string", "msg_ts timestamp"]
    + [f"{f.name} {f.dataType.simpleString()}" for f in schemas.EVENT.fields])


def event(event_id, flight, ts, status="DELAYED", loc=None, delay=None, msg_hour=1):
    base = {f.name: None for f in schemas.EVENT.fields}
    base.update(event_id=event_id, flight_number=flight, timestamp=ts, status=status,
                current_location=loc, delay_minutes=delay, destination="BBB")
    return (event_id, datetime.datetime(2026, 1, 1, msg_hour), *[base[f.name]
                                                                 for f in schemas.EVENT.fields])


def pax(pnr, name, ssr=None, conn=None):
    return Row(pnr=pnr, name=name, age=30, loyalty_tier=None, ssr_codes=ssr,
               travel_group=None, destination="BBB", onward_connection=conn)


MANIFEST_SCHEMA = "flight string, msg_offset bigint, msg_key string, passengers " + \
    schemas.MANIFEST["passengers"].dataType.simpleString()


def drop(spark, rows, schema, folder, name):
    """New files arrive in the source folder, one partition-style subfolder per drop."""
    spark.createDataFrame(rows, schema).write.mode("overwrite") \
        .parquet(f"{folder}/chunk={name}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_two_sided_late_manifest_replaces_null_rows(spark):
    base = tempfile.mkdtemp(prefix="two-sided-")
    ev_src, mf_src = f"{base}/events", f"{base}/manifests"
    ev_rows = [event("E1", "F1", "2026-01-01T01:00:00Z"), event("E2", "F2", "2026-01-01T02:00:00Z"),
               event("E3", None, "2026-01-01T03:00:00Z")]
    mf_rows = [("F1", 1, "F1", [pax("P1", "Ann", ["WCHR"], "SIN"), pax("P2", "Bob")])]
    ev_schema = spark.createDataFrame(ev_rows, EVENT_SCHEMA).schema
    mf_schema = spark.createDataFrame(mf_rows, MANIFEST_SCHEMA).schema
    drop(spark, ev_rows[:2], ev_schema, ev_src, "c1")
    drop(spark, [], mf_schema, mf_src, "c0")

    def start():
        return jobs.stream_enrich_two_sided(
            spark, jobs.read_parquet_stream(spark, ev_src, ev_schema),
            jobs.read_parquet_stream(spark, mf_src, mf_schema), f"{base}/work", f"{base}/cp")

    run(start())
    first = {r.event_id: r for r in jobs.two_sided_result(spark, f"{base}/work").collect()}
    assert first["E1"].vulnerable_passengers is None
    # The manifest arrives after its events; a restart resumes from the checkpoint.
    drop(spark, mf_rows, mf_schema, mf_src, "c1")
    drop(spark, ev_rows[2:], ev_schema, ev_src, "c2")
    run(start())
    final = jobs.two_sided_result(spark, f"{base}/work")
    expected = enrichment.enrich_irops_events(spark.createDataFrame(ev_rows, ev_schema),
                                              spark.createDataFrame(mf_rows, mf_schema))
    assert spark_rows(final.select(*expected.columns)) == spark_rows(expected)
    e1 = [r for r in final.collect() if r.event_id == "E1"]
    assert len(e1) == 1 and e1[0].vulnerable_count == 1


def test_one_flight_is_read_without_the_other_row_groups(spark):
    base = tempfile.mkdtemp(prefix="by-flight-")
    for batch in range(4):
        numbers = range(batch, 4000, 4)
        jobs.store_by_flight(spark.createDataFrame([(f"F{i}", i) for i in numbers], "flight string, n int").coalesce(1),
                             "flight", f"{base}/batch={batch}")
    stored = spark.read.parquet(base)
    found = jobs.of_flights(stored, "flight", spark.createDataFrame([("F1001",)], "flight string"))
    assert [r.n for r in found.collect()] == [1001]
    bucket = {r.b for r in found.select(F.col("flight_bucket").alias("b")).collect()}
    in_bucket = stored.where(F.col("flight_bucket").isin(bucket)).count()
    plan = found._jdf.queryExecution().executedPlan()
    read = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert 0 < read < in_bucket / 2  # three of four files have no such flight
    many = spark.createDataFrame([(f"F{i}",) for i in range(0, 4000, 100)], "flight string")
    assert {r.n for r in jobs.of_flights(stored, "flight", many).collect()} == set(range(0, 4000, 100))


def test_windowed_counts_include_late_rows(spark):
    base = tempfile.mkdtemp(prefix="windows-")
    src = f"{base}/events"
    early = [event("E1", "F1", "2026-01-01T01:10:00Z"), event("E2", "F1", "2026-01-01T02:10:00Z")]
    late = [event("E3", "F1", "2026-01-01T01:50:00Z", msg_hour=23),
            event("E4", "F1", "2026-01-01T01:20:00+10:00")]
    schema = spark.createDataFrame(early, EVENT_SCHEMA).schema
    drop(spark, early, schema, src, "c1")

    def start():
        return jobs.stream_windowed_disruption_counts(
            spark, jobs.read_parquet_stream(spark, src, schema), f"{base}/table", f"{base}/cp")

    run(start())
    drop(spark, late, schema, src, "c2")
    run(start())
    table = jobs.KeyedTable(spark, f"{base}/table", jobs.WINDOW_COUNT_SCHEMA,
                            ["destination", "window_start", "status"]).read()
    got = {(r.window_start.hour, r.events) for r in table.collect()}
    assert got == {(1, 2), (2, 1)}
