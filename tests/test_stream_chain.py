"""The chain of streams gives the documents and tables of the batch flow, however messages arrive."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarmac.operators import notifications
from tarmac.plans import flow
from tarmac.session import new_run_dir
from tarmac.sources.tables import read_table
from tarmac.streaming import chain, jobs

from feed_tables import spark_rows


def documents(df) -> Counter:
    return Counter((r["index"], json.dumps(json.loads(r.body), sort_keys=True)) for r in df.collect())


def arrive(messages, folder, part):
    messages.write.mode("overwrite").parquet(f"{folder}/part={part}")


def source(spark, folder, messages):
    return jobs.read_parquet_stream(spark, folder, messages.schema)


@pytest.mark.parametrize("late", ["flight_manifest", "flight_schedule"])
def test_a_late_feed_rewrites_documents(spark, sf0001, late):
    messages = read_table(spark, sf0001, "feed_messages")
    run = new_run_dir(spark, "chain-test")
    for part, rows in enumerate([messages.where(F.col("topic") != late), messages.where(F.col("topic") == late)]):
        arrive(rows, f"{run}/source", part)
        chain.run_flow(spark, source(spark, f"{run}/source", messages), f"{run}/work")
    chain.run_flow(spark, source(spark, f"{run}/source", messages), f"{run}/work")  # nothing new

    batch = new_run_dir(spark, "chain-test-batch")
    found = chain.flow_documents(spark, f"{run}/work")
    assert documents(found) == documents(flow.run_flow(spark, messages, batch))
    assert found.select("index", "doc_id").distinct().count() == found.count()
    assert spark_rows(jobs.two_sided_result(spark, f"{run}/work/enriched")) == \
        spark_rows(spark.read.parquet(f"{batch}/enriched_irops_events"))
    alerts = notifications.sms_connection_notifications(spark.read.parquet(f"{batch}/enriched_irops_events"))
    assert spark_rows(jobs.notification_table(spark, f"{run}/work/sms_notification").read()) == spark_rows(alerts)


def test_a_batch_cut_short_is_exported_once(spark, sf0001, monkeypatch):
    messages = read_table(spark, sf0001, "feed_messages")
    run = new_run_dir(spark, "chain-test")
    arrive(messages, f"{run}/source", 0)
    write = chain._write_documents

    def cut_short(*args):
        write(*args)
        raise OSError("lost after writing, before the batch was recorded")

    monkeypatch.setattr(chain, "_write_documents", cut_short)
    with pytest.raises(StreamingQueryException):
        chain.run_flow(spark, source(spark, f"{run}/source", messages), f"{run}/work")
    monkeypatch.setattr(chain, "_write_documents", write)
    for query in spark.streams.active:
        query.awaitTermination()
    chain.run_flow(spark, source(spark, f"{run}/source", messages), f"{run}/work")
    assert documents(chain.flow_documents(spark, f"{run}/work")) == \
        documents(flow.run_flow(spark, messages, new_run_dir(spark, "chain-test-batch")))


def test_unchanged_rows_are_not_exported_again(spark):
    run = new_run_dir(spark, "chain-test")
    table = jobs.performance_table(spark, f"{run}/table").declare()
    row = lambda flight, place: (flight, "AAA", None, place, None, None, "ARRIVED")
    export = lambda: chain.finish(chain.export_revised(spark, table, "flights", f"{run}/documents", f"{run}/state"))
    table.upsert(spark.createDataFrame([row("X1", "AAA"), row("X2", "AAA")], table.schema), 0)
    export()
    table.upsert(spark.createDataFrame([row("X1", "AAA"), row("X2", "BBB")], table.schema), 1)
    export()
    exported = chain.exported_documents(spark, f"{run}/documents")
    assert Counter(r.flight_number for r in exported.collect()) == {"X1": 1, "X2": 2}
    newest = {r.flight_number: json.loads(r.body)["actual_landing_airport"]
              for r in chain.newest_per_flight(exported).collect()}
    assert newest == {"X1": "AAA", "X2": "BBB"}


def test_no_messages_give_no_documents(spark, sf0001):
    messages = read_table(spark, sf0001, "feed_messages").limit(0)
    run = new_run_dir(spark, "chain-test")
    arrive(messages, f"{run}/source", 0)
    chain.run_flow(spark, source(spark, f"{run}/source", messages), f"{run}/work")
    assert chain.flow_documents(spark, f"{run}/work").count() == 0
