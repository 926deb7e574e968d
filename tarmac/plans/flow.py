"""The whole disruption flow, from raw topic messages to search documents.

One run: sort the raw log by topic, setting unreadable messages apart in one
quarantine table (they are neither typed nor indexed), type the five feeds, write the
enriched events table (and its schema-tagged copy), the keyed flight
performance table and the keyed alerts table (read from the written enriched
table, as a chained job would), then write the index documents: raw hotel,
transport and schedule messages unchanged, plus one document per enriched and
per performance row.  The alerts are written but not indexed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.jsontypes import parse_document
from tarmac.operators import enrichment, performance
from tarmac.plans.core import (
    derived_documents, run_together, write_enriched_table, write_notifications_table,
    write_performance_table)
from tarmac.session import new_run_dir
from tarmac.sources import index as index_src
from tarmac.sources import topics
from tarmac.sources.sinks import create_table_as, declare_table, insert_into
from tarmac.sources.tables import read_table


def run_flow(spark: SparkSession, messages: DataFrame, run_dir: str) -> DataFrame:
    """Run the flow over ``messages`` and return the index documents written."""
    stored = topics.sort_messages(messages, f"{run_dir}/messages")
    readable = stored.where(F.col("reason").isNull())

    def ingest(topic: str) -> tuple[str, DataFrame]:
        own = readable.where(F.col("topic") == topic).withColumn("document", parse_document(F.col("value")))
        return topic, create_table_as(topics.typed_rows(own, topic), f"{run_dir}/feeds/{topic}")

    def quarantine() -> None:
        declare_table(spark, f"{run_dir}/quarantine", topics.QUARANTINE)
        insert_into(spark, f"{run_dir}/quarantine",
                    stored.where(F.col("reason").isNotNull()).select("topic", "msg_offset", "reason"))

    # The five feeds are typed by independent jobs; submitting them together
    # lets their small stages share the executors instead of queueing.
    _, *feeds = run_together(quarantine, *[lambda t=t: ingest(t) for t in schemas.FEEDS])
    typed = dict(feeds)
    events = typed["irops_events"]

    def enriched_then_alerts() -> None:
        enriched = write_enriched_table(
            spark, enrichment.enrich_irops_events(events, typed["flight_manifest"]), run_dir)
        write_notifications_table(spark, enriched, run_dir)

    def performance_table() -> None:
        write_performance_table(spark, performance.flight_performance_winners(
            typed["flight_schedule"], events), run_dir)

    run_together(enriched_then_alerts, performance_table)
    raw_docs = index_src.message_documents(readable.where(F.col("topic").isin(*index_src.RAW_INDEXED_TOPICS)))
    docs = raw_docs.unionByName(derived_documents(spark, run_dir))
    return index_src.write_documents(docs, f"{run_dir}/documents")


def disruption_flow_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full flow over the raw ``feed_messages`` table."""
    run_dir = new_run_dir(spark, "disruption_flow")
    return run_flow(spark, read_table(spark, tables_dir, "feed_messages"), run_dir)
