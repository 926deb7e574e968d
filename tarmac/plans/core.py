"""The three derived tables and their exports, as runnable jobs.

Each job reads the feed tables from ``tables_dir``, writes what a production
run would write (tables under the session's shared work folder) and returns
the result read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import enrichment, notifications, performance
from tarmac.session import new_run_dir
from tarmac.sources import index as index_src
from tarmac.sources import registry
from tarmac.sources.sinks import KeyedTable, create_table_as
from tarmac.sources.tables import read_table


def run_together(*steps: Callable[[], object]) -> list[object]:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure.

    Spark schedules jobs from several threads side by side, so the small
    stages of one job fill cores the other leaves idle.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight and exact passenger list: vulnerable and connecting passengers."""
    return enrichment.passenger_summary(read_table(spark, tables_dir, "flight_manifest"))


def write_enriched_table(spark: SparkSession, enriched: DataFrame, run_dir: str,
                         with_registry: bool = True) -> DataFrame:
    """Create the enriched events table and (by default) its schema-tagged JSON copy.

    Returns the table read back.  A job that only consumes the table, like
    the alerts job, skips the registry copy.  Rows are clustered by (status,
    flight) inside each file, so Parquet row-group statistics let a reader
    filtering on status (the alerts want ``DIVERTING`` only) skip the rest;
    the repeated passenger arrays of a flight also compress better together.
    """
    clustered = enriched.sortWithinPartitions("status", "flight_number")
    table = create_table_as(clustered, f"{run_dir}/enriched_irops_events")
    if with_registry:
        encoded = registry.encode_registry_json(table, key_column=None)
        create_table_as(encoded, f"{run_dir}/enriched_irops_events_registry")
    return table


def enrich_irops_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disruption event with the passenger groups of its flight, written as a table."""
    run_dir = new_run_dir(spark, "enrich_irops_events")
    enriched = enrichment.enrich_irops_events(
        read_table(spark, tables_dir, "irops_events"),
        read_table(spark, tables_dir, "flight_manifest"))
    return write_enriched_table(spark, enriched, run_dir)


def enrich_with_latest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event enriched from only the newest manifest of its flight."""
    return enrichment.enrich_with_latest_manifest(
        read_table(spark, tables_dir, "irops_events"),
        read_table(spark, tables_dir, "flight_manifest"))


def write_performance_table(spark: SparkSession, rows: DataFrame, run_dir: str) -> DataFrame:
    """Declare the keyed performance table, upsert the rows, encode as registry JSON.

    ``rows`` carry ``version_offset``: the upsert keeps, per flight number, the
    row of the newest schedule version.
    """
    table = KeyedTable(spark, f"{run_dir}/flight_performance_summary",
                       schemas.FLIGHT_PERFORMANCE, ["flight_number"]).declare()
    table.upsert(rows, batch_id=0, order=["version_offset"])
    current = table.read()
    encoded = registry.encode_registry_json(current, key_column="flight_number")
    create_table_as(encoded, f"{run_dir}/flight_performance_summary_registry")
    return current


def flight_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled flight: landing airport and time, delay, arrival status (keyed)."""
    run_dir = new_run_dir(spark, "flight_performance_summary")
    versions = performance.flight_performance_winners(
        read_table(spark, tables_dir, "flight_schedule"),
        read_table(spark, tables_dir, "irops_events"))
    return write_performance_table(spark, versions, run_dir)


def write_notifications_table(spark: SparkSession, enriched_table: DataFrame,
                              run_dir: str) -> DataFrame:
    """Upsert connection alerts from the enriched table into a table keyed on (event_id, pnr)."""
    table = KeyedTable(spark, f"{run_dir}/sms_notification", schemas.SMS_NOTIFICATION,
                       ["event_id", "pnr"]).declare()
    candidates = notifications.alert_candidates(enriched_table) \
        .where(F.col("event_id").isNotNull() & F.col("pnr").isNotNull())
    table.upsert(candidates, batch_id=0,
                 order=["passenger_name", "onward_connection", "flight_number"])
    return table.read()


def sms_connection_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed connection alerts read from the written enriched events table."""
    run_dir = new_run_dir(spark, "sms_connection_notifications")
    enriched = enrichment.enrich_irops_events(
        read_table(spark, tables_dir, "irops_events"),
        read_table(spark, tables_dir, "flight_manifest"))
    table = write_enriched_table(spark, enriched, run_dir, with_registry=False)
    return write_notifications_table(spark, table, run_dir)


def passenger_level_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per diverting event and distinct connecting passenger."""
    enriched = enrichment.enrich_irops_events(
        read_table(spark, tables_dir, "irops_events"),
        read_table(spark, tables_dir, "flight_manifest"))
    return notifications.passenger_level_notifications(enriched)


def encode_flight_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight performance rows as schema-tagged JSON values keyed by flight number."""
    perf = performance.flight_performance_summary(
        read_table(spark, tables_dir, "flight_schedule"),
        read_table(spark, tables_dir, "irops_events"))
    return registry.encode_registry_json(perf, key_column="flight_number")


def decode_flight_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-tagged flight performance values read back into typed rows."""
    run_dir = new_run_dir(spark, "decode_registry_json")
    encoded = create_table_as(encode_flight_performance(spark, tables_dir),
                              f"{run_dir}/flight_performance_summary_registry")
    return registry.decode_registry_json(encoded, schemas.FLIGHT_PERFORMANCE)


def index_raw_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel, transport and schedule messages as search documents, written per index."""
    run_dir = new_run_dir(spark, "index_raw_topics")
    docs, rejected = index_src.index_raw_topics(read_table(spark, tables_dir, "feed_messages"))
    create_table_as(rejected, f"{run_dir}/rejected")
    return index_src.write_documents(docs, f"{run_dir}/documents")


def derived_documents(spark: SparkSession, run_dir: str) -> DataFrame:
    """Index documents of the enriched events and flight performance tables.

    Each document is a row decoded from the table's schema-tagged JSON: the
    header is stripped and the UTF-8 payload, already the row as a JSON
    object with every column, becomes the body without being re-serialised.
    """
    def docs(table: str) -> DataFrame:
        records = spark.read.parquet(f"{run_dir}/{table}_registry")
        return index_src.index_json(registry.registry_payload(records), table)

    return docs("enriched_irops_events").unionByName(docs("flight_performance_summary"))


def index_derived_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events and flight performance rows, decoded from registry JSON, as documents."""
    run_dir = new_run_dir(spark, "index_derived_tables")
    events = read_table(spark, tables_dir, "irops_events")
    # Only the schema-tagged copy of the enriched events is exported, so it is the only one written.
    enriched = enrichment.enrich_irops_events(events, read_table(spark, tables_dir, "flight_manifest"))
    run_together(
        lambda: create_table_as(registry.encode_registry_json(enriched, key_column=None),
                                f"{run_dir}/enriched_irops_events_registry"),
        lambda: write_performance_table(spark, performance.flight_performance_winners(
            read_table(spark, tables_dir, "flight_schedule"), events), run_dir))
    return index_src.write_documents(derived_documents(spark, run_dir), f"{run_dir}/documents")
