"""Feed ingestion jobs: landing files to topic records, raw messages to typed tables.

Each job reads the tables in ``tables_dir`` (``feed_files`` holds the landing
folders' files, ``feed_messages`` the raw topic records), writes what a
production run writes under the session's shared work folder, and returns
its result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import validation
from tarmac.plans.core import run_together
from tarmac.session import new_run_dir
from tarmac.sources import files as files_src
from tarmac.sources import topics
from tarmac.sources.sinks import create_table_as
from tarmac.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def scan_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file as one record with its whole text."""
    return files_src.scan_json_documents(_files(spark, tables_dir))


def scan_event_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event files per directory in name order, keyed by file stem."""
    return files_src.scan_event_directory(_files(spark, tables_dir))


def split_schedule_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per element of each schedule file's ``schedules`` array."""
    return files_src.split_schedule_envelope(_files(spark, tables_dir))


def load_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files as keyed topic records, appended to topic storage; report written too."""
    run_dir = new_run_dir(spark, "load_feed_files")
    # Saved once: the topics, the report and the result agree even if tasks run again.
    parsed = create_table_as(files_src.file_records(_files(spark, tables_dir)), f"{run_dir}/file_records")
    records = files_src.sent_records(parsed)
    store = topics.TopicStore(spark, f"{run_dir}/topics")
    run_together(
        lambda: store.append(records, ["source_path", "position"]),
        lambda: create_table_as(files_src.ingest_report(parsed), f"{run_dir}/ingest_report"))
    return records.select("topic", "key", "value", "source_path")


def route_feed_datasets(spark: SparkSession, tables_dir: str,
                        groups: Iterable[str] = tuple(files_src.GROUPS)) -> DataFrame:
    """Records of the chosen file groups (default all) as one record set."""
    return files_src.route_feed_datasets(_files(spark, tables_dir), groups)


def write_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records appended to per-topic storage with gapless offsets, read back."""
    records = files_src.load_feed_files(_files(spark, tables_dir))
    store = topics.TopicStore(spark, f"{new_run_dir(spark, 'write_topic_records')}/topics")
    store.append(records, ["source_path", "position"])
    return store.read()


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records sent and files that failed in a landing-file load."""
    return files_src.ingest_report(files_src.file_records(_files(spark, tables_dir)))


def keyed_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed schedule rows serialised back into keyed JSON topic records."""
    return topics.keyed_schedule_records(read_table(spark, tables_dir, "flight_schedule"))


def ingest(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Type one feed's raw messages; write the typed table and the quarantine."""
    run_dir = new_run_dir(spark, f"ingest_{topic}")
    typed, quarantine = topics.ingest_feed(_messages(spark, tables_dir), topic)
    _, table = run_together(lambda: create_table_as(quarantine, f"{run_dir}/quarantine"),
                            lambda: create_table_as(typed, f"{run_dir}/{topic}"))
    return table


def ingest_irops_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw disruption event messages as a typed events table."""
    return ingest(spark, tables_dir, "irops_events")


def ingest_flight_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw manifest messages as a typed manifest table with nested passengers."""
    return ingest(spark, tables_dir, "flight_manifest")


def ingest_flight_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw schedule messages as a typed schedule table."""
    return ingest(spark, tables_dir, "flight_schedule")


def ingest_hotel_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hotel snapshot messages as a typed table."""
    return ingest(spark, tables_dir, "hotel_inventory")


def ingest_transport_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ground transport snapshot messages as a typed table."""
    return ingest(spark, tables_dir, "transport_availability")


def validate_event_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_event_contracts(_messages(spark, tables_dir))


def validate_manifest_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_manifest_contracts(_messages(spark, tables_dir))


def validate_schedule_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_schedule_contracts(_messages(spark, tables_dir))


def validate_snapshot_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_snapshot_contracts(_messages(spark, tables_dir))


def undeclared_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, top-level fields that messages carry beyond the declared schema."""
    m = _messages(spark, tables_dir)
    m = m.where(topics.unreadable_reason(F.col("value")).isNull())
    keys = m.select("topic", F.explode(F.array_distinct(F.json_object_keys("value")))
                    .alias("field"))
    declared = F.create_map(*[x for t, s in schemas.FEEDS.items()
                              for x in (F.lit(t), F.array(*[F.lit(f.name) for f in s.fields]))])
    known = F.coalesce(F.try_element_at(declared, F.col("topic")),
                       F.array().cast("array<string>"))
    extra = keys.where(~F.array_contains(known, F.col("field")))
    return extra.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"))


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once with the same topic, key and value text."""
    m = _messages(spark, tables_dir).where(F.col("msg_key").isNotNull()
                                           & F.col("value").isNotNull())
    # A digest stands for the text, so that whole messages are not shuffled.
    g = m.groupBy("topic", "msg_key", F.sha2(F.col("value").cast("binary"), 256)).agg(
        F.count(F.lit(1)).alias("copies"), F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"))
    return g.where(F.col("copies") >= 2).select("topic", "msg_key", "copies", "first_offset",
                                                "last_offset")


REPLAYED_MESSAGES_SQL = """
SELECT topic, msg_key, count(*) AS copies, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM feed_messages WHERE msg_key IS NOT NULL AND value IS NOT NULL
GROUP BY topic, msg_key, value HAVING count(*) >= 2
"""

SCAN_JSON_DOCUMENTS_SQL = "SELECT path, content AS value FROM feed_files"

SCAN_EVENT_DIRECTORY_SQL = """
SELECT regexp_replace(path, '/[^/]*$', '') AS directory,
       regexp_replace(file_name, '\\.json$', '') AS key, content AS value,
       CAST(row_number() OVER (PARTITION BY regexp_replace(path, '/[^/]*$', '')
                               ORDER BY file_name COLLATE "C") AS INTEGER) AS seq
FROM feed_files WHERE folder = 'irops_events' AND suffix(file_name, '.json')
"""
