"""Streams that feed each other, from raw messages to search documents.

Every job reads what the one before wrote, and each link survives a restart on
either side:

* Typed feeds are written by Spark's file sink.  Its log tells the next job
  exactly which files belong to the output, so a restart neither loses nor
  repeats a row.
* Tables that a job rewrites batch by batch are followed by batch number.  A
  batch that is written again after a failure is exported again into the same
  place, where it replaces its earlier documents.

Documents carry the flight and the version of the row they were made from.  When
a row is rewritten or revised, its new document has a later version, and
``current_documents`` no longer returns the old one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.sources import topics
from tarmac.sources.registry import row_json
from tarmac.sources.sinks import BATCH_COLUMN, KeyedTable, read_if_present
from tarmac.streaming import jobs

ENRICHED, PERFORMANCE = "enriched_irops_events", "flight_performance_summary"

DOCUMENT = "doc_id string, body string, flight_number string, version long, index string"


def finish(*queries: StreamingQuery) -> None:
    """Wait until all queries have consumed what there is; raise the first failure."""
    for query in queries:
        query.awaitTermination()


# ------------------------------------------------------------------------ feeds

def _append(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def type_feeds(messages: DataFrame, out_dir: str, checkpoint: str) -> list[StreamingQuery]:
    """One stream per feed into ``out_dir/<feed>``, and one of unreadable messages into ``out_dir/quarantine``."""
    queries = [_append(topics.ingest_feed(messages, topic)[0], f"{out_dir}/{topic}", f"{checkpoint}/{topic}")
               for topic in schemas.FEEDS]
    known = messages.where(F.col("topic").isin(*schemas.FEEDS))
    rejected = known.select("topic", "msg_offset", topics.unreadable_reason(F.col("value")).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return [*queries, _append(rejected, f"{out_dir}/quarantine", f"{checkpoint}/quarantine")]


def typed_stream(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """The typed rows of a feed, as a stream that follows ``type_feeds``."""
    path = f"{out_dir}/{topic}"
    return jobs.read_parquet_stream(spark, path, spark.read.parquet(path).schema)


# -------------------------------------------------------------------- documents

def _documents(rows: DataFrame, columns: list[str], index: str, batch_id: int, flight: Column,
               version: Column) -> DataFrame:
    """One document per row, its id unique within the index over all batches."""
    doc_id = F.concat_ws("-", F.lit(index), F.lit(str(batch_id)), F.monotonically_increasing_id().cast("string"))
    return rows.select(doc_id.alias("doc_id"), row_json(columns).alias("body"), flight.alias("flight_number"),
                       version.cast("long").alias("version"))


def _write_documents(docs: DataFrame, out_dir: str, index: str, batch_id: int) -> None:
    docs.write.mode("overwrite").json(f"{out_dir}/index={index}/{BATCH_COLUMN}={batch_id:012d}")


def export_appended(rows: DataFrame, index: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """A document for each row that an append-only stream brings."""
    columns = rows.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_documents(_documents(batch, columns, index, batch_id, F.col("flight_number"), F.lit(-1)),
                         out_dir, index, batch_id)

    return jobs._start(rows.writeStream.foreachBatch(write), checkpoint, available_now=True)


def follow_batches(spark: SparkSession, path: str, handle: Callable[[int], None], checkpoint: str) -> StreamingQuery:
    """Call ``handle(n)`` for each folder ``batch=n`` below ``path`` that was written, or written again.

    The stream only tells which batches there are; ``handle`` reads the whole
    folder, so it does not matter how files fall into micro-batches.
    """
    schema = T.StructType([T.StructField(BATCH_COLUMN, T.LongType())])

    def write(files: DataFrame, _: int) -> None:
        for row in files.distinct().orderBy(BATCH_COLUMN).collect():  # batch numbers only
            handle(row[BATCH_COLUMN])

    written = jobs.read_parquet_stream(spark, path, schema)
    return jobs._start(written.writeStream.foreachBatch(write), checkpoint, available_now=True)


def export_rewritten(spark: SparkSession, work_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Documents of the rows of ``stream_enrich_two_sided``, with the manifest version that they hold for."""
    columns = [f.name for f in schemas.ENRICHED_EVENT.fields]

    def export(batch_id: int) -> None:
        rows = spark.read.parquet(f"{work_dir}/rows/{BATCH_COLUMN}={batch_id:012d}")
        _write_documents(_documents(rows, columns, ENRICHED, batch_id, F.col("flight_number"),
                                    F.col("manifest_version")), out_dir, ENRICHED, batch_id)

    return follow_batches(spark, f"{work_dir}/rows", export, checkpoint)


def export_revised(spark: SparkSession, table: KeyedTable, index: str, out_dir: str,
                   checkpoint: str) -> StreamingQuery:
    """A new document for each row of a table keyed by flight that a batch added or changed.

    A batch also holds rows that an arrival touched but left as they were; they
    are told by comparison with the table before the batch.
    """
    columns = [f.name for f in table.schema.fields]

    def export(batch_id: int) -> None:
        rows = spark.read.schema(table.schema).parquet(f"{table.path}/{BATCH_COLUMN}={batch_id:012d}")
        changed = rows.subtract(table.read(before=batch_id))
        _write_documents(_documents(changed, columns, index, batch_id, F.col("flight_number"), F.lit(batch_id)),
                         out_dir, index, batch_id)

    return follow_batches(spark, table.path, export, checkpoint)


def exported_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """All documents ever exported, those of earlier versions included."""
    docs = read_if_present(spark.read.schema(DOCUMENT).json, out_dir)
    return spark.createDataFrame([], DOCUMENT) if docs is None else docs


def newest_per_flight(docs: DataFrame) -> DataFrame:
    """Each flight's document of the latest version."""
    newest = docs.groupBy("index", "flight_number").agg(F.max("version").alias("version"))
    return docs.join(newest, ["index", "flight_number", "version"], "left_semi")


# ------------------------------------------------------------------------ chains

def export_derived_tables(spark: SparkSession, events: DataFrame, schedule: DataFrame, manifest: DataFrame,
                          run_dir: str) -> DataFrame:
    """Export enriched events and flight performance as documents while events and schedules stream in.

    ``manifest`` is loaded before the first run.  Each call consumes what the two
    streams hold beyond the last call, and returns the documents that are
    current then: those of all enriched events, and the newest of each flight's
    performance.  Documents of earlier versions stay in their index.
    """
    state, docs = f"{run_dir}/checkpoints", f"{run_dir}/documents"
    enriched_path = f"{run_dir}/{ENRICHED}"
    table = jobs.performance_table(spark, f"{run_dir}/{PERFORMANCE}").declare()
    finish(jobs.stream_enrich_events(events, manifest, enriched_path, f"{state}/enrich"),
           jobs.stream_flight_performance(spark, schedule, events, table.path, f"{state}/performance"))
    exports = [export_revised(spark, table, PERFORMANCE, docs, f"{state}/export-performance")]
    if read_if_present(spark.read.parquet, enriched_path) is not None:
        enriched = jobs.read_parquet_stream(spark, enriched_path, schemas.ENRICHED_EVENT)
        exports.append(export_appended(enriched, ENRICHED, docs, f"{state}/export-enriched"))
    finish(*exports)
    exported = exported_documents(spark, docs)
    return exported.where(F.col("index") == ENRICHED).unionByName(
        newest_per_flight(exported.where(F.col("index") == PERFORMANCE))).select("index", "doc_id", "body")


def run_flow(spark: SparkSession, messages: DataFrame, run_dir: str) -> None:
    """Take all new messages through the whole chain; call again when more have arrived.

    ``messages`` is a stream of raw records.  The chain types the feeds, keeps
    enriched events, flight performance and alerts current, and exports search
    documents.  Nothing is dropped for being late, and a call that was cut
    short is completed by the next one.
    """
    feeds, state, docs = f"{run_dir}/feeds", f"{run_dir}/checkpoints", f"{run_dir}/documents"
    finish(*type_feeds(messages, feeds, f"{state}/feeds"),
           jobs.stream_index_export(messages, f"{run_dir}/raw", f"{state}/raw"))
    if any(read_if_present(spark.read.parquet, f"{feeds}/{topic}") is None for topic in schemas.FEEDS):
        return  # no message has ever arrived
    events, manifest, schedule = (typed_stream(spark, feeds, topic)
                                  for topic in ("irops_events", "flight_manifest", "flight_schedule"))
    table = jobs.performance_table(spark, f"{run_dir}/{PERFORMANCE}").declare()
    finish(jobs.stream_enrich_two_sided(spark, events, manifest, f"{run_dir}/enriched", f"{state}/enrich"),
           jobs.stream_flight_performance(spark, schedule, events, table.path, f"{state}/performance"))
    exports = [export_revised(spark, table, PERFORMANCE, docs, f"{state}/export-performance")]
    rows = read_if_present(spark.read.parquet, f"{run_dir}/enriched/rows")
    if rows is not None:
        # Manifests only ever add alerts, so rows of an earlier version do no harm here.
        enriched = jobs.read_parquet_stream(spark, f"{run_dir}/enriched/rows", rows.schema)
        exports += [export_rewritten(spark, f"{run_dir}/enriched", docs, f"{state}/export-enriched"),
                    jobs.stream_notifications(spark, enriched, f"{run_dir}/sms_notification", f"{state}/alerts")]
    finish(*exports)


def flow_documents(spark: SparkSession, run_dir: str) -> DataFrame:
    """The documents that are current after ``run_flow``: none of a row since rewritten or revised."""
    exported = exported_documents(spark, f"{run_dir}/documents")
    versions = jobs.current_versions(spark, f"{run_dir}/enriched")
    enriched = jobs.of_current_version(
        exported.where(F.col("index") == ENRICHED).withColumnRenamed("version", "manifest_version"), versions)
    performance = newest_per_flight(exported.where(F.col("index") == PERFORMANCE))
    columns = ["index", "doc_id", "body"]
    return enriched.select(*columns).unionByName(performance.select(*columns)).unionByName(
        jobs.exported_documents(spark, f"{run_dir}/raw"))
