"""Structured Streaming versions of the jobs, with keyed upsert sinks.

Every job here gives, after all input has been consumed (across any number
of stops and restarts from its checkpoint), the same table as its batch
counterpart.  Late and out-of-order rows are never dropped: no watermark is
declared, so aggregation state keeps every key (use the RocksDB state store
provider set by ``tarmac.session``).

Keyed results use the update output mode: each micro-batch carries the full
current aggregate of every key it touched, and ``foreachBatch`` upserts it
into a ``KeyedTable`` folder named after the batch id.  A batch replayed after
a failure overwrites its own folder, so every row is written once.

The two-sided enrichment has no unique key and needs all events of a flight
whenever its manifest changes.  Rather than keeping every event in state, it
appends both inputs to stores bucketed by flight and keeps a manifest version
per flight: a flight is recomputed in full only when its manifests change;
new events of other flights are enriched alone and appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.functions.times import minutes_between, strict_utc
from tarmac.operators import enrichment, notifications
from tarmac.operators.performance import ARRIVED, DIVERTED
from tarmac.sources import index as index_src
from tarmac.sources import topics
from tarmac.sources.sinks import KeyedTable, read_if_present

FLIGHT_BUCKETS = 64
# Up to so many flights, Parquet's Bloom filters tell which row groups hold them; Spark turns longer
# lists into a range (spark.sql.parquet.pushdown.inFilterThreshold).
LISTED_FLIGHTS = 10
# What a Bloom filter is sized for: distinct flights in a file of one bucket.
FLIGHTS_PER_FILE = 10_000


def store_by_flight(rows: DataFrame, key: str, path: str) -> None:
    """Write rows by ``flight_bucket`` so that those of a few flights can be read alone.

    Each file is sorted by flight and has a Bloom filter of its flights.
    """
    rows.withColumn("flight_bucket", F.pmod(F.xxhash64(key), F.lit(FLIGHT_BUCKETS))) \
        .sortWithinPartitions("flight_bucket", key).write.mode("overwrite") \
        .option(f"parquet.bloom.filter.enabled#{key}", "true") \
        .option(f"parquet.bloom.filter.expected.ndv#{key}", str(FLIGHTS_PER_FILE)) \
        .partitionBy("flight_bucket").parquet(path)


def of_flights(stored: DataFrame, key: str, flights: DataFrame) -> DataFrame:
    """Rows of ``store_by_flight`` whose ``key`` is among ``flights`` (column ``flight``, distinct, not null).

    Reads only the flights' buckets and, for a few flights, only row groups that may hold them.
    """
    bucket = F.pmod(F.xxhash64("flight"), F.lit(FLIGHT_BUCKETS)).alias("bucket")
    # At most FLIGHT_BUCKETS small integers and LISTED_FLIGHTS + 1 flights reach the driver.
    buckets = [r.bucket for r in flights.select(bucket).distinct().collect()]
    listed = [r.flight for r in flights.limit(LISTED_FLIGHTS + 1).collect()]
    rows = stored.where(F.col("flight_bucket").isin(buckets))
    if len(listed) <= LISTED_FLIGHTS:
        return rows.where(F.col(key).isin(listed))
    return rows.join(flights.select(F.col("flight").alias(key)), key, "left_semi")


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; each new file is new input."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def read_kafka_records(spark: SparkSession, servers: str, topic_names: list[str]) -> DataFrame:
    """Raw feed records from Kafka as ``(topic, msg_offset, msg_key, msg_ts, value)``.

    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topic_names))
           .option("startingOffsets", "earliest").load())
    return raw.select("topic", F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("timestamp").alias("msg_ts"),
                      F.col("value").cast("string").alias("value"))


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _upsert_each_batch(table: KeyedTable,
                       transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        table.upsert(rows, batch_id)
    return write


# ------------------------------------------------------------------ ingestion

def stream_ingest_feeds(messages: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Type the five feeds as messages arrive; unreadable messages go to a quarantine.

    Each micro-batch is written to ``<table>/batch=N`` (overwritten on replay),
    so a restart never writes a message twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        suffix = f"batch={batch_id:012d}"
        for topic in schemas.FEEDS:
            typed, _ = topics.ingest_feed(batch, topic)
            typed.write.mode("overwrite").parquet(f"{out_dir}/{topic}/{suffix}")
        # One quarantine write for all feeds, partitioned by topic.
        batch.where(F.col("topic").isin(*schemas.FEEDS)) \
            .select("topic", "msg_offset", topics.unreadable_reason(F.col("value")).alias("reason")) \
            .where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").partitionBy("topic").parquet(f"{out_dir}/quarantine/{suffix}")
        batch.unpersist()

    return _start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def ingested_counts(spark: SparkSession, out_dir: str, message_topics: DataFrame) -> DataFrame:
    """Per topic with messages: rows written to its typed table and messages quarantined."""
    parts = []
    for topic in schemas.FEEDS:
        typed = read_if_present(spark.read.parquet, f"{out_dir}/{topic}")
        if typed is not None:
            parts.append(typed.select(F.lit(topic).alias("topic"), F.lit(1).alias("typed"),
                                      F.lit(0).alias("bad")))
    quarantined = read_if_present(spark.read.parquet, f"{out_dir}/quarantine")
    if quarantined is not None:
        parts.append(quarantined.select("topic", F.lit(0).alias("typed"), F.lit(1).alias("bad")))
    present = message_topics.select("topic").distinct()
    if not parts:
        return present.select("topic", F.lit(0).cast("bigint").alias("typed_rows"),
                              F.lit(0).cast("bigint").alias("quarantined"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("topic").agg(F.sum("typed").cast("bigint").alias("typed_rows"),
                                       F.sum("bad").cast("bigint").alias("quarantined"))
    return present.join(counts, "topic", "left").select(
        "topic", F.coalesce("typed_rows", F.lit(0)).cast("bigint").alias("typed_rows"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"))


# ----------------------------------------------------------------- enrichment

def stream_enrich_events(events: DataFrame, manifest: DataFrame, out_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Enrich events as they arrive against manifests loaded before the stream (append only).

    A stream-static left join; the file sink's commit log makes every
    micro-batch land exactly once across restarts.  The passenger summary is
    computed once when the stream first starts and saved beside the output:
    micro-batches and restarts read the saved summary instead of aggregating
    all manifests again.
    """
    summary_path = f"{out_path.rstrip('/')}_manifest_summary"
    read = manifest.sparkSession.read.parquet
    summary = read_if_present(read, summary_path)
    if summary is None:
        enrichment.passenger_summary(manifest).write.mode("overwrite").parquet(summary_path)
        summary = read(summary_path)
    enriched = enrichment.enrich_events(events, summary)
    writer = enriched.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, available_now)


def stream_passenger_summary(spark: SparkSession, manifest: DataFrame, table_path: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per (flight, list) passenger summary current as manifests arrive.

    State is one counter per distinct list; each touched group's summary row
    is rebuilt from its list and count and upserted in place.
    """
    counts = (manifest.select("flight", "passengers").where(F.size("passengers") > 0)
              .groupBy("flight", "passengers").agg(F.count(F.lit(1)).alias("copies")))
    table = passenger_summary_table(spark, table_path)

    def rows(batch: DataFrame) -> DataFrame:
        return enrichment.summarise_lists(batch, keep_list=True)

    writer = counts.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table, rows))
    return _start(writer, checkpoint, available_now)


SUMMARY_KEYED = T.StructType(schemas.PASSENGER_SUMMARY.fields + [
    T.StructField("passengers", schemas.MANIFEST["passengers"].dataType)])


def passenger_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SUMMARY_KEYED, ["flight", "passengers"])


def stream_enrich_two_sided(spark: SparkSession, events: DataFrame, manifest: DataFrame,
                            work_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Enrichment where events and manifests both stream in, in any order.

    Each micro-batch appends its events and manifests to stores bucketed by
    flight.  A flight whose manifests changed in the batch gets a new
    *manifest version* (the batch id) and all its rows are recomputed from the
    stores under that version, so a late manifest rewrites the rows of earlier
    events and null-padded rows disappear.  New events of any other flight are
    enriched alone against the flight's stored manifests and appended under
    its current version.  Readers keep, per flight, the rows of its current
    version.  A flight with a third of all events is therefore recomputed only
    when its manifest changes, not on every batch that brings it events.
    """
    ev_cols = [f.name for f in schemas.EVENT.fields] + ["msg_ts"]
    envelope = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("flight", T.StringType()),
        T.StructField("event", T.StructType([events.schema[c] for c in ev_cols])),
        T.StructField("manifest", T.StructType([manifest.schema[c] for c in manifest.columns])),
    ])
    e = events.select(F.lit("event").alias("kind"), F.col("flight_number").alias("flight"),
                      F.struct(*ev_cols).alias("event"),
                      F.lit(None).cast(envelope["manifest"].dataType).alias("manifest"))
    m = manifest.select(F.lit("manifest").alias("kind"), F.col("flight").alias("flight"),
                        F.lit(None).cast(envelope["event"].dataType).alias("event"),
                        F.struct(*manifest.columns).alias("manifest"))
    both = e.unionByName(m)
    ev_store, mf_store = f"{work_dir}/event_store", f"{work_dir}/manifest_store"
    no_manifests = spark.createDataFrame([], envelope["manifest"].dataType)
    no_events = spark.createDataFrame([], envelope["event"].dataType)

    def stored(path: str, empty: DataFrame, flights: DataFrame, key: str) -> DataFrame:
        df = read_if_present(spark.read.parquet, path)
        return empty if df is None else of_flights(df, key, flights)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        suffix = f"batch={batch_id:012d}"
        new_events = batch.where("kind = 'event'").select("event.*")
        new_manifests = batch.where("kind = 'manifest'").select("manifest.*") \
            .where(F.col("flight").isNotNull())
        store_by_flight(new_events.where(F.col("flight_number").isNotNull()), "flight_number",
                        f"{ev_store}/{suffix}")
        store_by_flight(new_manifests, "flight", f"{mf_store}/{suffix}")

        changed = new_manifests.select("flight").distinct()
        # Events without a flight number match no manifest; they stay under version -1.
        event_only = new_events.join(
            changed.withColumnRenamed("flight", "flight_number"), "flight_number", "left_anti")
        event_flights = event_only.select(F.col("flight_number").alias("flight")) \
            .where(F.col("flight").isNotNull()).distinct()

        # Flights with changed manifests: every row again, under the new version.
        recomputed = enrichment.enrich_irops_events(
            stored(ev_store, no_events, changed, "flight_number"),
            stored(mf_store, no_manifests, changed, "flight")) \
            .withColumn("manifest_version", F.lit(batch_id).cast("bigint"))
        # Other flights: only the new events, under the flight's current version.
        current = current_versions(spark, work_dir)
        appended = enrichment.enrich_irops_events(
            event_only, stored(mf_store, no_manifests, event_flights, "flight"))
        appended = appended.join(current, "flight_number", "left") \
            .withColumn("manifest_version", F.coalesce("manifest_version", F.lit(-1)))
        recomputed.unionByName(appended).write.mode("overwrite") \
            .parquet(f"{work_dir}/rows/{suffix}")
        # Only now do readers turn to the new versions: their rows are all there.
        changed.select(F.col("flight").alias("flight_number"),
                       F.lit(batch_id).cast("bigint").alias("manifest_version")) \
            .write.mode("overwrite").parquet(f"{work_dir}/versions/{suffix}")
        batch.unpersist()

    return _start(both.writeStream.foreachBatch(write), checkpoint, available_now)


def current_versions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per flight number, the batch id of its latest manifest change."""
    versions = read_if_present(spark.read.parquet, f"{work_dir}/versions")
    if versions is None:
        return spark.createDataFrame([], "flight_number string, manifest_version bigint")
    return versions.groupBy("flight_number").agg(F.max("manifest_version").alias("manifest_version"))


def two_sided_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current enriched rows of ``stream_enrich_two_sided``."""
    cols = [f.name for f in schemas.ENRICHED_EVENT.fields]
    rows = read_if_present(spark.read.parquet, f"{work_dir}/rows")
    if rows is None:
        return spark.createDataFrame([], schemas.ENRICHED_EVENT)
    return of_current_version(rows, current_versions(spark, work_dir)).select(*cols)


def of_current_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The ``rows`` written under their flight's current manifest version (-1: no manifest yet)."""
    current = versions.withColumnRenamed("manifest_version", "_current")
    return rows.join(current, "flight_number", "left") \
        .where(F.col("manifest_version") == F.coalesce("_current", F.lit(-1))).drop("_current")


# ---------------------------------------------------------------- performance

def stream_flight_performance(spark: SparkSession, schedule: DataFrame, events: DataFrame,
                              table_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Revise each flight's performance row whenever an event or a schedule arrives.

    One streaming aggregate per flight keeps the newest schedule version
    (``max_by`` on the offset) and the two maxima over events; state is
    constant per flight.  Flights without a schedule produce no row.
    """
    s = schedule.where(F.col("flight_number").isNotNull()).select(
        "flight_number", F.col("msg_offset").alias("_offset"),
        F.struct("destination", "scheduled_arrival").alias("_version"),
        F.lit(None).cast("string").alias("_loc"), F.lit(None).cast("string").alias("_time"))
    e = events.where(F.col("flight_number").isNotNull()).select(
        "flight_number", F.lit(None).cast("bigint").alias("_offset"),
        F.lit(None).cast("struct<destination:string,scheduled_arrival:string>")
        .alias("_version"),
        F.coalesce("current_location", "diversion_airport").alias("_loc"),
        F.col("timestamp").alias("_time"))
    agg = e.unionByName(s).groupBy("flight_number").agg(
        F.max_by("_version", "_offset").alias("_version"),
        F.max("_offset").alias("_offset"),
        F.max("_loc").alias("actual_landing_airport"),
        F.max("_time").alias("actual_landing_time"))
    table = performance_table(spark, table_path)

    def rows(batch: DataFrame) -> DataFrame:
        b = batch.where(F.col("_offset").isNotNull())
        dest = F.col("_version.destination")
        arr = F.col("_version.scheduled_arrival")
        delay = minutes_between(strict_utc(arr), strict_utc("actual_landing_time"))
        return b.select(
            "flight_number", dest.alias("scheduled_destination"),
            arr.alias("scheduled_arrival_time"), "actual_landing_airport",
            "actual_landing_time", delay.cast("int").alias("arrival_delay_minutes"),
            F.when(F.col("actual_landing_airport") == dest, F.lit(ARRIVED))
            .otherwise(F.lit(DIVERTED)).alias("arrival_status"))

    writer = agg.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table, rows))
    return _start(writer, checkpoint, available_now)


def performance_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.FLIGHT_PERFORMANCE, ["flight_number"])


# ------------------------------------------------------------- notifications

def stream_notifications(spark: SparkSession, enriched: DataFrame, table_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep connection alerts current from a stream of enriched rows (a chained job).

    State keeps the winning candidate per (event_id, pnr); updated keys are
    upserted each micro-batch.
    """
    c = notifications.alert_candidates(enriched) \
        .where(F.col("event_id").isNotNull() & F.col("pnr").isNotNull())
    order = F.struct("passenger_name", "onward_connection", "flight_number")
    agg = c.groupBy("event_id", "pnr").agg(
        F.max_by(F.struct(*notifications.NOTIFICATION_COLUMNS), order).alias("_row"))
    table = notification_table(spark, table_path)
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table, lambda b: b.select("_row.*")))
    return _start(writer, checkpoint, available_now)


def notification_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.SMS_NOTIFICATION, ["event_id", "pnr"])


# --------------------------------------------------------------------- events

DEDUPE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("msg_ts", T.TimestampType()),
    T.StructField("flight_number", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("delay_minutes", T.LongType()),
])


def stream_dedupe_events(spark: SparkSession, events: DataFrame, table_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One current row per event id as events stream in (the batch dedupe rule)."""
    cols = [f.name for f in DEDUPE_SCHEMA.fields]
    e = events.where(F.col("event_id").isNotNull()).select(*cols)
    order = F.struct("msg_ts", "status", "timestamp", "delay_minutes", "flight_number")
    agg = e.groupBy("event_id").agg(F.max_by(F.struct(*cols), order).alias("_row"))
    table = KeyedTable(spark, table_path, DEDUPE_SCHEMA, ["event_id"])
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table, lambda b: b.select("_row.*")))
    return _start(writer, checkpoint, available_now)


LATEST_STATUS_SCHEMA = T.StructType([
    T.StructField("flight_number", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("event_id", T.StringType()),
])


def stream_latest_flight_status(spark: SparkSession, events: DataFrame, table_path: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The status of each flight's latest event by event time, however late events arrive."""
    e = events.select("flight_number", "status", "msg_ts", "event_id",
                      strict_utc("timestamp").alias("event_time")) \
        .where(F.col("flight_number").isNotNull() & F.col("event_time").isNotNull())
    order = F.struct("event_time", "msg_ts", "event_id", "status")
    agg = e.groupBy("flight_number").agg(
        F.max_by(F.struct("flight_number", "status", "event_time", "event_id"), order)
        .alias("_row"))
    table = KeyedTable(spark, table_path, LATEST_STATUS_SCHEMA, ["flight_number"])
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table, lambda b: b.select("_row.*")))
    return _start(writer, checkpoint, available_now)


WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("destination", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("events", T.LongType()),
])


def stream_windowed_disruption_counts(spark: SparkSession, events: DataFrame, table_path: str,
                                      checkpoint: str,
                                      available_now: bool = True) -> StreamingQuery:
    """Hourly event counts per destination and status; late rows update their window.

    Without a watermark no window is ever closed, so a late event always
    lands in its hour; updated windows are upserted in place.
    """
    e = events.select("destination", "status", strict_utc("timestamp").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    agg = e.groupBy("destination", F.window("event_time", "1 hour").alias("w"), "status") \
        .agg(F.count(F.lit(1)).alias("events"))
    table = KeyedTable(spark, table_path, WINDOW_COUNT_SCHEMA,
                       ["destination", "window_start", "status"])
    writer = agg.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(
        table, lambda b: b.select("destination", F.col("w.start").alias("window_start"),
                                  "status", "events")))
    return _start(writer, checkpoint, available_now)


def windowed_disruption_counts(events: DataFrame) -> DataFrame:
    """The same counts in batch, over a whole table."""
    e = events.select("destination", "status", strict_utc("timestamp").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    return e.groupBy("destination", F.window("event_time", "1 hour").alias("w"), "status") \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select("destination", F.col("w.start").alias("window_start"), "status", "events")


# ---------------------------------------------------------------------- index

def stream_index_export(messages: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Export hotel, transport and schedule messages as documents as they arrive.

    Documents go to ``documents/batch=N/index=<topic>`` and rejected messages
    to ``rejected/batch=N``; a replayed batch overwrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        docs, rejected = index_src.index_raw_topics(batch)
        docs.write.mode("overwrite").partitionBy("index") \
            .json(f"{out_dir}/documents/batch={batch_id:012d}")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id:012d}")

    return _start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def exported_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """All documents written by ``stream_index_export``."""
    schema = "doc_id string, body string, batch long, index string"
    docs = read_if_present(spark.read.schema(schema).json, f"{out_dir}/documents")
    if docs is None:
        return spark.createDataFrame([], "index string, doc_id string, body string")
    return docs.select("index", "doc_id", "body")

