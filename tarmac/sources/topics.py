"""Topics: raw keyed records, typed feed tables and keyed record export.

Raw records are ``(topic, msg_offset, msg_key, msg_ts, value)`` with the value
a JSON text.  ``ingest_feed`` binds a feed's declared schema to its messages:
values that are null, empty or not a JSON object go to a quarantine with a
reason; every other message, replays included, becomes one typed row.
Fields are read by name with their exact JSON type (see
``tarmac.functions.jsontypes``); undeclared fields of events are kept as a
JSON object text.

``TopicStore`` is file-backed topic storage, partitioned by topic, with
offsets that count from 0 per topic without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.functions.jsontypes import field, parse_document, typed_value, undeclared_json
from tarmac.operators.ordered import sequence_numbers
from tarmac.sources.registry import JSON_OPTIONS
from tarmac.sources.sinks import create_table_as, read_if_present

# Feeds whose typed table keeps undeclared top-level fields as ``extra_json``.
KEEP_UNDECLARED = {"irops_events"}


def unreadable_reason(value: Column, document: Column | None = None) -> Column:
    """Why a message value cannot be typed, or NULL when it is a JSON object.

    ``document`` is the parsed value where the caller has it as a column already.
    """
    parsed = parse_document(value) if document is None else document
    starts_object = value.rlike(r"^[ \t\r\n]*\{")
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.trim(value, F.lit(" \t\r\n")) == "", F.lit("empty_value"))
            .when(parsed.isNull(), F.lit("invalid_json"))
            .when(~starts_object, F.lit("not_an_object")))


def typed_columns(value: Column, v: Column, schema: T.StructType, keep_undeclared: bool) -> list[Column]:
    """Declared fields of a JSON object, exactly typed, plus ``extra_json`` if kept.

    ``value`` is the object's text and ``v`` the parsed value.
    """
    # from_json keeps objects and arrays found in string fields as compact text
    # in their original key order; the variant decides whether a type is right.
    string_fields = [f for f in schema.fields if isinstance(f.dataType, T.StringType)]
    raw = F.from_json(value, T.StructType(string_fields)) if string_fields else None
    cols = []
    for f in schema.fields:
        raw_text = raw[f.name] if isinstance(f.dataType, T.StringType) else None
        cols.append(typed_value(field(v, f.name), f.dataType, raw_text).alias(f.name))
    if keep_undeclared:
        cols.append(undeclared_json(v, [f.name for f in schema.fields]).alias("extra_json"))
    return cols


def typed_rows(readable: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one feed, from its readable messages with their parsed value in ``document``."""
    return readable.select("msg_key", "msg_offset", "msg_ts", *typed_columns(
        F.col("value"), F.col("document"), schemas.FEEDS[topic], topic in KEEP_UNDECLARED))


def ingest_feed(messages: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` for one feed's messages.

    ``typed`` has ``msg_key, msg_offset, msg_ts``, the declared fields and, for
    events, ``extra_json``; ``quarantine`` has ``topic, msg_offset, reason``.
    """
    # The parsed value is a column of its own, so that the fields read it instead of parsing again.
    m = messages.where(F.col("topic") == topic) \
        .select("topic", "msg_key", "msg_offset", "msg_ts", "value",
                parse_document(F.col("value")).alias("document")) \
        .withColumn("reason", unreadable_reason(F.col("value"), F.col("document")))
    quarantine = m.where(F.col("reason").isNotNull()).select("topic", "msg_offset", "reason")
    return typed_rows(m.where(F.col("reason").isNull()), topic), quarantine


QUARANTINE = T.StructType([T.StructField("topic", T.StringType()), T.StructField("msg_offset", T.LongType()),
                           T.StructField("reason", T.StringType())])


def sort_messages(messages: DataFrame, path: str) -> DataFrame:
    """The feeds' messages saved by topic at ``path``, each with the ``reason`` why it is unreadable, or null.

    Jobs that take several feeds from one log read the whole log only here.
    """
    checked = messages.where(F.col("topic").isin(*schemas.FEEDS)).select(
        "topic", "msg_key", "msg_offset", "msg_ts", "value", unreadable_reason(F.col("value")).alias("reason"))
    return create_table_as(checked, path, partition_by=["topic"])


def keyed_records(df: DataFrame, topic: str, key: Column, fields: list[str]) -> DataFrame:
    """``(topic, key, value)``: each row's fields as a JSON object, nulls written as null."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS)
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def keyed_schedule_records(schedule: DataFrame) -> DataFrame:
    """Schedule rows back to topic records keyed by flight number, or UNKNOWN."""
    fields = [f.name for f in schemas.SCHEDULE.fields]
    key = F.coalesce(F.col("flight_number"), F.lit("UNKNOWN"))
    return keyed_records(schedule, "flight_schedule", key, fields)


def write_kafka_records(records: DataFrame, servers: str) -> None:
    """Produce ``(topic, key, value)`` records to Kafka (needs the Kafka connector)."""
    records.select("topic", "key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).save()


class TopicStore:
    """File-backed topics: ``path/load=<name>/topic=<name>/`` Parquet with ``msg_offset, key, value``.

    ``append`` numbers new records after the greatest stored offset of each
    topic, in the order given by ``order_cols``.  A load with a name is stored
    once, however often a scheduler repeats it; without a name, appending the
    same records again adds copies with new offsets.
    """

    SCHEMA = "msg_offset bigint, key string, value string, load string, topic string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame:
        stored = read_if_present(self.spark.read.schema(self.SCHEMA).parquet, self.path)
        return self.spark.createDataFrame([], self.SCHEMA) if stored is None else stored

    def append(self, records: DataFrame, order_cols: list[str], load: str | None = None) -> None:
        stored = self._stored()
        if load is not None and not stored.where(F.col("load") == load).isEmpty():
            return
        # The next offset of each topic is fetched before writing, so the
        # append never reads the folder it writes to.  One row per topic.
        ends = stored.groupBy("topic").agg((F.max("msg_offset") + 1).alias("_start"))
        ends = self.spark.createDataFrame(ends.collect(), "topic string, _start bigint")
        numbered = sequence_numbers(records, ["topic"], order_cols, name="_seq").join(F.broadcast(ends), "topic", "left")
        numbered.select(
            "topic", (F.coalesce("_start", F.lit(0)) + F.col("_seq")).alias("msg_offset"), "key", "value") \
            .withColumn("load", F.lit(load or uuid.uuid4().hex)) \
            .write.mode("append").partitionBy("load", "topic").parquet(self.path)

    def read(self) -> DataFrame:
        return self._stored().select("topic", "msg_offset", "key", "value")
