"""Landing folders of JSON files, turned into keyed topic records.

A landing drop has three folders: ``irops_events`` (one event per file, in
file-name order, ``.json`` only; ``.json.nouse`` files are disabled),
``schedules`` (files holding a ``schedules`` array, one record per element)
and ``reference`` (one manifest, hotel or transport document per file, the
topic named by the file name's prefix).

The functions take a DataFrame of files ``(path, file_name, folder, content)``;
``read_landing_files`` builds it from real folders with one record per file,
so executors read the files in parallel.  ``file_records`` parses each file once;
the records to load and the report of a load both come from its result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.jsontypes import field, parse_document
from tarmac.operators.ordered import sequence_numbers

EVENTS_FOLDER = "irops_events"
SCHEDULES_FOLDER = "schedules"
REFERENCE_FOLDER = "reference"

# File group name -> landing folder.
GROUPS = {"schedules": SCHEDULES_FOLDER, "reference": REFERENCE_FOLDER, "events": EVENTS_FOLDER}

# Reference file name prefix (= topic) -> field that keys its records.
REFERENCE_KEYS = {
    "flight_manifest": "flight",
    "hotel_inventory": "location",
    "transport_availability": "route",
}


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root/<folder>/`` as ``(path, file_name, folder, modified, content)``.

    An empty file has an empty ``content`` and no ``modified`` time.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    filled = raw.select("path", F.col("modificationTime").alias("modified"),
                        F.decode("content", "UTF-8").alias("content"))
    # Spark lists zero-byte files but never scans them: they are the listed paths
    # without a scanned one.  Only paths are compared; no content is read for that.
    # Listed ones are URIs: percent-encoded, with ``///`` where ``path`` has one slash.
    listed = spark.createDataFrame([(re.sub(r"^([^:/]+:)///", r"\1/", unquote(uri)),) for uri in raw.inputFiles()],
                                   "path string")
    empty = listed.join(raw.select("path"), "path", "left_anti") \
        .select("path", F.lit(None).cast("timestamp").alias("modified"), F.lit("").alias("content"))
    return filled.unionByName(empty).select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("folder"),
        "modified", "content")


def scan_json_documents(files: DataFrame) -> DataFrame:
    """One record per file: its path and whole text, byte for byte, unparsed."""
    return files.select("path", F.col("content").alias("value"))


def _is_event_file(file_name: Column) -> Column:
    return file_name.endswith(".json")


def scan_event_directory(files: DataFrame) -> DataFrame:
    """Event files in name order per directory, keyed by file stem (1-based ``seq``)."""
    ev = files.where((F.col("folder") == EVENTS_FOLDER) & _is_event_file(F.col("file_name")))
    ev = ev.select(
        F.regexp_replace("path", r"/[^/]*$", "").alias("directory"),
        F.regexp_replace("file_name", r"\.json$", "").alias("key"),
        F.col("content").alias("value"),
        "file_name",
    )
    numbered = sequence_numbers(ev, ["directory"], ["file_name"], name="_seq0")
    return numbered.select("directory", "key", "value",
                           (F.col("_seq0") + 1).cast("int").alias("seq"))


def split_schedule_envelope(files: DataFrame) -> DataFrame:
    """One record per element of a schedule file's ``schedules`` array, as JSON text."""
    s = files.where(F.col("folder") == SCHEDULES_FOLDER)
    arr = F.try_variant_get(parse_document(F.col("content")), "$.schedules", "array<variant>")
    return (s.select("path", F.posexplode(arr).alias("position", "_element"))
            .select("path", F.col("position").cast("int").alias("position"),
                    F.to_json("_element").alias("value")))


def _reference_topic(file_name: Column) -> Column:
    pattern = "^(" + "|".join(REFERENCE_KEYS) + ")"
    return F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit(""))


def _file_topic(folder: Column, file_name: Column) -> Column:
    return (F.when(folder == EVENTS_FOLDER, F.lit("irops_events"))
            .when(folder == SCHEDULES_FOLDER, F.lit("flight_schedule"))
            .when(folder == REFERENCE_FOLDER, _reference_topic(file_name)))


def file_records(files: DataFrame) -> DataFrame:
    """``(topic, key, value, source_path, position, failed)`` of every file that belongs to a topic.

    A file gives one row per record, ``position`` counting from 0.  A file
    without records gives one row without ``position``, whose ``failed`` tells
    whether its text is empty or not valid JSON.
    """
    folder, name = F.col("folder"), F.col("file_name")
    schedules, events = folder == SCHEDULES_FOLDER, folder == EVENTS_FOLDER
    # The parsed text is a column of its own, so that each file is parsed once.
    parsed = files.withColumn("topic", _file_topic(folder, name)).where(F.col("topic").isNotNull()) \
        .select("topic", "path", schedules.alias("split"), (events & ~_is_event_file(name)).alias("skipped"),
                F.when(events, F.regexp_replace(name, r"\.json$", "")).alias("stem"),
                F.when(~schedules, F.col("content")).alias("whole"),
                parse_document(F.col("content")).alias("document"))
    elements = F.when(F.col("skipped") | F.col("document").isNull(), None) \
        .when(F.col("split"), F.try_variant_get("document", "$.schedules", "array<variant>")) \
        .otherwise(F.array("document"))
    rows = parsed.select("topic", "path", "split", "stem", "whole",
                         (~F.col("skipped") & F.col("document").isNull()).alias("failed"),
                         F.posexplode_outer(elements).alias("position", "element"))
    element = F.col("element")
    flight = field(element, "flight_number")
    key = F.when(F.col("split") & flight.isNull(), F.lit("UNKNOWN")) \
        .when(F.col("split"), F.try_variant_get(flight, "$", "string"))
    for topic, name_of_key in REFERENCE_KEYS.items():
        key = key.when(F.col("topic") == topic, F.try_variant_get(element, f"$['{name_of_key}']", "string"))
    has_record = F.col("position").isNotNull()
    return rows.select(
        "topic", F.when(has_record, key.otherwise(F.col("stem"))).alias("key"),
        F.when(has_record, F.when(F.col("split"), F.to_json(element)).otherwise(F.col("whole"))).alias("value"),
        F.col("path").alias("source_path"), "position", "failed")


def sent_records(records: DataFrame) -> DataFrame:
    """The records among the rows of ``file_records``: ``(topic, key, value, source_path, position)``."""
    return records.where(F.col("position").isNotNull()).drop("failed")


def load_feed_files(files: DataFrame, groups: Iterable[str] = tuple(GROUPS)) -> DataFrame:
    """Keyed topic records ``(topic, key, value, source_path, position)`` of the chosen groups.

    Reference and event files may hold any JSON value, not only objects.  Empty
    and invalid files give no record (``ingest_report`` counts them); identical
    files give identical records.
    """
    chosen = set(groups)
    unknown = chosen - set(GROUPS)
    if unknown:
        raise ValueError(f"unknown file groups: {sorted(unknown)}")
    return sent_records(file_records(files.where(F.col("folder").isin([GROUPS[g] for g in sorted(chosen)]))))


def route_feed_datasets(files: DataFrame, groups: Iterable[str] = tuple(GROUPS)) -> DataFrame:
    """``(topic, key, value)`` records of the chosen groups; a group without files gives none."""
    return load_feed_files(files, groups).select("topic", "key", "value")


def ingest_report(records: DataFrame) -> DataFrame:
    """Per topic: records sent and files that failed (empty or not valid JSON), from ``file_records``.

    Files skipped for their name (``.json.nouse``) count in neither column, but
    their topic has a row.
    """
    return records.groupBy("topic").agg(F.count("position").alias("sent"), F.count_if("failed").alias("failed"))
