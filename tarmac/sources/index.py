"""Search documents: ``(index, doc_id, body)`` rows written grouped by index.

Raw topics are exported unchanged: one document per message, replays
included, because record keys are ignored; ``doc_id`` joins topic, partition
and offset with ``+``.  Derived tables are exported one document per row with
the row as a JSON object (nulls written, timestamps as ISO text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.registry import row_json
from tarmac.sources.topics import unreadable_reason

# Topics whose messages are exported as they are.
RAW_INDEXED_TOPICS = ("hotel_inventory", "transport_availability", "flight_schedule")

def index_raw_topics(messages: DataFrame,
                     topics: Sequence[str] = RAW_INDEXED_TOPICS,
                     partition: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(documents, rejected)`` for the messages of the chosen topics.

    ``rejected`` lists ``(topic, msg_offset, reason)`` for values that are null,
    empty or not a JSON object; they are reported, not indexed.
    """
    m = messages.where(F.col("topic").isin(*topics)) \
        .select("topic", "msg_offset", "value",
                unreadable_reason(F.col("value")).alias("reason"))
    rejected = m.where(F.col("reason").isNotNull()).select("topic", "msg_offset", "reason")
    return message_documents(m.where(F.col("reason").isNull()), partition), rejected


def message_documents(readable: DataFrame, partition: int = 0) -> DataFrame:
    """One document per message, its value unchanged."""
    return readable.select(
        F.col("topic").alias("index"),
        F.concat_ws("+", "topic", F.lit(str(partition)), F.col("msg_offset").cast("string"))
        .alias("doc_id"),
        F.col("value").alias("body"))


def index_rows(df: DataFrame, index: str) -> DataFrame:
    """One document per row of ``df``: body = the row as JSON with every column."""
    return index_json(df.select(row_json(df.columns).alias("json")), index)


def index_json(bodies: DataFrame, index: str) -> DataFrame:
    """One document per JSON object text in column ``json``.

    ``doc_id`` is the index name with a per-row id that is unique within the
    index (duplicate rows included) and stable for a given input partitioning.
    """
    doc_id = F.concat_ws("-", F.lit(index), F.monotonically_increasing_id().cast("string"))
    return bodies.select(F.lit(index).alias("index"), doc_id.alias("doc_id"),
                         F.col("json").alias("body"))


def write_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON lines, one folder per index; return them read back."""
    docs.write.mode("errorifexists").partitionBy("index").json(path)
    back = docs.sparkSession.read.schema("doc_id string, body string, index string").json(path)
    return back.select("index", "doc_id", "body")
