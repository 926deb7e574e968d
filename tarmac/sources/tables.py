"""Reading the feed tables from a folder of Parquet files.

A folder holds one ``{name}.parquet`` per table: the five typed feeds
(``irops_events``, ``flight_schedule``, ``flight_manifest``,
``hotel_inventory``, ``transport_availability``), the raw topic records
(``feed_messages``) and the landing-folder files (``feed_files``).

Tables are read as they are stored.  Where few large row groups would leave
cores idle, set ``spark.tarmac.scanPartitions``: every table read is then spread
over that many partitions, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "irops_events", "flight_schedule", "flight_manifest", "hotel_inventory",
    "transport_availability", "feed_messages", "feed_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


SCAN_PARTITIONS_CONF = "spark.tarmac.scanPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed table.  Projection and filters applied later reach the Parquet scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
