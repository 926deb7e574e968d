"""Reading corpus tables, and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, by Spark's own reader, so any store it can reach will do."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Work that several later steps use is done once, and a lost executor costs
    a file read rather than a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
