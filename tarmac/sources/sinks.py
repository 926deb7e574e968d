"""Tables on plain Parquet: created from a query, declared then filled, or keyed.

* ``create_table_as`` writes a query result; the schema comes from the query.
* ``declare_table`` / ``insert_into`` declare a typed table first and fill it
  by position, casting to the declared types.
* ``KeyedTable`` is an upsert table (the last write for a key wins).  Each
  write goes to its own ``batch=N`` folder, overwritten on a retry, so a
  re-run batch (a lost executor, a restarted stream) never duplicates rows.
  Readers resolve the newest batch per key.  Every ``COMPACT_EVERY`` batches the
  current rows are saved as a snapshot, so readers open no older batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.latest import latest_per_key

BATCH_COLUMN = "batch"
# A keyed table saves a snapshot of its rows after so many batches.
COMPACT_EVERY = 50

SNAPSHOTS = "last_batch long, name string"

# Error conditions of a folder that does not exist, and of one without any data file.
NO_DATA = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_present(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """``read(path)``, or None if nothing has been written there; any other failure is raised."""
    try:
        return read(path)
    except AnalysisException as error:
        if error.getCondition() in NO_DATA:
            return None
        raise


def create_table_as(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later jobs start from
    files, not from the plan that made them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def declare_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty typed table (its schema is kept beside the data)."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def insert_into(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Append ``df`` to a declared table by column position, cast to the declared types."""
    schema = spark.read.parquet(path).schema
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{path}: expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols = [F.col(f"`{src}`").cast(f.dataType).alias(f.name)
            for src, f in zip(df.columns, schema.fields)]
    df.select(*cols).write.mode("append").parquet(path)


class KeyedTable:
    """An upsert table on Parquet, one ``batch=N`` folder per write."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], compact_every: int = COMPACT_EVERY) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def declare(self) -> KeyedTable:
        """Create the table folder with its schema and keys, holding no rows.

        A table that is there already stays as it is; other columns, types or
        keys than it was declared with are an error.
        """
        meta = {"columns": [[f.name, f.dataType.simpleString()] for f in self.schema], "keys": self.keys}
        stored = read_if_present(self.spark.read.text, f"{self.path}/_table")
        found = None if stored is None else stored.first()
        if found is None:
            self.spark.createDataFrame([(json.dumps(meta),)], "value string") \
                .coalesce(1).write.mode("overwrite").text(f"{self.path}/_table")
        elif json.loads(found.value) != meta:
            raise ValueError(f"{self.path} was declared as {found.value}, not as {json.dumps(meta)}")
        return self

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id:012d}"

    def upsert(self, changes: DataFrame, batch_id: int,
               order: Sequence[str] | None = None) -> None:
        """Write one batch of changes.

        The batch is first reduced to one row per key (the greatest ``order``
        wins, else any row of identical content).
        The batch folder is overwritten, so re-running a batch id is idempotent.
        """
        self.declare()
        cols = [f.name for f in self.schema.fields]
        changes = latest_per_key(changes, self.keys, list(order or cols), list(changes.columns))
        out = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out.select(*cols).write.mode("overwrite").parquet(self._batch_path(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self._save_snapshot(batch_id)

    def _save_snapshot(self, batch_id: int) -> None:
        """Save the rows that are current after a batch; readers learn of them once they are complete.

        A re-run batch saves a snapshot of its own, so none is ever rewritten.
        """
        name = uuid.uuid4().hex
        self._current(self._snapshot(batch_id), batch_id + 1).write.parquet(f"{self.path}/_snapshots/{name}")
        self.spark.createDataFrame([(batch_id, name)], SNAPSHOTS).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_snapshot_list")

    def _snapshot(self, before: int | None) -> tuple[int, str] | None:
        """Last batch and name of the newest snapshot, of those from earlier batches than ``before``."""
        listed = read_if_present(self.spark.read.schema(SNAPSHOTS).parquet, f"{self.path}/_snapshot_list")
        if listed is None:
            return None
        if before is not None:
            listed = listed.where(F.col("last_batch") < before)
        newest = listed.agg(F.max(F.struct("last_batch", "name")).alias("newest")).first().newest
        return newest and tuple(newest)

    def compact_to(self, path: str) -> KeyedTable:
        """Write the current rows as the first batch of a new table at ``path``.

        Readers of the new table resolve one batch instead of many.  The old
        folder is left in place; removing it is the caller's decision.
        """
        target = KeyedTable(self.spark, path, self.schema, self.keys).declare()
        current = self.read()
        cols = [f.name for f in self.schema.fields]
        current.select(*cols).write.mode("overwrite").parquet(target._batch_path(0))
        return target

    def read(self, before: int | None = None) -> DataFrame:
        """Current rows: per key, the row of its newest batch, found in one pass.

        With ``before``, the rows that were current when that batch was written.
        """
        return self._current(self._snapshot(before), before)

    def _current(self, snapshot: tuple[int, str] | None, before: int | None) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        df = read_if_present(self.spark.read.schema(full).parquet, self.path)
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.where(F.col(BATCH_COLUMN) < before)
        if snapshot is not None:
            last, name = snapshot
            df = df.where(F.col(BATCH_COLUMN) > last).unionByName(
                self.spark.read.schema(self.schema).parquet(f"{self.path}/_snapshots/{name}")
                .withColumn(BATCH_COLUMN, F.lit(last).cast("long")))
        cols = [f.name for f in self.schema.fields]
        return df.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), BATCH_COLUMN).alias("_newest")) \
            .select("_newest.*")
