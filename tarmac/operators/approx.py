"""Dashboard aggregates over the whole event history: quantiles, distinct counts, top-k, samples.

Each uses a mergeable summary that Spark combines map-side (quantile sketch,
HyperLogLog++, partial counts), so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_delay_quantiles_by_airline(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per airline: event count and approximate p50/p90/p99 of reported delays.

    ``percentile_approx`` returns a reported value whose rank is within
    ``1/accuracy`` of the row count of the exact rank.
    """
    rows = events.where(F.col("delay_minutes").isNotNull())
    q = F.percentile_approx("delay_minutes", list(QUANTILES), accuracy)
    agg = rows.groupBy("airline").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select("airline", "events",
                      *[F.col("_q")[i].cast("bigint").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_affected_pnrs(events: DataFrame, manifest: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """Per manifest airline: approximate distinct bookings on flights with any event."""
    disrupted = events.where(F.col("flight_number").isNotNull()) \
        .select(F.col("flight_number").alias("flight")).distinct()
    m = manifest.join(disrupted, "flight", "left_semi")
    pnrs = m.select("airline", F.explode("passengers.pnr").alias("pnr")) \
        .where(F.col("pnr").isNotNull())
    return pnrs.groupBy("airline").agg(F.approx_count_distinct("pnr", rsd).alias("approx_pnrs"))


def top_disrupted_flights(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flight numbers with the most events, ranked (ties by flight number).

    Counts are exact: they are partial-aggregated per partition, so the only
    shuffle carries one row per flight and partition; the top-k is taken per
    partition and merged (``TakeOrderedAndProject``).
    """
    counts = events.where(F.col("flight_number").isNotNull()) \
        .groupBy("flight_number").agg(F.count(F.lit(1)).alias("approx_events"))
    top = counts.orderBy(F.col("approx_events").desc(), F.col("flight_number").asc()).limit(k)
    w = Window.orderBy(F.col("approx_events").desc(), F.col("flight_number").asc())
    return top.select("flight_number", "approx_events",
                      F.row_number().over(w).cast("int").alias("rank"))


def sample_events_by_airline(events: DataFrame, per_stratum: int = 100,
                             seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` events per airline, uniformly without replacement.

    Every row's key is a hash of the seed, its values, and a number among
    identical rows, so the sample doesn't depend on where rows lie.  Each partition keeps only its
    ``per_stratum`` smallest keys per airline, and the final choice ranks at
    most partitions x ``per_stratum`` candidates per airline, so a dominant
    airline never lands whole in one task.
    """
    cols = ["airline", "event_id", "msg_ts", "flight_number", "status", "timestamp"]
    copies = events.groupBy(*cols).agg(F.count("*").cast("int").alias("_n"))
    keyed = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))) \
        .withColumn("_r", F.xxhash64(F.lit(seed), *cols, "_copy")) \
        .withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", "airline").orderBy("_r")
    candidates = keyed.withColumn("_lr", F.row_number().over(local)) \
        .where(F.col("_lr") <= per_stratum)
    final = Window.partitionBy("airline").orderBy("_r")
    chosen = candidates.withColumn("_fr", F.row_number().over(final)) \
        .where(F.col("_fr") <= per_stratum)
    return chosen.select(*cols)


TOP_DISRUPTED_FLIGHTS_SQL = """
SELECT flight_number, count(*) AS approx_events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, flight_number) AS INTEGER) AS rank
FROM irops_events WHERE flight_number IS NOT NULL
GROUP BY flight_number
ORDER BY approx_events DESC, flight_number
LIMIT 20
"""
