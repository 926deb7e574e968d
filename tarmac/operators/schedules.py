"""Flight schedules: revision history, codeshare mapping and delay propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.times import minutes_between, strict_utc
from tarmac.operators.latest import latest_per_key


def schedule_revision_history(schedule: DataFrame) -> DataFrame:
    """Each change of a flight's published schedule after its first version.

    Republications (same destination, departure and arrival as the previous
    row) are skipped.  A flight has a handful of schedule messages, so the
    per-flight window stays small even for a republished shuttle.
    """
    rows = schedule.where(F.col("flight_number").isNotNull()).select(
        "flight_number", "msg_offset", "destination", "scheduled_departure", "scheduled_arrival")
    w = Window.partitionBy("flight_number").orderBy("msg_offset")
    sig = F.struct("destination", "scheduled_departure", "scheduled_arrival")
    marked = rows.select("*", sig.alias("_sig"), F.lag(sig).over(w).alias("_prev_sig"))
    kept = marked.where(F.col("_prev_sig").isNull()
                        | ~F.col("_sig").eqNullSafe(F.col("_prev_sig")))
    kept = kept.select("*", F.lag("msg_offset").over(w).alias("previous_offset"),
                       F.lag("scheduled_arrival").over(w).alias("previous_arrival"),
                       F.lag("destination").over(w).alias("_prev_dest"))
    changes = kept.where(F.col("previous_offset").isNotNull())
    shift = minutes_between(strict_utc("previous_arrival"), strict_utc("scheduled_arrival"))
    return changes.select(
        "flight_number", "msg_offset", "previous_offset", "previous_arrival", "scheduled_arrival",
        shift.cast("int").alias("arrival_shift_minutes"),
        (~F.col("destination").eqNullSafe(F.col("_prev_dest"))).alias("destination_changed"))


def codeshare_event_mapping(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each event paired with every codeshare flight number of its flight's newest schedule."""
    newest = latest_per_key(schedule.where(F.col("flight_number").isNotNull()),
                            ["flight_number"], ["msg_offset"],
                            ["flight_number", "codeshare_flights"])
    shares = newest.select("flight_number", F.explode("codeshare_flights").alias("c")).select(
        "flight_number", F.col("c.airline").alias("codeshare_airline"),
        F.col("c.flight_number").alias("codeshare_flight_number"))
    e = events.where(F.col("flight_number").isNotNull()) \
        .select("event_id", "flight_number", "status")
    return e.join(shares, "flight_number", "inner").select(
        "event_id", "flight_number", "status", "codeshare_airline", "codeshare_flight_number")


def aircraft_rotation_delay_propagation(schedule: DataFrame, events: DataFrame) -> DataFrame:
    """Delays carried down each aircraft's sequence of flights.

    With slack_i the ground time before flight i, the recurrence
    ``p_i = max(own_i, p_{i-1} - slack_i)`` has the closed form
    ``p_i = max_{j<=i}(own_j + S_j) - S_i`` where ``S_i`` is the running sum of
    slack, so two running window aggregates per registration compute it
    without a sequential loop.
    """
    cols = ["flight_number", "aircraft_registration", "scheduled_departure", "scheduled_arrival"]
    newest = latest_per_key(schedule.where(F.col("flight_number").isNotNull()),
                            ["flight_number"], ["msg_offset"], cols)
    flights = newest.select(
        "flight_number", "aircraft_registration",
        strict_utc("scheduled_departure").alias("dep"), strict_utc("scheduled_arrival").alias("arr"),
        "scheduled_departure",
    ).where(F.col("aircraft_registration").isNotNull() & F.col("dep").isNotNull()
            & F.col("arr").isNotNull())
    own = events.where(F.col("flight_number").isNotNull()).groupBy("flight_number") \
        .agg(F.max("delay_minutes").alias("_own"))
    f = flights.join(own, "flight_number", "left") \
        .withColumn("own_delay", F.coalesce("_own", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("aircraft_registration").orderBy("scheduled_departure", "flight_number")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slack = F.coalesce(minutes_between(F.lag("arr").over(w), F.col("dep")), F.lit(0))
    f = f.withColumn("_slack", slack)
    f = f.withColumn("_s", F.sum("_slack").over(running))
    f = f.withColumn("_best", F.max(F.col("own_delay") + F.col("_s")).over(running))
    propagated = (F.col("_best") - F.col("_s")).cast("bigint")
    return f.select("flight_number", "aircraft_registration", "own_delay",
                    propagated.alias("propagated_delay"),
                    (propagated > F.col("own_delay")).alias("inherited"))


CODESHARE_EVENT_MAPPING_SQL = """
WITH n AS (
    SELECT flight_number, codeshare_flights FROM flight_schedule WHERE flight_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY msg_offset DESC) = 1
), c AS (SELECT flight_number, unnest(codeshare_flights) AS c FROM n)
SELECT e.event_id, e.flight_number, e.status, c.c.airline AS codeshare_airline,
       c.c.flight_number AS codeshare_flight_number
FROM irops_events e JOIN c ON e.flight_number = c.flight_number
"""
