"""Single operations of repeating flight numbers, and agreement between the feeds.

A flight number flies again and again; an operation is one scheduled departure
of it.  Events name the departure that they speak of.  Those that don't belong
to the operation departing nearest to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import minutes_between, strict_utc
from tarmac.operators.latest import latest_per_key, latest_schedule_per_flight
from tarmac.operators.ordered import running


def events_of_operations(events: DataFrame, columns: list[str]) -> DataFrame:
    """``flight_number``, ``departure``, ``event_time`` and ``columns`` of every event that belongs to an operation.

    An event without a readable scheduled departure goes to its flight's
    nearest one in time, to the earlier of two equally near ones.
    """
    rows = events.where(F.col("flight_number").isNotNull()).select(
        "flight_number", strict_utc("scheduled_departure").alias("departure"),
        strict_utc("timestamp").alias("event_time"), F.struct(*columns).alias("event"))
    named = rows.where(F.col("departure").isNotNull())
    unnamed = rows.where(F.col("departure").isNull() & F.col("event_time").isNotNull()) \
        .withColumn("row", F.monotonically_increasing_id())
    # Departures and unnamed events of a flight in one order of time; running maxima from
    # either end give each event its neighbours, however many departures a flight has.
    seconds = lambda c: F.unix_seconds(F.col(c).cast("timestamp"))
    line = named.select("flight_number", "departure").distinct().select(
        "flight_number", seconds("departure").alias("at"), seconds("departure").alias("departs"),
        F.lit(-1).cast("long").alias("row"), F.lit(None).cast(rows.schema["event"].dataType).alias("event"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"))
    line = line.unionByName(unnamed.select(
        "flight_number", seconds("event_time").alias("at"), F.lit(None).cast("long").alias("departs"), "row", "event",
        "event_time"))
    line = running(line, ["flight_number"], ["at", "row"], {"before": (F.max, "departs")})
    line = line.withColumns({"back": -F.col("at"), "left": -F.col("departs")})
    line = running(line, ["flight_number"], ["back", "row"], {"after": (F.max, "left")})
    nearer = F.when(F.col("at") - F.col("before") <= -F.col("after") - F.col("at"), F.col("before")) \
        .otherwise(F.coalesce(-F.col("after"), F.col("before")))
    placed = line.where((F.col("row") >= 0) & F.coalesce("before", "after").isNotNull()).select(
        "flight_number", F.timestamp_seconds(nearer).cast("timestamp_ntz").alias("departure"), "event_time", "event")
    return named.unionByName(placed).select("flight_number", "departure", "event_time", "event.*")


def scheduled_block(schedule: DataFrame) -> DataFrame:
    """``flight_number`` and ``block``, the time from departure to arrival in its latest schedule."""
    block = strict_utc("scheduled_arrival") - strict_utc("scheduled_departure")
    return latest_schedule_per_flight(schedule).select("flight_number", block.alias("block"))


def flight_operations(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per flight and scheduled departure: delay, diversion, cancellation, landing and arrival delay."""
    rows = events_of_operations(events, ["status", "delay_minutes", "current_location", "diversion_airport"])
    landed = F.when((F.col("status") == "LANDED") & F.col("event_time").isNotNull(), F.struct(
        "event_time", F.coalesce("current_location", "diversion_airport").alias("airport")))
    said = lambda status: F.coalesce(F.bool_or(F.col("status") == status), F.lit(False))
    found = rows.groupBy("flight_number", "departure").agg(
        F.max("delay_minutes").alias("max_delay_minutes"), said("DIVERTING").alias("diverted"),
        said("CANCELLED").alias("cancelled"), F.max(landed).alias("landing"))
    arrival = F.col("departure") + F.col("block")
    return found.join(scheduled_block(schedule), "flight_number", "left").select(
        "flight_number", F.col("departure").alias("scheduled_departure"), arrival.alias("scheduled_arrival"),
        "max_delay_minutes", "diverted", "cancelled", F.col("landing.event_time").alias("landing_time"),
        F.col("landing.airport").alias("landing_airport"),
        minutes_between(arrival, F.col("landing.event_time")).alias("arrival_delay_minutes"))


def feed_reconciliation(events: DataFrame, schedule: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per flight number: rows in each feed, and where events or the newest manifest contradict the schedule."""
    counted = lambda df, flight, name: df.where(F.col(flight).isNotNull()).groupBy(
        F.col(flight).alias("flight_number")).agg(F.count("*").alias(name))
    current = latest_schedule_per_flight(schedule).select(
        "flight_number", F.col("origin").alias("from"), F.col("destination").alias("to"))
    # Events are counted by route before they meet the schedule, so a busy flight joins as few rows.
    routes = events.where(F.col("flight_number").isNotNull()).groupBy("flight_number", "origin", "destination") \
        .agg(F.count("*").alias("n"))
    differs = lambda a, b: F.coalesce(F.col(a) != F.col(b), F.lit(False))
    said = routes.join(current, "flight_number", "left").groupBy("flight_number").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(differs("origin", "from") | differs("destination", "to"), F.col("n")).otherwise(0))
        .alias("event_conflicts"))
    newest = latest_per_key(manifest.where(F.col("flight").isNotNull()), ["flight"], ["msg_offset"],
                            ["flight", "route"]).withColumnRenamed("flight", "flight_number")
    found = said
    for part in (counted(schedule, "flight_number", "schedules"), counted(manifest, "flight", "manifests")):
        found = found.join(part, "flight_number", "full_outer")
    zero: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("events", "schedules", "manifests", "event_conflicts")]
    return found.join(current, "flight_number", "left").join(newest, "flight_number", "left").select(
        "flight_number", *zero, (F.col("route") != F.concat("from", F.lit("-"), "to")).alias("manifest_conflict"))
