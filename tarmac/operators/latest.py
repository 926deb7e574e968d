"""Last write wins: one current row per key.

Feeds are append logs, so a table with a primary key is the newest row of each
key.  ``max_by`` over a struct of the row is an ordinary aggregate: Spark
reduces every partition before the shuffle (partial aggregation), so even a
key that holds a third of all rows sends one row per partition over the
network, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (compared left to right, nulls lowest).

    Rows with a NULL key part are kept as their own key, as SQL grouping does;
    callers filter them first where a job leaves them out.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), _order_struct(order))
    out = df.groupBy(*keys).agg(picked.alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in payload]) \
        .select(*columns)


def latest_schedule_per_flight(schedule: DataFrame) -> DataFrame:
    """The latest published schedule of each flight number (greatest ``msg_offset``).

    Rows without a flight number are left out.  Applying it twice changes nothing.
    """
    cols = ["flight_number", "msg_offset", "airline", "origin", "destination",
            "scheduled_departure", "scheduled_arrival", "scheduled_duration_minutes",
            "service_type", "passenger_capacity"]
    return latest_per_key(schedule.where(F.col("flight_number").isNotNull()),
                          ["flight_number"], ["msg_offset"], cols)


def latest_manifest_per_flight(manifest: DataFrame) -> DataFrame:
    """The newest manifest of each flight (greatest ``msg_offset``), list kept as stored."""
    cols = ["flight", "msg_offset", "date", "status", "passengers"]
    return latest_per_key(manifest.where(F.col("flight").isNotNull()),
                          ["flight"], ["msg_offset"], cols)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One current row per event id: greatest ``msg_ts``, then (status, timestamp, delay).

    Replays and superseded revisions disappear; running it on its own output
    changes nothing.
    """
    cols = ["event_id", "msg_ts", "flight_number", "status", "timestamp", "delay_minutes"]
    return latest_per_key(events.where(F.col("event_id").isNotNull()), ["event_id"],
                          ["msg_ts", "status", "timestamp", "delay_minutes", "flight_number"],
                          cols)


LATEST_SCHEDULE_SQL = """
SELECT flight_number, msg_offset, airline, origin, destination, scheduled_departure,
       scheduled_arrival, scheduled_duration_minutes, service_type, passenger_capacity
FROM flight_schedule
WHERE flight_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY msg_offset DESC) = 1
"""

LATEST_MANIFEST_SQL = """
SELECT flight, msg_offset, date, status, passengers
FROM flight_manifest
WHERE flight IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY msg_offset DESC) = 1
"""

DEDUPE_EVENTS_SQL = """
SELECT event_id, msg_ts, flight_number, status, timestamp, delay_minutes
FROM irops_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY msg_ts DESC, status DESC NULLS LAST, timestamp DESC NULLS LAST,
             delay_minutes DESC NULLS LAST, flight_number DESC NULLS LAST) = 1
"""
