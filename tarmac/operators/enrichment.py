"""Enrichment: who on board a disrupted flight needs help or has a connection.

``passenger_summary`` groups manifests by flight and exact passenger list.
Every manifest row of a group contributes its passengers, so a list sent n
times contributes n times, while ``total_passengers`` is the length of the list
itself.  ``enrich_events`` attaches those groups to every disruption event of
the flight (a left join: events without a manifest keep NULL arrays and zero
counts; a flight with two different lists gives two rows per event).

Scale: the naive plan unnests every passenger and carries the whole list as
the grouping key of each unnested row, which is quadratic in list length.
Here identical lists are counted first (one small row per distinct list after
map-side partial aggregation), and the two passenger collections are built
per distinct list with array higher-order functions, then repeated ``copies``
times.  Nothing is exploded and no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import STRICT_UTC_SQL, strict_utc
from tarmac.operators.latest import latest_manifest_per_flight


def _vulnerable(passengers: Column) -> Column:
    """(pnr, name, ssr_codes) of passengers with at least one SSR code (NULL and [] fail)."""
    chosen = F.filter(passengers, lambda p: F.size(p["ssr_codes"]) > 0)
    return F.transform(chosen, lambda p: F.struct(
        p["pnr"].alias("pnr"), p["name"].alias("name"), p["ssr_codes"].alias("ssr_codes")))


def _connecting(passengers: Column) -> Column:
    """(pnr, name, onward_connection) of passengers whose connection is not NULL ('' counts)."""
    chosen = F.filter(passengers, lambda p: p["onward_connection"].isNotNull())
    return F.transform(chosen, lambda p: F.struct(
        p["pnr"].alias("pnr"), p["name"].alias("name"),
        p["onward_connection"].alias("onward_connection")))


def passenger_summary(manifest: DataFrame) -> DataFrame:
    """One row per distinct (flight, passenger list); empty and NULL lists are dropped.

    Both collections keep duplicates and are sorted ascending by all fields,
    nulls first, so the result does not depend on partitioning.
    """
    lists = (manifest
             .select("flight", "passengers")
             .where(F.size("passengers") > 0)
             .groupBy("flight", "passengers")
             .agg(F.count(F.lit(1)).alias("copies")))
    return summarise_lists(lists)


def summarise_lists(lists: DataFrame, keep_list: bool = False) -> DataFrame:
    """Summary rows from ``(flight, passengers, copies)``: one row per distinct list.

    With ``keep_list`` the list itself is kept as a last column (a stream uses
    it as the key of the row it updates).
    """
    def repeated(arr: Column) -> Column:
        return F.sort_array(F.flatten(F.array_repeat(arr, F.col("copies").cast("int"))))

    out = lists.select(
        "flight", "passengers",
        repeated(_vulnerable(F.col("passengers"))).alias("vulnerable_passengers"),
        repeated(_connecting(F.col("passengers"))).alias("connection_passengers"),
        F.size("passengers").cast("int").alias("total_passengers"),
    )
    cols = ["flight", "vulnerable_passengers", "connection_passengers", "total_passengers",
            F.size("vulnerable_passengers").cast("int").alias("vulnerable_count"),
            F.size("connection_passengers").cast("int").alias("connection_count")]
    return out.select(*cols, *(["passengers"] if keep_list else []))


def enrich_events(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach passenger groups to every event of the same flight number (exact text).

    Output rows = sum over events of max(1, groups of its flight).  The join is
    an ordinary equi-join; the optimizer picks broadcast or sort-merge from the
    measured size of the summary at run time (AQE), and AQE splits the
    partition of a hot flight number across tasks.
    """
    e = events.select(
        "event_id", "event_type",
        strict_utc("timestamp").alias("timestamp"),
        "flight_number", "status", "origin", "destination",
        F.coalesce(F.col("delay_minutes"), F.lit(0)).cast("int").alias("delay_minutes"),
        "reason",
    )
    s = summary.where(F.col("flight").isNotNull())
    joined = e.join(s, e["flight_number"] == s["flight"], "left")
    zero = F.lit(0).cast("int")
    return joined.select(
        "event_id", "event_type", "timestamp", "flight_number", "status", "origin",
        "destination", "delay_minutes", "reason", "vulnerable_passengers",
        "connection_passengers",
        F.coalesce("total_passengers", zero).alias("total_passengers"),
        F.coalesce("vulnerable_count", zero).alias("vulnerable_count"),
        F.coalesce("connection_count", zero).alias("connection_count"),
    )


def enrich_irops_events(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Events joined with the passenger summary of every manifest row."""
    return enrich_events(events, passenger_summary(manifest))


def enrich_with_latest_manifest(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Events joined with only the newest manifest of each flight: one row per event."""
    newest = latest_manifest_per_flight(manifest).select("flight", "passengers")
    return enrich_events(events, passenger_summary(newest))


# Reference answer in DuckDB SQL.  Filtered collections with no match are empty
# lists, and the repeat count multiplies each list's passengers.
PASSENGER_SUMMARY_SQL = """
WITH lists AS (
    SELECT flight, passengers, count(*) AS copies
    FROM flight_manifest
    WHERE len(passengers) > 0
    GROUP BY flight, passengers
), unnested AS (
    SELECT l.flight, l.passengers, l.copies, p.*
    FROM lists l, unnest(l.passengers) AS u(p), range(l.copies) AS r(i)
)
SELECT flight,
       coalesce(list_sort(list({'pnr': pnr, 'name': name, 'ssr_codes': ssr_codes})
                FILTER (WHERE len(ssr_codes) > 0), 'ASC', 'NULLS FIRST'), [])
           AS vulnerable_passengers,
       coalesce(list_sort(list({'pnr': pnr, 'name': name, 'onward_connection': onward_connection})
                FILTER (WHERE onward_connection IS NOT NULL), 'ASC', 'NULLS FIRST'), [])
           AS connection_passengers,
       CAST(len(passengers) AS INTEGER) AS total_passengers,
       CAST(count(*) FILTER (WHERE len(ssr_codes) > 0) AS INTEGER) AS vulnerable_count,
       CAST(count(*) FILTER (WHERE onward_connection IS NOT NULL) AS INTEGER) AS connection_count
FROM unnested
GROUP BY flight, passengers
"""

ENRICH_EVENTS_SQL = f"""
WITH summary AS ({PASSENGER_SUMMARY_SQL})
SELECT e.event_id, e.event_type,
       {STRICT_UTC_SQL.format(c='e."timestamp"')} AS "timestamp",
       e.flight_number, e.status, e.origin, e.destination,
       CAST(coalesce(e.delay_minutes, 0) AS INTEGER) AS delay_minutes, e.reason,
       s.vulnerable_passengers, s.connection_passengers,
       coalesce(s.total_passengers, 0) AS total_passengers,
       coalesce(s.vulnerable_count, 0) AS vulnerable_count,
       coalesce(s.connection_count, 0) AS connection_count
FROM irops_events e LEFT JOIN summary s ON e.flight_number = s.flight
"""

# The same with only each flight's newest manifest: the summary reads from a
# view of the newest rows instead of the whole manifest table.
ENRICH_WITH_LATEST_MANIFEST_SQL = ENRICH_EVENTS_SQL.replace(
    "FROM flight_manifest\n",
    "FROM (SELECT * FROM flight_manifest WHERE flight IS NOT NULL QUALIFY row_number() "
    "OVER (PARTITION BY flight ORDER BY msg_offset DESC) = 1)\n", 1)
