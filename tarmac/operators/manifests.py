"""Passenger manifests: unnesting, connection exposure, special-service needs, versions.

A manifest row holds one flight's whole passenger list.  Lists are unnested
with their 0-based position; the "newest manifest" of a flight is the row with
the greatest offset (``latest_manifest_per_flight``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.latest import latest_manifest_per_flight

DIVERTING = "DIVERTING"

PASSENGER_FIELDS = ["pnr", "name", "age", "loyalty_tier", "ssr_codes", "travel_group",
                    "destination", "onward_connection"]


def manifest_passengers(manifest: DataFrame) -> DataFrame:
    """One row per passenger entry of every manifest row, with its position in the list."""
    rows = manifest.select("msg_offset", "flight",
                           F.posexplode("passengers").alias("position", "p"))
    return rows.select("msg_offset", "flight", F.col("position").cast("int").alias("position"),
                       *[F.col(f"p.{f}").alias(f) for f in PASSENGER_FIELDS])


def connecting_passengers(manifest: DataFrame) -> DataFrame:
    """Passenger entries with an onward connection (an empty string counts)."""
    return manifest_passengers(manifest).where(F.col("onward_connection").isNotNull()) \
        .select("msg_offset", "flight", "position", "pnr", "name", "onward_connection")


def passengers_with_ssr(manifest: DataFrame) -> DataFrame:
    """Passenger entries with at least one special-service request code."""
    return manifest_passengers(manifest).where(F.size("ssr_codes") > 0) \
        .select("msg_offset", "flight", "position", "pnr", "name", "ssr_codes")


def _flights_of(events: DataFrame, status: str | None = None) -> DataFrame:
    e = events.where(F.col("flight_number").isNotNull())
    if status is not None:
        e = e.where(F.col("status") == status)
    return e.select(F.col("flight_number").alias("flight")).distinct()


def connection_exposure_by_destination(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per onward destination: flights, bookings and passengers on flights that diverted."""
    newest = latest_manifest_per_flight(manifest).join(
        _flights_of(events, DIVERTING), "flight", "left_semi")
    pax = newest.select("flight", F.explode("passengers").alias("p")).select(
        "flight", F.col("p.pnr").alias("pnr"),
        F.upper(F.trim("p.onward_connection")).alias("destination"))
    pax = pax.where(F.col("destination").isNotNull() & (F.col("destination") != ""))
    return pax.groupBy("destination").agg(
        F.count_distinct("flight").alias("flights"),
        F.count_distinct("flight", "pnr").alias("bookings"),
        F.count(F.lit(1)).alias("passengers"))


def ssr_needs_by_flight(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per disrupted flight and SSR code: passengers in its newest manifest needing it."""
    newest = latest_manifest_per_flight(manifest).join(_flights_of(events), "flight", "left_semi")
    pax = newest.select("flight", F.explode("passengers").alias("p"))
    codes = pax.select("flight", F.explode(F.array_distinct(
        F.transform("p.ssr_codes", lambda c: F.upper(F.trim(c))))).alias("ssr_code"))
    return codes.where(F.col("ssr_code").isNotNull()) \
        .groupBy("flight", "ssr_code").agg(F.count(F.lit(1)).alias("passengers"))


def manifest_version_changes(manifest: DataFrame) -> DataFrame:
    """Passengers added and removed between successive distinct lists of each flight.

    Lists are compared as multisets of whole passenger entries; a NULL list is
    empty, and a row repeating the previous list is a replay and is skipped.
    A flight has a handful of versions, so the per-flight window is small.
    """
    rows = manifest.where(F.col("flight").isNotNull()).select(
        "flight", "msg_offset",
        F.coalesce("passengers", F.array().cast(manifest.schema["passengers"].dataType))
        .alias("pl"))
    w = Window.partitionBy("flight").orderBy("msg_offset")
    marked = rows.select("*", F.lag("pl").over(w).alias("_prev_pl"))
    kept = marked.where(F.col("_prev_pl").isNull() | (F.col("pl") != F.col("_prev_pl")))
    kept = kept.select("flight", "msg_offset", "pl",
                       F.lag("msg_offset").over(w).alias("previous_offset"),
                       F.lag("pl").over(w).alias("prev_kept"))
    versions = kept.where(F.col("previous_offset").isNotNull())
    # Multiset difference: count each entry in both lists, then sum the surpluses.
    cur = versions.select("flight", "msg_offset", "previous_offset",
                          F.explode("pl").alias("entry"), F.lit(1).alias("c"), F.lit(0).alias("p"))
    prv = versions.select("flight", "msg_offset", "previous_offset",
                          F.explode("prev_kept").alias("entry"), F.lit(0).alias("c"),
                          F.lit(1).alias("p"))
    per_entry = cur.unionByName(prv).groupBy("flight", "msg_offset", "previous_offset", "entry") \
        .agg(F.sum("c").alias("c"), F.sum("p").alias("p"))
    diffs = per_entry.groupBy("flight", "msg_offset", "previous_offset").agg(
        F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).alias("removed"))
    out = versions.select("flight", "msg_offset", "previous_offset") \
        .join(diffs, ["flight", "msg_offset", "previous_offset"], "left")
    return out.select("flight", "msg_offset", "previous_offset",
                      F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                      F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


MANIFEST_PASSENGERS_SQL = """
SELECT msg_offset, flight, CAST(i - 1 AS INTEGER) AS position,
       passengers[i].pnr AS pnr, passengers[i].name AS name, passengers[i].age AS age,
       passengers[i].loyalty_tier AS loyalty_tier, passengers[i].ssr_codes AS ssr_codes,
       passengers[i].travel_group AS travel_group, passengers[i].destination AS destination,
       passengers[i].onward_connection AS onward_connection
FROM flight_manifest, range(1, len(passengers) + 1) AS r(i)
"""

CONNECTING_PASSENGERS_SQL = f"""
SELECT msg_offset, flight, position, pnr, name, onward_connection
FROM ({MANIFEST_PASSENGERS_SQL}) WHERE onward_connection IS NOT NULL
"""

PASSENGERS_WITH_SSR_SQL = f"""
SELECT msg_offset, flight, position, pnr, name, ssr_codes
FROM ({MANIFEST_PASSENGERS_SQL}) WHERE len(ssr_codes) > 0
"""

_NEWEST_MANIFEST = """
SELECT flight, passengers FROM flight_manifest WHERE flight IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY msg_offset DESC) = 1
"""

CONNECTION_EXPOSURE_SQL = f"""
WITH n AS ({_NEWEST_MANIFEST}),
d AS (SELECT DISTINCT flight_number FROM irops_events WHERE status = 'DIVERTING'),
p AS (
    SELECT n.flight, u.p.pnr AS pnr, upper(trim(u.p.onward_connection)) AS destination
    FROM n, unnest(n.passengers) AS u(p)
    WHERE n.flight IN (SELECT flight_number FROM d)
)
SELECT destination, count(DISTINCT flight) AS flights,
       count(DISTINCT (flight, pnr)) FILTER (WHERE pnr IS NOT NULL) AS bookings,
       count(*) AS passengers
FROM p WHERE destination IS NOT NULL AND destination <> ''
GROUP BY destination
"""

SSR_NEEDS_SQL = f"""
WITH n AS ({_NEWEST_MANIFEST}),
p AS (
    SELECT n.flight, list_distinct(list_transform(u.p.ssr_codes, lambda c: upper(trim(c)))) AS codes
    FROM n, unnest(n.passengers) AS u(p)
    WHERE n.flight IN (SELECT flight_number FROM irops_events)
)
SELECT flight, code AS ssr_code, count(*) AS passengers
FROM (SELECT flight, unnest(codes) AS code FROM p)
WHERE code IS NOT NULL
GROUP BY flight, code
"""
