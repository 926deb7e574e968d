"""Disruption event analytics: timing, status, escalation and airport views.

Event times are text; only the strict UTC form (``yyyy-MM-ddTHH:mm:ssZ``) is
read as a time, everything else is NULL (see ``tarmac.functions.times``).
Status text arrives in mixed case and with padding; jobs that group by status
clean it, jobs defined on the exact text (such as ``DIVERTING``) do not.

Per-flight orderings use ``tarmac.operators.ordered`` so a flight number that
holds a large share of all events is split by event hour instead of being
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.jsontypes import field, json_kind
from tarmac.functions.text import clean_code
from tarmac.functions.times import (
    STRICT_UTC_SQL, strict_utc, strict_utc_instant, whole_minutes_between_instants)
from tarmac.operators.latest import latest_per_key
from tarmac.operators.ordered import previous_row

DIVERTING = "DIVERTING"
# Statuses after which a flight is no longer considered disrupted.
SETTLED_STATUSES = ("LANDED", "CANCELLED", "RECOVERY_IN_PROGRESS")


def parse_event_times(events: DataFrame) -> DataFrame:
    """Every event with its time text, the parsed UTC time (or NULL) and whether it parsed."""
    t = strict_utc("timestamp")
    return events.select("event_id", "msg_ts", F.col("timestamp").alias("raw"),
                         t.alias("event_time"), t.isNotNull().alias("parsed"))


def late_arriving_events(events: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Events that reached the feed more than ``threshold_minutes`` after they happened."""
    lateness = whole_minutes_between_instants(strict_utc_instant("timestamp"), F.col("msg_ts"))
    rows = events.select("event_id", "flight_number",
                         strict_utc("timestamp").alias("event_time"), "msg_ts",
                         lateness.alias("lateness_minutes"))
    return rows.where(F.col("event_time").isNotNull()
                      & (F.col("lateness_minutes") > threshold_minutes))


def delay_escalations(events: DataFrame) -> DataFrame:
    """Events whose delay grew compared with the flight's previous reported delay.

    Order per flight: (event_time, msg_ts, event_id).  The previous row is
    found hour by hour (``previous_row``), so a hot flight is not one task.
    """
    rows = events.select("event_id", "flight_number", "msg_ts", "delay_minutes",
                         strict_utc("timestamp").alias("event_time")) \
        .where(F.col("flight_number").isNotNull() & F.col("delay_minutes").isNotNull()
               & F.col("event_time").isNotNull())
    with_prev = previous_row(rows, ["flight_number"], ["event_time", "msg_ts", "event_id"],
                             F.date_trunc("hour", "event_time"), ["delay_minutes"])
    out = with_prev.where(F.col("delay_minutes") > F.col("prev_delay_minutes"))
    return out.select("event_id", "flight_number", "event_time",
                      F.col("prev_delay_minutes").alias("previous_delay"), "delay_minutes",
                      (F.col("delay_minutes") - F.col("prev_delay_minutes")).alias("increase"))


def daily_disruptions_by_airport(events: DataFrame) -> DataFrame:
    """Per departure airport and UTC day: events, flights, delayed/diverted/cancelled flights."""
    s = clean_code("status")
    rows = events.select("origin", "flight_number", s.alias("s"),
                         F.to_date(strict_utc("timestamp")).alias("day")) \
        .where(F.col("origin").isNotNull() & F.col("day").isNotNull())
    # Two plain aggregations instead of four distinct counts (which Spark would
    # plan by copying every row once per count): first one row per
    # (airport, day, flight) with its flags, then the counts per (airport, day).
    statuses = {"delayed": "DELAYED", "diverted": "DIVERTING", "cancelled": "CANCELLED"}
    per_flight = rows.groupBy("origin", "day", "flight_number").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max((F.col("s") == v).cast("int")).alias(k) for k, v in statuses.items()])
    has_flight = F.col("flight_number").isNotNull()
    return per_flight.groupBy("origin", "day").agg(
        F.sum("n").alias("events"),
        F.count("flight_number").alias("flights"),
        *[F.count_if(has_flight & (F.col(k) == 1)).alias(f"{k}_flights") for k in statuses])


def weather_conditions_typed(events: DataFrame) -> DataFrame:
    """Weather reports as typed columns, whether sent as plain text or as a JSON object."""
    rows = events.where(F.col("weather_conditions").isNotNull())
    v = F.try_parse_json("weather_conditions")
    is_object = F.coalesce(json_kind(v) == "object", F.lit(False))

    def typed(name: str, kind: str, target: str):
        f = field(v, name)
        return F.when(is_object & (json_kind(f) == kind), F.try_variant_get(f, "$", target))

    condition = F.when(is_object, typed("condition", "string", "string")) \
        .otherwise(F.col("weather_conditions"))
    return rows.select(
        "event_id", "msg_ts", is_object.alias("is_object"), condition.alias("condition"),
        typed("visibility_meters", "integer", "bigint").alias("visibility_meters"),
        typed("wind_speed_knots", "integer", "bigint").alias("wind_speed_knots"),
        typed("lightning", "boolean", "boolean").alias("lightning"),
    )


def flight_latest_status(events: DataFrame) -> DataFrame:
    """Per flight, the status of its latest event by event time (ties: msg_ts, event_id, status)."""
    rows = events.select("flight_number", "status", "msg_ts", "event_id",
                         strict_utc("timestamp").alias("event_time")) \
        .where(F.col("flight_number").isNotNull() & F.col("event_time").isNotNull())
    return latest_per_key(rows, ["flight_number"],
                          ["event_time", "msg_ts", "event_id", "status"],
                          ["flight_number", "status", "event_time", "event_id"])


def active_disruptions(events: DataFrame) -> DataFrame:
    """Flights whose latest event leaves them disrupted, since when, and their event count."""
    latest = flight_latest_status(events).select(
        "flight_number", clean_code("status").alias("status_clean"),
        F.col("event_time").alias("since"))
    active = latest.where(F.col("status_clean").isNotNull()
                          & ~F.col("status_clean").isin(*SETTLED_STATUSES))
    counts = events.where(F.col("flight_number").isNotNull()
                          & strict_utc("timestamp").isNotNull()) \
        .groupBy("flight_number").agg(F.count(F.lit(1)).alias("events"))
    return active.join(counts, "flight_number", "left") \
        .select("flight_number", "status_clean", "since", "events")


def flight_event_timeline(events: DataFrame) -> DataFrame:
    """Per flight: event count, first and last event time, and its status sequence.

    The sequence is the cleaned statuses in event order with NULLs removed and
    consecutive repeats collapsed; only the change points are gathered.
    """
    rows = events.select("flight_number", "msg_ts", "event_id",
                         clean_code("status").alias("s"),
                         strict_utc("timestamp").alias("event_time")) \
        .where(F.col("flight_number").isNotNull() & F.col("event_time").isNotNull())
    stats = rows.groupBy("flight_number").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    order = ["event_time", "msg_ts", "event_id"]
    statused = rows.where(F.col("s").isNotNull())
    with_prev = previous_row(statused, ["flight_number"], order,
                             F.date_trunc("hour", "event_time"), ["s"])
    changes = with_prev.where(F.col("prev_s").isNull() | (F.col("s") != F.col("prev_s")))
    seq = changes.groupBy("flight_number").agg(
        F.sort_array(F.collect_list(F.struct(*order, "s"))).alias("_changes"))
    seq = seq.select("flight_number", F.transform("_changes", lambda c: c["s"]).alias("statuses"))
    return stats.join(seq, "flight_number", "left").select(
        "flight_number", "events", "first_event_time", "last_event_time",
        F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"))


def diverting_events(events: DataFrame) -> DataFrame:
    """Events whose status is exactly DIVERTING (case and padding matter)."""
    return events.where(F.col("status") == DIVERTING).select(
        "event_id", "msg_ts", "flight_number", "timestamp", "destination", "diversion_airport")


def alternate_airport_usage(events: DataFrame) -> DataFrame:
    """Per airport: times named as an alternate, and diverting events that went there."""
    listed = (events.select(F.explode("alternate_airports").alias("airport"))
              .where(F.col("airport").isNotNull())
              .groupBy("airport").agg(F.count(F.lit(1)).alias("listed")))
    diverted = (events.where((F.col("status") == DIVERTING)
                             & F.col("diversion_airport").isNotNull())
                .groupBy(F.col("diversion_airport").alias("airport"))
                .agg(F.count(F.lit(1)).alias("diverted_to")))
    j = listed.join(diverted, "airport", "full_outer")
    out = j.select("airport", F.coalesce("listed", F.lit(0)).alias("listed"),
                   F.coalesce("diverted_to", F.lit(0)).alias("diverted_to"))
    return out.where((F.col("listed") + F.col("diverted_to")) > 0)


def delay_reasons_by_airline(events: DataFrame) -> DataFrame:
    """Per airline and reported reason: events, flights and the delays reported with them.

    Reasons and airlines are compared exactly; NULL is its own group.  The
    delay figures use rows with a reported delay only.
    """
    d = F.col("delay_minutes")
    return events.groupBy("airline", "reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("flight_number").alias("flights"),
        F.count(d).alias("delayed_reports"),
        F.avg(d).alias("avg_delay_minutes"),
        F.max(d).alias("max_delay_minutes"))


def feed_latency_by_airline(events: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Per airline: how late events reach the feed after they happen.

    Uses rows whose time parses; lateness is whole minutes from the event
    time to its arrival on the feed (``msg_ts``).  ``late_events`` counts
    those later than ``threshold_minutes``.
    """
    lateness = whole_minutes_between_instants(strict_utc_instant("timestamp"), F.col("msg_ts"))
    rows = events.select("airline", lateness.alias("lateness")) \
        .where(F.col("lateness").isNotNull())
    return rows.groupBy("airline").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lateness") > threshold_minutes).alias("late_events"),
        F.avg("lateness").alias("avg_lateness_minutes"),
        F.max("lateness").alias("max_lateness_minutes"))


# Cleaned statuses that count as a disruption for notification checks.
DISRUPTED_STATUSES = ("DELAYED", "HOLDING", "DIVERTING", "OVERNIGHT_DIVERSION", "CANCELLED")


def crew_notification_gaps(events: DataFrame) -> DataFrame:
    """Per airline: disrupted flights where no event ever alerted crew or ground services.

    A flight (by flight number) is disrupted when any of its events has a
    disruption status (cleaned) or a positive delay; it was alerted when any
    of its events has the flag set to true.  A flight's airline is the
    greatest airline text among its events.
    """
    disrupted = clean_code("status").isin(*DISRUPTED_STATUSES) \
        | (F.coalesce(F.col("delay_minutes"), F.lit(0)) > 0)
    per_flight = events.where(F.col("flight_number").isNotNull()).groupBy("flight_number").agg(
        F.max("airline").alias("airline"),
        F.max(disrupted.cast("int")).alias("disrupted"),
        F.max(F.coalesce(F.col("crew_notification"), F.lit(False)).cast("int")).alias("crew"),
        F.max(F.coalesce(F.col("ground_services_alerted"), F.lit(False)).cast("int"))
        .alias("ground"))
    d = per_flight.where(F.col("disrupted") == 1)
    return d.groupBy("airline").agg(
        F.count(F.lit(1)).alias("disrupted_flights"),
        F.count_if(F.col("crew") == 0).alias("without_crew_alert"),
        F.count_if(F.col("ground") == 0).alias("without_ground_alert"),
        F.count_if((F.col("crew") == 0) & (F.col("ground") == 0)).alias("without_any_alert"))


_EVENT_TIME = STRICT_UTC_SQL.format(c='"timestamp"')

CREW_NOTIFICATION_GAPS_SQL = """
WITH f AS (
    SELECT flight_number, max(airline) AS airline,
           max(CASE WHEN upper(trim(status)) IN ('DELAYED', 'HOLDING', 'DIVERTING',
                                                 'OVERNIGHT_DIVERSION', 'CANCELLED')
                      OR coalesce(delay_minutes, 0) > 0 THEN 1 ELSE 0 END) AS disrupted,
           max(CASE WHEN crew_notification THEN 1 ELSE 0 END) AS crew,
           max(CASE WHEN ground_services_alerted THEN 1 ELSE 0 END) AS ground
    FROM irops_events WHERE flight_number IS NOT NULL GROUP BY flight_number
)
SELECT airline, count(*) AS disrupted_flights,
       count(*) FILTER (WHERE crew = 0) AS without_crew_alert,
       count(*) FILTER (WHERE ground = 0) AS without_ground_alert,
       count(*) FILTER (WHERE crew = 0 AND ground = 0) AS without_any_alert
FROM f WHERE disrupted = 1 GROUP BY airline
"""

DELAY_REASONS_BY_AIRLINE_SQL = """
SELECT airline, reason, count(*) AS events, count(DISTINCT flight_number) AS flights,
       count(delay_minutes) AS delayed_reports, avg(delay_minutes) AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes
FROM irops_events GROUP BY airline, reason
"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT event_id, msg_ts, "timestamp" AS raw, {_EVENT_TIME} AS event_time,
       {_EVENT_TIME} IS NOT NULL AS parsed
FROM irops_events
"""

LATE_ARRIVING_EVENTS_SQL = f"""
WITH r AS (SELECT event_id, flight_number, {_EVENT_TIME} AS event_time, msg_ts FROM irops_events)
SELECT event_id, flight_number, event_time, msg_ts,
       CAST(trunc((epoch_us(msg_ts) - epoch_us(event_time)) / 60000000.0) AS BIGINT)
           AS lateness_minutes
FROM r
WHERE event_time IS NOT NULL
  AND CAST(trunc((epoch_us(msg_ts) - epoch_us(event_time)) / 60000000.0) AS BIGINT) > 60
"""

FEED_LATENCY_BY_AIRLINE_SQL = f"""
WITH r AS (
    SELECT airline,
           CAST(trunc((epoch_us(msg_ts) - epoch_us({_EVENT_TIME})) / 60000000.0) AS BIGINT)
               AS lateness
    FROM irops_events
)
SELECT airline, count(*) AS events, count(*) FILTER (WHERE lateness > 60) AS late_events,
       avg(lateness) AS avg_lateness_minutes, max(lateness) AS max_lateness_minutes
FROM r WHERE lateness IS NOT NULL
GROUP BY airline
"""

DELAY_ESCALATIONS_SQL = f"""
WITH r AS (
    SELECT event_id, flight_number, msg_ts, delay_minutes, {_EVENT_TIME} AS event_time
    FROM irops_events
), o AS (
    SELECT *, lag(delay_minutes) OVER (PARTITION BY flight_number
                                       ORDER BY event_time, msg_ts, event_id NULLS FIRST) AS previous_delay
    FROM r
    WHERE flight_number IS NOT NULL AND delay_minutes IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_id, flight_number, event_time, previous_delay, delay_minutes,
       delay_minutes - previous_delay AS increase
FROM o WHERE delay_minutes > previous_delay
"""

DAILY_DISRUPTIONS_SQL = f"""
WITH r AS (
    SELECT origin, flight_number, upper(trim(status)) AS s, CAST({_EVENT_TIME} AS DATE) AS day
    FROM irops_events
)
SELECT origin, day, count(*) AS events, count(DISTINCT flight_number) AS flights,
       count(DISTINCT flight_number) FILTER (WHERE s = 'DELAYED') AS delayed_flights,
       count(DISTINCT flight_number) FILTER (WHERE s = 'DIVERTING') AS diverted_flights,
       count(DISTINCT flight_number) FILTER (WHERE s = 'CANCELLED') AS cancelled_flights
FROM r WHERE origin IS NOT NULL AND day IS NOT NULL
GROUP BY origin, day
"""

FLIGHT_LATEST_STATUS_SQL = f"""
WITH r AS (
    SELECT flight_number, status, msg_ts, event_id, {_EVENT_TIME} AS event_time FROM irops_events
)
SELECT flight_number, status, event_time, event_id FROM r
WHERE flight_number IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_number
    ORDER BY event_time DESC, msg_ts DESC, event_id DESC NULLS LAST, status DESC NULLS LAST) = 1
"""

ACTIVE_DISRUPTIONS_SQL = f"""
WITH l AS ({FLIGHT_LATEST_STATUS_SQL}),
c AS (
    SELECT flight_number, count(*) AS events FROM irops_events
    WHERE flight_number IS NOT NULL AND {_EVENT_TIME} IS NOT NULL GROUP BY flight_number
)
SELECT l.flight_number, upper(trim(l.status)) AS status_clean, l.event_time AS since, c.events
FROM l LEFT JOIN c ON l.flight_number = c.flight_number
WHERE upper(trim(l.status)) IS NOT NULL
  AND upper(trim(l.status)) NOT IN ('LANDED', 'CANCELLED', 'RECOVERY_IN_PROGRESS')
"""

DIVERTING_EVENTS_SQL = """
SELECT event_id, msg_ts, flight_number, "timestamp", destination, diversion_airport
FROM irops_events WHERE status = 'DIVERTING'
"""

ALTERNATE_AIRPORT_USAGE_SQL = """
WITH l AS (
    SELECT a AS airport, count(*) AS listed
    FROM (SELECT unnest(alternate_airports) AS a FROM irops_events) WHERE a IS NOT NULL GROUP BY a
), d AS (
    SELECT diversion_airport AS airport, count(*) AS diverted_to FROM irops_events
    WHERE status = 'DIVERTING' AND diversion_airport IS NOT NULL GROUP BY diversion_airport
)
SELECT coalesce(l.airport, d.airport) AS airport, coalesce(listed, 0) AS listed,
       coalesce(diverted_to, 0) AS diverted_to
FROM l FULL OUTER JOIN d ON l.airport = d.airport
"""

FLIGHT_EVENT_TIMELINE_SQL = f"""
WITH r AS (
    SELECT flight_number, msg_ts, event_id, upper(trim(status)) AS s, {_EVENT_TIME} AS event_time
    FROM irops_events
), f AS (SELECT * FROM r WHERE flight_number IS NOT NULL AND event_time IS NOT NULL),
st AS (
    SELECT flight_number, count(*) AS events, min(event_time) AS first_event_time,
           max(event_time) AS last_event_time
    FROM f GROUP BY flight_number
), p AS (
    SELECT *, lag(s) OVER (PARTITION BY flight_number ORDER BY event_time, msg_ts, event_id NULLS FIRST) AS ps
    FROM f WHERE s IS NOT NULL
), seq AS (
    SELECT flight_number, list(s ORDER BY event_time, msg_ts, event_id NULLS FIRST) AS statuses
    FROM p WHERE ps IS NULL OR s <> ps GROUP BY flight_number
)
SELECT st.flight_number, events, first_event_time, last_event_time,
       coalesce(statuses, []) AS statuses
FROM st LEFT JOIN seq ON st.flight_number = seq.flight_number
"""
