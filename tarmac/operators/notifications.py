"""Connection-at-risk alerts for passengers on diverting flights.

Alerts are made from the enriched events: rows whose status is exactly
``DIVERTING`` (``OVERNIGHT_DIVERSION``, lower case or padded values do not
match), one candidate per connecting passenger.  The alerts table is keyed on
(event_id, pnr), so passengers sharing a booking get one alert per event: the
greatest (passenger_name, onward_connection) wins.  ``passenger_level`` keeps
one alert per distinct passenger instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.latest import latest_per_key

DIVERTING = "DIVERTING"
NOTIFICATION_TYPE = "CONNECTION_AT_RISK"

# Alert text around the flight number and the onward connection.
MESSAGE_PARTS = (
    "URGENT: Flight ",
    " is diverting. Your connection to ",
    " may be affected. Please contact airline staff upon landing.",
)


def alert_message(flight_number: Column, onward_connection: Column) -> Column:
    """The fixed alert text; NULL when either part is NULL (``concat`` semantics)."""
    a, b, c = MESSAGE_PARTS
    return F.concat(F.lit(a), flight_number, F.lit(b), onward_connection, F.lit(c))


def alert_candidates(enriched: DataFrame) -> DataFrame:
    """One candidate per DIVERTING enriched row and element of connection_passengers.

    The status filter sits below the unnest, so it reaches the scan of the
    enriched table; events without a passenger group unnest to nothing.
    """
    rows = (enriched
            .where(F.col("status") == DIVERTING)
            .select("event_id", "flight_number", F.inline("connection_passengers")))
    return rows.select(
        "event_id", "pnr", "flight_number",
        F.col("name").alias("passenger_name"), "onward_connection",
        F.lit(NOTIFICATION_TYPE).alias("notification_type"),
        alert_message(F.col("flight_number"), F.col("onward_connection")).alias("message"),
    )


NOTIFICATION_COLUMNS = ["event_id", "pnr", "flight_number", "passenger_name",
                        "onward_connection", "notification_type", "message"]


def sms_connection_notifications(enriched: DataFrame) -> DataFrame:
    """Alerts upserted by (event_id, pnr); the greatest (passenger_name, onward_connection) wins."""
    c = alert_candidates(enriched).where(F.col("event_id").isNotNull() & F.col("pnr").isNotNull())
    return latest_per_key(c, ["event_id", "pnr"],
                          ["passenger_name", "onward_connection", "flight_number"],
                          NOTIFICATION_COLUMNS)


def passenger_level_notifications(enriched: DataFrame) -> DataFrame:
    """One alert per distinct (event_id, pnr, passenger_name, onward_connection)."""
    c = alert_candidates(enriched).where(F.col("event_id").isNotNull() & F.col("pnr").isNotNull())
    keys = ["event_id", "pnr", "passenger_name", "onward_connection"]
    return latest_per_key(c, keys, ["flight_number"],
                          keys + ["flight_number", "message"])
