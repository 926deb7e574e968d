"""Declared schemas of the five feeds and of the derived tables.

Schemas are applied on read and never inferred.  Every field is nullable:
feeds are open JSON documents, so a missing field and an explicit null both
read as NULL, and the validation jobs report breaches separately.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
D = T.DoubleType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Disruption event message fields, in declared order.
EVENT = _struct(
    ("event_id", S), ("event_type", S), ("timestamp", S), ("airline", S),
    ("flight_number", S), ("origin", S), ("destination", S),
    ("scheduled_departure", S), ("estimated_departure", S), ("delay_minutes", L),
    ("reason", S), ("reason_detail", S), ("status", S), ("aircraft_registration", S),
    ("gate", S), ("affected_passengers", L), ("crew_notification", B),
    ("ground_services_alerted", B), ("diversion_airport", S), ("current_location", S),
    ("original_destination", S), ("actual_arrival", S), ("weather_conditions", S),
    ("fuel_remaining_minutes", L), ("alternate_airports", T.ArrayType(S)),
    ("decision", S), ("accommodation_required", B), ("transport_required", B),
)

PASSENGER = _struct(
    ("pnr", S), ("name", S), ("age", L), ("loyalty_tier", S),
    ("ssr_codes", T.ArrayType(S)), ("travel_group", S), ("destination", S),
    ("onward_connection", S),
)

# Passenger manifest message fields.
MANIFEST = _struct(
    ("flight", S), ("airline", S), ("route", S), ("status", S), ("date", S),
    ("passengers", T.ArrayType(PASSENGER)),
)

CODESHARE = _struct(("airline", S), ("flight_number", S))

# Flight schedule message fields.
SCHEDULE = _struct(
    ("flight_number", S), ("airline", S), ("aircraft_registration", S),
    ("aircraft_type", S), ("origin", S), ("destination", S),
    ("scheduled_departure", S), ("scheduled_arrival", S),
    ("scheduled_duration_minutes", L), ("departure_gate", S), ("arrival_gate", S),
    ("departure_terminal", S), ("arrival_terminal", S), ("service_type", S),
    ("days_of_operation", T.ArrayType(S)), ("effective_date", S), ("expiry_date", S),
    ("passenger_capacity", L), ("codeshare_flights", T.ArrayType(CODESHARE)),
)

ROOM_TYPE = _struct(
    ("type", S), ("available", L), ("rate_aud", D), ("accessible", B),
    ("features", T.ArrayType(S)), ("max_occupancy", L), ("crib_available", B),
)

HOTEL = _struct(
    ("hotel_id", S), ("name", S), ("address", S), ("distance_from_airport_km", D),
    ("star_rating", D), ("available_rooms", L), ("room_types", T.ArrayType(ROOM_TYPE)),
    ("amenities", T.ArrayType(S)), ("shuttle_available", B), ("shuttle_capacity", L),
    ("accepts_airline_vouchers", B),
)

# Hotel availability snapshot fields.
HOTEL_INVENTORY = _struct(
    ("timestamp", S), ("location", S), ("search_radius_km", D),
    ("hotels", T.ArrayType(HOTEL)), ("total_available_rooms", L),
    ("total_accessible_rooms", L), ("total_family_rooms", L),
)

VEHICLE = _struct(
    ("vehicle_id", S), ("vehicle_type", S), ("capacity", L),
    ("wheelchair_accessible", B), ("wheelchair_spaces", L), ("amenities", T.ArrayType(S)),
    ("available", B), ("available_count", L),
)

TRANSPORT_OPTION = _struct(
    ("provider_id", S), ("provider_name", S), ("transport_type", S),
    ("available_vehicles", L), ("vehicle_details", T.ArrayType(VEHICLE)),
    ("earliest_departure", S), ("rate_per_vehicle_aud", D),
    ("accepts_airline_contracts", B), ("driver_availability", S), ("suitable_for", S),
)

# Ground transport snapshot fields.
TRANSPORT_AVAILABILITY = _struct(
    ("timestamp", S), ("route", S), ("distance_km", D),
    ("estimated_duration_minutes", L), ("transport_options", T.ArrayType(TRANSPORT_OPTION)),
)

# Feed (topic) name -> declared message schema.
FEEDS: dict[str, T.StructType] = {
    "irops_events": EVENT,
    "flight_schedule": SCHEDULE,
    "flight_manifest": MANIFEST,
    "hotel_inventory": HOTEL_INVENTORY,
    "transport_availability": TRANSPORT_AVAILABILITY,
}

VULNERABLE = T.ArrayType(_struct(("pnr", S), ("name", S), ("ssr_codes", T.ArrayType(S))))
CONNECTING = T.ArrayType(_struct(("pnr", S), ("name", S), ("onward_connection", S)))

PASSENGER_SUMMARY = _struct(
    ("flight", S), ("vulnerable_passengers", VULNERABLE),
    ("connection_passengers", CONNECTING), ("total_passengers", I),
    ("vulnerable_count", I), ("connection_count", I),
)

ENRICHED_EVENT = _struct(
    ("event_id", S), ("event_type", S), ("timestamp", T.TimestampNTZType()),
    ("flight_number", S), ("status", S), ("origin", S), ("destination", S),
    ("delay_minutes", I), ("reason", S), ("vulnerable_passengers", VULNERABLE),
    ("connection_passengers", CONNECTING), ("total_passengers", I),
    ("vulnerable_count", I), ("connection_count", I),
)

FLIGHT_PERFORMANCE = _struct(
    ("flight_number", S), ("scheduled_destination", S), ("scheduled_arrival_time", S),
    ("actual_landing_airport", S), ("actual_landing_time", S),
    ("arrival_delay_minutes", I), ("arrival_status", S),
)

SMS_NOTIFICATION = _struct(
    ("event_id", S), ("pnr", S), ("flight_number", S), ("passenger_name", S),
    ("onward_connection", S), ("notification_type", S), ("message", S),
)

# Columns that carry message metadata next to the declared fields in typed tables.
MESSAGE_META = ("msg_key", "msg_offset", "msg_ts")
