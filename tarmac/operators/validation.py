"""Schema checks on raw feed messages: required, type, enum and format rules.

The feeds declare JSON schemas but nothing enforces them.  These jobs report
every breach as ``(topic, msg_offset, path, rule)``, nested lists included
(paths such as ``$.passengers[3].age``), each message checked on its own.
A value that is not a JSON object gives a single ``('$', 'json')`` row.
Following JSON Schema, ``required`` applies to absent fields, ``type`` to
present values of the wrong JSON type (an explicit null is wrong unless the
field allows it), and ``enum``/``format`` only to values that are strings.
Undeclared fields never breach.

All checks are one array expression per message, evaluated inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.jsontypes import as_array, field, json_kind, parse_document
from tarmac.functions.times import is_full_date, is_rfc3339
from tarmac.sources.topics import unreadable_reason


@dataclass(frozen=True)
class Rule:
    """What one field (or list element) must look like."""

    name: str
    kind: str                                   # string, integer, number, boolean, array, object
    required: bool = False
    nullable: bool = False
    check_type: bool = True
    fmt: str | None = None                      # "datetime" or "date"
    enum: tuple[str, ...] | None = None
    items: Rule | None = None                   # element rule of an array
    fields: tuple[Rule, ...] = dc_field(default_factory=tuple)  # members of an object


def _breach(path: Column, rule: str) -> Column:
    return F.struct(path.alias("path"), F.lit(rule).alias("rule"))


def _kind_ok(k: Column, kind: str) -> Column:
    if kind == "number":
        return k.isin("integer", "number")
    return k == kind


def _value_checks(v: Column, path: Column, rule: Rule) -> list[Column]:
    """Breaches of one present-or-absent value ``v`` at ``path`` (arrays of structs)."""
    k = json_kind(v)
    present = v.isNotNull()
    out: list[Column] = []
    if rule.required:
        out.append(F.array(F.when(~present, _breach(path, "required"))))
    if rule.check_type:
        allowed_null = F.lit(rule.nullable)
        wrong = present & ~_kind_ok(k, rule.kind) & ~((k == "null") & allowed_null)
        out.append(F.array(F.when(wrong, _breach(path, "type"))))
    is_string = k == "string"
    text = F.try_variant_get(v, "$", "string")
    if rule.enum is not None:
        bad = is_string & ~text.isin(*rule.enum)
        out.append(F.array(F.when(bad, _breach(path, "enum"))))
    if rule.fmt == "datetime":
        out.append(F.array(F.when(is_string & ~is_rfc3339(text), _breach(path, "format"))))
    elif rule.fmt == "date":
        out.append(F.array(F.when(is_string & ~is_full_date(text), _breach(path, "format"))))
    if rule.kind == "array" and rule.items is not None:
        items = rule.items

        def element(x: Column, i: Column) -> Column:
            p = F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
            return _checks(x, p, items)

        out.append(F.flatten(F.transform(as_array(v), element)))
    if rule.kind == "object" and rule.fields:
        is_obj = k == "object"
        for member in rule.fields:
            p = F.concat(path, F.lit("." + member.name))
            nested = _checks(field(v, member.name), p, member)
            out.append(F.when(is_obj, nested).otherwise(F.array()))
    return out


def _checks(v: Column, path: Column, rule: Rule) -> Column:
    parts = [F.coalesce(p, F.array()) for p in _value_checks(v, path, rule)]
    merged = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.filter(merged, lambda b: b.isNotNull())


def message_breaches(messages: DataFrame, topics: list[str], document: Rule) -> DataFrame:
    """``(topic, msg_offset, path, rule)`` for every breach in the messages of ``topics``."""
    # Parsed once into a column that all checks read.
    m = messages.where(F.col("topic").isin(*topics)) \
        .withColumn("document", parse_document(F.col("value")))
    v = F.col("document")
    not_object = unreadable_reason(F.col("value"), v).isNotNull()
    root = F.lit("$")
    members = [_checks(field(v, r.name), F.lit("$." + r.name), r) for r in document.fields]
    all_breaches = F.when(not_object, F.array(_breach(root, "json"))) \
        .otherwise(F.concat(*members) if len(members) > 1 else members[0])
    return (m.select("topic", "msg_offset", F.explode(all_breaches).alias("b"))
            .select("topic", "msg_offset", F.col("b.path").alias("path"),
                    F.col("b.rule").alias("rule")))


def _s(name: str, **kw) -> Rule:
    return Rule(name, "string", **kw)


# Disruption event rules: six required fields; every declared field typed; null never allowed.
EVENT_RULES = Rule("$", "object", fields=(
    _s("event_id", required=True), _s("event_type", required=True),
    _s("timestamp", required=True, fmt="datetime"), _s("airline", required=True),
    _s("flight_number", required=True), _s("origin"), _s("destination"),
    _s("scheduled_departure", fmt="datetime"), _s("estimated_departure", fmt="datetime"),
    Rule("delay_minutes", "integer"), _s("reason"), _s("reason_detail"),
    _s("status", required=True), _s("aircraft_registration"), _s("gate"),
    Rule("affected_passengers", "integer"), Rule("crew_notification", "boolean"),
    Rule("ground_services_alerted", "boolean"), _s("diversion_airport"),
    _s("current_location"), _s("original_destination"), _s("actual_arrival", fmt="datetime"),
    _s("weather_conditions"), Rule("fuel_remaining_minutes", "integer"),
    Rule("alternate_airports", "array", items=_s("item")), _s("decision"),
    Rule("accommodation_required", "boolean"), Rule("transport_required", "boolean"),
))

# Manifest status values.
MANIFEST_STATUSES = ("SCHEDULED", "BOARDING", "BOARDED", "CLOSED", "DEPARTED")

PASSENGER_RULES = Rule("item", "object", fields=(
    _s("pnr", required=True), _s("name", required=True),
    Rule("age", "integer", required=True), _s("loyalty_tier", nullable=True),
    Rule("ssr_codes", "array", required=True, items=_s("item")),
    _s("travel_group", nullable=True), _s("destination", required=True),
    _s("onward_connection", nullable=True),
))

MANIFEST_RULES = Rule("$", "object", fields=(
    _s("flight", required=True), _s("airline", required=True), _s("route", required=True),
    _s("status", required=True, enum=MANIFEST_STATUSES),
    _s("date", required=True, fmt="date"),
    Rule("passengers", "array", required=True, items=PASSENGER_RULES),
))

# Schedule service types and day names.
SERVICE_TYPES = ("DOMESTIC", "INTERNATIONAL", "REGIONAL")
DAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

SCHEDULE_RULES = Rule("$", "object", fields=(
    _s("flight_number", required=True), _s("airline", required=True),
    _s("aircraft_registration"), _s("aircraft_type"),
    _s("origin", required=True), _s("destination", required=True),
    _s("scheduled_departure", required=True, fmt="datetime"),
    _s("scheduled_arrival", required=True, fmt="datetime"),
    Rule("scheduled_duration_minutes", "integer"), _s("departure_gate"), _s("arrival_gate"),
    _s("departure_terminal"), _s("arrival_terminal"), _s("service_type", enum=SERVICE_TYPES),
    Rule("days_of_operation", "array", items=_s("item", enum=DAYS)),
    _s("effective_date", fmt="date"), _s("expiry_date", fmt="date"),
    Rule("passenger_capacity", "integer"),
    Rule("codeshare_flights", "array", items=Rule("item", "object")),
))


def _req(name: str, kind: str, **kw) -> Rule:
    return Rule(name, kind, required=True, **kw)


# Snapshot rules check required fields only (absent, or null / wrong type when present).
HOTEL_RULES = Rule("$", "object", fields=(
    _req("timestamp", "string", fmt="datetime"), _req("location", "string"),
    _req("hotels", "array", items=Rule("item", "object", fields=(
        _req("hotel_id", "string"), _req("name", "string"),
        _req("available_rooms", "integer"),
        _req("room_types", "array", items=Rule("item", "object", fields=(
            _req("type", "string"), _req("available", "integer"), _req("rate_aud", "number"),
        ))),
    ))),
))

TRANSPORT_RULES = Rule("$", "object", fields=(
    _req("timestamp", "string", fmt="datetime"), _req("route", "string"),
    _req("transport_options", "array", items=Rule("item", "object", fields=(
        _req("provider_id", "string"), _req("provider_name", "string"),
        _req("transport_type", "string"), _req("available_vehicles", "integer"),
        Rule("earliest_departure", "string", check_type=False, fmt="datetime"),
    ))),
))


def validate_event_contracts(messages: DataFrame) -> DataFrame:
    return message_breaches(messages, ["irops_events"], EVENT_RULES)


def validate_manifest_contracts(messages: DataFrame) -> DataFrame:
    return message_breaches(messages, ["flight_manifest"], MANIFEST_RULES)


def validate_schedule_contracts(messages: DataFrame) -> DataFrame:
    return message_breaches(messages, ["flight_schedule"], SCHEDULE_RULES)


def validate_snapshot_contracts(messages: DataFrame) -> DataFrame:
    return message_breaches(messages, ["hotel_inventory"], HOTEL_RULES).unionByName(
        message_breaches(messages, ["transport_availability"], TRANSPORT_RULES))
