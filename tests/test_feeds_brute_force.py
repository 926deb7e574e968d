"""Feed jobs checked against plain-Python versions over the same rows.

The Python versions parse each message with ``json`` and apply the rules one
message at a time; the Spark jobs must agree exactly.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tarmac import schemas
from tarmac.plans import feeds
from tarmac.sources import files
from tarmac.sources.tables import read_table

from feed_tables import table_dirs


def messages(tables_dir, topic=None):
    rows = pq.read_table(os.path.join(tables_dir, "feed_messages.parquet")).to_pylist()
    return [r for r in rows if topic is None or r["topic"] == topic]


def parse_object(value):
    if value is None or value.strip(" \t\r\n") == "":
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer"
    if isinstance(x, float):
        return "integer" if x.is_integer() else "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, list):
        return "array"
    return "object"


# ---------------------------------------------------------------- validation

def check(value, path, spec, out):
    """spec: dict(kind, required, nullable, fmt, enum, items, fields, typed)."""
    k = kind(value)
    if spec.get("typed", True):
        ok = k == spec["kind"] or (spec["kind"] == "number" and k == "integer")
        if not ok and not (k == "null" and spec.get("nullable")):
            out.append((path, "type"))
    if k == "string" and spec.get("enum") and value not in spec["enum"]:
        out.append((path, "enum"))
    if k == "string" and spec.get("fmt") == "datetime" and not rfc3339(value):
        out.append((path, "format"))
    if k == "string" and spec.get("fmt") == "date" and not full_date(value):
        out.append((path, "format"))
    if k == "array" and spec.get("items"):
        for i, x in enumerate(value):
            check(x, f"{path}[{i}]", spec["items"], out)
    if k == "object" and spec.get("fields"):
        members(value, path, spec["fields"], out)


def members(obj, path, fields, out):
    for name, spec in fields.items():
        if name not in obj:
            if spec.get("required"):
                out.append((f"{path}.{name}", "required"))
            continue
        check(obj[name], f"{path}.{name}", spec, out)


def rfc3339(s):
    import re
    from datetime import date
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})", s)
    if not m:
        return False
    try:
        date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return False
    return int(m[4]) <= 23 and int(m[5]) <= 59 and int(m[6]) <= 60


def full_date(s):
    import re
    from datetime import date
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        date.fromisoformat(s)
    except ValueError:
        return False
    return True


def S(**kw):
    return {"kind": "string", **kw}


EVENT_SPEC = {
    "event_id": S(required=True), "event_type": S(required=True),
    "timestamp": S(required=True, fmt="datetime"), "airline": S(required=True),
    "flight_number": S(required=True), "origin": S(), "destination": S(),
    "scheduled_departure": S(fmt="datetime"), "estimated_departure": S(fmt="datetime"),
    "delay_minutes": {"kind": "integer"}, "reason": S(), "reason_detail": S(),
    "status": S(required=True), "aircraft_registration": S(), "gate": S(),
    "affected_passengers": {"kind": "integer"}, "crew_notification": {"kind": "boolean"},
    "ground_services_alerted": {"kind": "boolean"}, "diversion_airport": S(),
    "current_location": S(), "original_destination": S(), "actual_arrival": S(fmt="datetime"),
    "weather_conditions": S(), "fuel_remaining_minutes": {"kind": "integer"},
    "alternate_airports": {"kind": "array", "items": S()}, "decision": S(),
    "accommodation_required": {"kind": "boolean"}, "transport_required": {"kind": "boolean"},
}

MANIFEST_SPEC = {
    "flight": S(required=True), "airline": S(required=True), "route": S(required=True),
    "status": S(required=True, enum={"SCHEDULED", "BOARDING", "BOARDED", "CLOSED", "DEPARTED"}),
    "date": S(required=True, fmt="date"),
    "passengers": {"kind": "array", "required": True, "items": {"kind": "object", "fields": {
        "pnr": S(required=True), "name": S(required=True),
        "age": {"kind": "integer", "required": True}, "loyalty_tier": S(nullable=True),
        "ssr_codes": {"kind": "array", "required": True, "items": S()},
        "travel_group": S(nullable=True), "destination": S(required=True),
        "onward_connection": S(nullable=True)}}},
}

SCHEDULE_SPEC = {
    "flight_number": S(required=True), "airline": S(required=True),
    "aircraft_registration": S(), "aircraft_type": S(), "origin": S(required=True),
    "destination": S(required=True), "scheduled_departure": S(required=True, fmt="datetime"),
    "scheduled_arrival": S(required=True, fmt="datetime"),
    "scheduled_duration_minutes": {"kind": "integer"}, "departure_gate": S(),
    "arrival_gate": S(), "departure_terminal": S(), "arrival_terminal": S(),
    "service_type": S(enum={"DOMESTIC", "INTERNATIONAL", "REGIONAL"}),
    "days_of_operation": {"kind": "array", "items": S(
        enum={"MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"})},
    "effective_date": S(fmt="date"), "expiry_date": S(fmt="date"),
    "passenger_capacity": {"kind": "integer"},
    "codeshare_flights": {"kind": "array", "items": {"kind": "object"}},
}


def R(kind_, **kw):
    return {"kind": kind_, "required": True, **kw}


HOTEL_SPEC = {
    "timestamp": R("string", fmt="datetime"), "location": R("string"),
    "hotels": R("array", items={"kind": "object", "fields": {
        "hotel_id": R("string"), "name": R("string"), "available_rooms": R("integer"),
        "room_types": R("array", items={"kind": "object", "fields": {
            "type": R("string"), "available": R("integer"), "rate_aud": R("number")}})}}),
}

TRANSPORT_SPEC = {
    "timestamp": R("string", fmt="datetime"), "route": R("string"),
    "transport_options": R("array", items={"kind": "object", "fields": {
        "provider_id": R("string"), "provider_name": R("string"),
        "transport_type": R("string"), "available_vehicles": R("integer"),
        "earliest_departure": {"kind": "string", "typed": False, "fmt": "datetime"}}}),
}


def expected_breaches(tables_dir, topic, spec):
    out = Counter()
    for m in messages(tables_dir, topic):
        doc = parse_object(m["value"])
        found = []
        if doc is None:
            found.append(("$", "json"))
        else:
            members(doc, "$", spec, found)
        for path, rule in found:
            out[(topic, m["msg_offset"], path, rule)] += 1
    return out


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("job,topics_specs", [
    (feeds.validate_event_contracts, [("irops_events", EVENT_SPEC)]),
    (feeds.validate_manifest_contracts, [("flight_manifest", MANIFEST_SPEC)]),
    (feeds.validate_schedule_contracts, [("flight_schedule", SCHEDULE_SPEC)]),
    (feeds.validate_snapshot_contracts, [("hotel_inventory", HOTEL_SPEC),
                                         ("transport_availability", TRANSPORT_SPEC)]),
], ids=["events", "manifests", "schedules", "snapshots"])
def test_validation_matches_python(spark, tables_dir, job, topics_specs):
    expected = Counter()
    for topic, spec in topics_specs:
        expected += expected_breaches(tables_dir, topic, spec)
    got = Counter(tuple(r) for r in job(spark, tables_dir).collect())
    assert got == expected


# -------------------------------------------------------------------- ingest

def typed(value, dtype):
    k = kind(value)
    name = dtype.typeName()
    if name == "string":
        if k == "string":
            return value
        if k in ("object", "array"):
            return json.loads(json.dumps(value))
        return None
    if name == "long":
        return int(value) if k == "integer" else None
    if name == "double":
        return float(value) if k in ("integer", "number") else None
    if name == "boolean":
        return value if k == "boolean" else None
    if name == "array":
        return [typed(x, dtype.elementType) for x in value] if k == "array" else None
    if name == "struct":
        if k != "object":
            return None
        return {f.name: typed(value.get(f.name), f.dataType) for f in dtype.fields}
    raise AssertionError(name)


def comparable(v):
    """Plain values; text holding a JSON object or array compares as parsed JSON."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    if isinstance(v, dict):
        return tuple(sorted((k, comparable(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(comparable(x) for x in v)
    return v


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("topic", list(schemas.FEEDS))
def test_ingest_matches_python(spark, tables_dir, topic):
    schema = schemas.FEEDS[topic]
    expected = Counter()
    for m in messages(tables_dir, topic):
        doc = parse_object(m["value"])
        if doc is None:
            continue
        row = [m["msg_key"], m["msg_offset"]]
        for f in schema.fields:
            v = typed(doc.get(f.name), f.dataType)
            if f.dataType.typeName() == "string" and isinstance(v, (dict, list)):
                v = json.dumps(v)
            row.append(comparable(v))
        if topic == "irops_events":
            extra = {k: v for k, v in doc.items() if k not in {f.name for f in schema.fields}}
            row.append(comparable(json.dumps(extra)) if extra else None)
        expected[tuple(row)] += 1
    job = getattr(feeds, f"ingest_{topic}")
    df = job(spark, tables_dir)
    assert df.columns[:3] == ["msg_key", "msg_offset", "msg_ts"]
    got = Counter(tuple(comparable(x) for i, x in enumerate(r) if i != 2) for r in df.collect())
    assert got == expected


# --------------------------------------------------------------- landing files

def expected_records(tables_dir):
    files = pq.read_table(os.path.join(tables_dir, "feed_files.parquet")).to_pylist()
    out, failed, sent = Counter(), Counter(), Counter()
    prefixes = {"flight_manifest": "flight", "hotel_inventory": "location",
                "transport_availability": "route"}
    for f in files:
        folder, name, content = f["folder"], f["file_name"], f["content"]
        if folder == "irops_events" and not name.endswith(".json"):
            failed["irops_events"] += 0
            continue
        if folder == "schedules":
            topic = "flight_schedule"
        elif folder == "irops_events":
            topic = "irops_events"
        else:
            topic = next((p for p in prefixes if name.startswith(p)), None)
            if topic is None:
                continue
        try:
            doc, valid = json.loads(content), True
        except ValueError:
            doc, valid = None, False
        if folder == "schedules":
            if not valid:
                failed[topic] += 1
                continue
            failed[topic] += 0
            arr = doc.get("schedules") if isinstance(doc, dict) else None
            if not isinstance(arr, list):
                continue
            for el in arr:
                key = "UNKNOWN" if not isinstance(el, dict) or "flight_number" not in el \
                    else el["flight_number"]
                out[(topic, key, json.dumps(el, sort_keys=True), f["path"])] += 1
                sent[topic] += 1
            continue
        if not valid:
            failed[topic] += 1
            continue
        failed[topic] += 0
        key = name[:-len(".json")] if folder == "irops_events" else \
            doc.get(prefixes[topic]) if isinstance(doc, dict) else None
        out[(topic, key, json.dumps(doc, sort_keys=True), f["path"])] += 1
        sent[topic] += 1
    return out, failed, sent


def parsed_record(r):
    return (r.topic, r.key, json.dumps(json.loads(r.value), sort_keys=True), r.source_path)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_load_feed_files_matches_python(spark, tables_dir):
    expected, failed, sent = expected_records(tables_dir)
    got = Counter(parsed_record(r) for r in feeds.load_feed_files(spark, tables_dir).collect())
    assert got == expected
    report = {r.topic: (r.sent, r.failed) for r in feeds.ingest_report(spark, tables_dir).collect()}
    assert report == {t: (sent[t], failed[t]) for t in failed}


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_route_groups_union_law(spark, tables_dir):
    def rows(groups):
        df = feeds.route_feed_datasets(spark, tables_dir, groups)
        return Counter((r.topic, r.key, r.value) for r in df.collect())
    parts = rows(["schedules"]) + rows(["reference"]) + rows(["events"])
    assert parts == rows(["schedules", "reference", "events"])
    full = Counter((r.topic, r.key, r.value)
                   for r in feeds.load_feed_files(spark, tables_dir).collect())
    assert parts == full


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_topic_offsets_gapless_in_source_order(spark, tables_dir):
    landing = files.load_feed_files(read_table(spark, tables_dir, "feed_files")).collect()
    expected = {}
    for r in sorted(landing, key=lambda r: (r.source_path.encode(), r.position)):
        sent = expected.setdefault(r.topic, [])
        sent.append((len(sent), r.source_path, r.position, r.key, r.value))
    stored = {}
    for r in feeds.write_topic_records(spark, tables_dir).orderBy("msg_offset").collect():
        stored.setdefault(r.topic, []).append((r.msg_offset, r.key, r.value))
    assert stored.keys() == expected.keys()
    for topic, sent in expected.items():
        assert [offset for offset, *_ in stored[topic]] == list(range(len(sent)))
        # Copies of a landing file share path and position, and may stand in either order.
        place = lambda rows: sorted((path, position, key, value) for _, path, position, key, value in rows)
        assert place([(o, *sent[o][1:3], k, v) for o, k, v in stored[topic]]) == place(sent)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_split_schedule_envelope_matches_python(spark, tables_dir):
    files = pq.read_table(os.path.join(tables_dir, "feed_files.parquet")).to_pylist()
    expected = Counter()
    for f in files:
        if f["folder"] != "schedules":
            continue
        try:
            doc = json.loads(f["content"])
        except ValueError:
            continue
        arr = doc.get("schedules") if isinstance(doc, dict) else None
        if isinstance(arr, list):
            for i, el in enumerate(arr):
                expected[(f["path"], i, json.dumps(el, sort_keys=True))] += 1
    got = Counter((r.path, r.position, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in feeds.split_schedule_envelope(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_undeclared_field_inventory_matches_python(spark, tables_dir):
    expected = Counter()
    for m in messages(tables_dir):
        doc = parse_object(m["value"])
        if doc is None:
            continue
        declared = {f.name for f in schemas.FEEDS[m["topic"]].fields}
        for k in doc:
            if k not in declared:
                expected[(m["topic"], k)] += 1
    got = {(r.topic, r.field): r.messages
           for r in feeds.undeclared_field_inventory(spark, tables_dir).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_keyed_schedule_records_round_trip(spark, tables_dir):
    from pyspark.sql import functions as F
    recs = feeds.keyed_feed_records(spark, tables_dir)
    back = recs.select(F.from_json("value", schemas.SCHEDULE).alias("r")).select("r.*")
    table = spark.read.parquet(os.path.join(tables_dir, "flight_schedule.parquet")) \
        .select(*[f.name for f in schemas.SCHEDULE.fields])
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    keys = Counter(r.key for r in recs.collect())
    assert keys.get(None, 0) == 0
