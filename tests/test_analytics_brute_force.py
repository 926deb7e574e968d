"""Analytics without reference SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tarmac.operators import approx, schedules
from tarmac.plans import analytics

from feed_tables import table_dirs


def load(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def strict(text):
    import re
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def minutes(a, b):
    if a is None or b is None:
        return None
    return int((b - a).total_seconds() / 60)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_weather_conditions_typed(spark, tables_dir):
    expected = Counter()
    for e in load(tables_dir, "irops_events"):
        w = e["weather_conditions"]
        if w is None:
            continue
        try:
            doc = json.loads(w)
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            def get(name, kind):
                v = doc.get(name)
                ok = {"s": isinstance(v, str),
                      "i": isinstance(v, (int, float)) and not isinstance(v, bool)
                      and float(v).is_integer(),
                      "b": isinstance(v, bool)}[kind]
                return (int(v) if kind == "i" else v) if ok else None
            row = (e["event_id"], True, get("condition", "s"), get("visibility_meters", "i"),
                   get("wind_speed_knots", "i"), get("lightning", "b"))
        else:
            row = (e["event_id"], False, w, None, None, None)
        expected[row] += 1
    got = Counter((r.event_id, r.is_object, r.condition, r.visibility_meters,
                   r.wind_speed_knots, r.lightning)
                  for r in analytics.weather_conditions_typed(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_schedule_revision_history(spark, tables_dir):
    by_flight = defaultdict(list)
    for s in load(tables_dir, "flight_schedule"):
        if s["flight_number"] is not None:
            by_flight[s["flight_number"]].append(s)
    expected = set()
    for f, rows in by_flight.items():
        rows.sort(key=lambda r: r["msg_offset"])
        kept, prev_sig = [], object()
        for r in rows:
            sig = (r["destination"], r["scheduled_departure"], r["scheduled_arrival"])
            if sig != prev_sig:
                kept.append(r)
            prev_sig = sig
        for a, b in zip(kept, kept[1:]):
            expected.add((f, b["msg_offset"], a["msg_offset"], a["scheduled_arrival"],
                          b["scheduled_arrival"],
                          minutes(strict(a["scheduled_arrival"]), strict(b["scheduled_arrival"])),
                          a["destination"] != b["destination"]))
    got = {tuple(r) for r in analytics.schedule_revision_history(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_manifest_version_changes(spark, tables_dir):
    def key(p):
        return json.dumps(p, sort_keys=True)
    by_flight = defaultdict(list)
    for m in load(tables_dir, "flight_manifest"):
        if m["flight"] is not None:
            by_flight[m["flight"]].append(m)
    expected = set()
    for f, rows in by_flight.items():
        rows.sort(key=lambda r: r["msg_offset"])
        prev_list, prev_kept = None, None
        for r in rows:
            lst = [key(p) for p in (r["passengers"] or [])]
            if prev_list is not None and lst == prev_list:
                continue
            if prev_kept is not None:
                cur, old = Counter(lst), Counter(prev_kept[1])
                expected.add((f, r["msg_offset"], prev_kept[0],
                              sum((cur - old).values()), sum((old - cur).values())))
            prev_kept = (r["msg_offset"], lst)
            prev_list = lst
    got = {tuple(r) for r in analytics.manifest_version_changes(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_hotel_inventory_total_check(spark, tables_dir):
    expected = set()
    for s in load(tables_dir, "hotel_inventory"):
        total = acc = fam = mism = 0
        for h in s["hotels"] or []:
            own = 0
            for rt in h["room_types"] or []:
                a = rt["available"] or 0
                own += a
                total += a
                acc += a if rt["accessible"] else 0
                fam += a if rt["type"] and "FAMILY" in rt["type"].upper() else 0
            if h["available_rooms"] is None or h["available_rooms"] != own:
                mism += 1
        row = (s["msg_offset"], s["location"], s["total_available_rooms"], total,
               s["total_accessible_rooms"], acc, s["total_family_rooms"], fam, mism)
        if (s["total_available_rooms"] != total or s["total_accessible_rooms"] != acc
                or s["total_family_rooms"] != fam or mism > 0):
            expected.add(row)
    got = {tuple(r) for r in analytics.hotel_inventory_total_check(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_transport_capacity_latest(spark, tables_dir):
    newest = {}
    for s in load(tables_dir, "transport_availability"):
        if s["route"] is not None and (s["route"] not in newest
                                       or s["msg_offset"] > newest[s["route"]]["msg_offset"]):
            newest[s["route"]] = s
    expected = set()
    for route, s in newest.items():
        opts = s["transport_options"] or []
        veh = seats = wc = accv = 0
        for o in opts:
            for v in o["vehicle_details"] or []:
                units = v["available_count"] if v["available_count"] is not None \
                    else (1 if v["available"] else 0)
                veh += units
                seats += (v["capacity"] or 0) * units
                wc += (v["wheelchair_spaces"] or 0) * units
                accv += units if v["wheelchair_accessible"] else 0
        expected.add((route, s["msg_offset"], len(opts), veh, seats, wc, accv))
    got = {tuple(r) for r in analytics.transport_capacity_latest(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_rotation_matches_sequential_recurrence(spark, tables_dir):
    newest = {}
    for s in load(tables_dir, "flight_schedule"):
        f = s["flight_number"]
        if f is not None and (f not in newest or s["msg_offset"] > newest[f]["msg_offset"]):
            newest[f] = s
    own = defaultdict(lambda: None)
    for e in load(tables_dir, "irops_events"):
        if e["flight_number"] is not None and e["delay_minutes"] is not None:
            cur = own[e["flight_number"]]
            own[e["flight_number"]] = e["delay_minutes"] if cur is None \
                else max(cur, e["delay_minutes"])
    by_reg = defaultdict(list)
    for f, s in newest.items():
        dep, arr = strict(s["scheduled_departure"]), strict(s["scheduled_arrival"])
        if s["aircraft_registration"] is not None and dep and arr:
            by_reg[s["aircraft_registration"]].append((s["scheduled_departure"], f, dep, arr))
    expected = set()
    for reg, flights in by_reg.items():
        flights.sort()
        prev_p, prev_arr = None, None
        for _, f, dep, arr in flights:
            o = own[f] or 0
            p = o if prev_p is None else max(o, prev_p - minutes(prev_arr, dep))
            expected.add((f, reg, o, p, p > o))
            prev_p, prev_arr = p, arr
    got = {tuple(r) for r in
           analytics.aircraft_rotation_delay_propagation(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_delay_quantiles_within_rank_bound(spark, tables_dir):
    delays = defaultdict(list)
    for e in load(tables_dir, "irops_events"):
        if e["delay_minutes"] is not None:
            delays[e["airline"]].append(e["delay_minutes"])
    got = {r.airline: r for r in analytics.approx_delay_quantiles_by_airline(spark, tables_dir)
           .collect()}
    assert set(got) == set(delays)
    for airline, values in delays.items():
        values.sort()
        n = len(values)
        r = got[airline]
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_distinct_pnrs_within_five_percent(spark, tables_dir):
    flights = {e["flight_number"] for e in load(tables_dir, "irops_events")} - {None}
    exact = defaultdict(set)
    for m in load(tables_dir, "flight_manifest"):
        if m["flight"] in flights:
            for p in m["passengers"] or []:
                if p["pnr"] is not None:
                    exact[m["airline"]].add(p["pnr"])
    got = {r.airline: r.approx_pnrs
           for r in analytics.approx_distinct_affected_pnrs(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for airline, pnrs in exact.items():
        assert abs(got[airline] - len(pnrs)) <= 0.05 * len(pnrs)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_top_flights_bounds(spark, tables_dir):
    counts = Counter(e["flight_number"] for e in load(tables_dir, "irops_events")
                     if e["flight_number"] is not None)
    n = sum(counts.values())
    got = analytics.top_disrupted_flights_approx(spark, tables_dir).collect()
    assert len(got) == min(20, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) or \
        sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    names = {r.flight_number for r in got}
    for r in got:
        assert abs(r.approx_events - counts[r.flight_number]) <= 0.001 * n
    for f, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert f in names


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_sample_per_airline(spark, tables_dir):
    events = load(tables_dir, "irops_events")
    per = Counter(e["airline"] for e in events)
    universe = Counter((e["airline"], e["event_id"], e["flight_number"], e["status"],
                        e["timestamp"]) for e in events)
    from tarmac.sources.tables import read_table
    df = read_table(spark, tables_dir, "irops_events")
    a = approx.sample_events_by_airline(df, seed=1).collect()
    b = approx.sample_events_by_airline(df, seed=1).collect()
    c = approx.sample_events_by_airline(df, seed=2).collect()
    got = Counter(r.airline for r in a)
    assert got == Counter({k: min(100, v) for k, v in per.items()})
    picked = Counter((r.airline, r.event_id, r.flight_number, r.status, r.timestamp) for r in a)
    assert not (picked - universe)
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(map(tuple, a), key=str) != sorted(map(tuple, c), key=str)


def test_rotation_closed_form_small(spark):
    # Made-up registrations and flights for the test.
    sched = spark.createDataFrame([
        ("F1", 1, "R1", "2026-01-01T08:00:00Z", "2026-01-01T09:00:00Z"),
        ("F2", 2, "R1", "2026-01-01T09:30:00Z", "2026-01-01T10:30:00Z"),
        ("F3", 3, "R1", "2026-01-01T12:00:00Z", "2026-01-01T13:00:00Z"),
    ], "flight_number string, msg_offset bigint, aircraft_registration string, "
       "scheduled_departure string, scheduled_arrival string")
    ev = spark.createDataFrame([("F1", 120), ("F3", 10)], "flight_number string, delay_minutes bigint")
    got = {r.flight_number: (r.own_delay, r.propagated_delay, r.inherited)
           for r in schedules.aircraft_rotation_delay_propagation(sched, ev).collect()}
    assert got == {"F1": (120, 120, False), "F2": (0, 90, True), "F3": (10, 10, False)}


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_overnight_accommodation_demand(spark, tables_dir):
    newest_manifest, newest_hotel = {}, {}
    for m in load(tables_dir, "flight_manifest"):
        f = m["flight"]
        if f is not None and (f not in newest_manifest
                              or m["msg_offset"] > newest_manifest[f]["msg_offset"]):
            newest_manifest[f] = m
    for h in load(tables_dir, "hotel_inventory"):
        loc = h["location"]
        if loc is not None and (loc not in newest_hotel
                                or h["msg_offset"] > newest_hotel[loc]["msg_offset"]):
            newest_hotel[loc] = h
    flights = defaultdict(set)
    for e in load(tables_dir, "irops_events"):
        airport = e["current_location"] or e["diversion_airport"]
        if e["status"] == "OVERNIGHT_DIVERSION" and airport and e["event_id"] is not None:
            flights[(e["event_id"], airport)].add(e["flight_number"])
    expected = set()
    for (event_id, airport), fs in flights.items():
        f = max((x for x in fs if x is not None), default=None)
        m = newest_manifest.get(f)
        pax = vul = None
        if m is not None:
            lst = m["passengers"] or []
            pax, vul = len(lst), sum(1 for p in lst if p["ssr_codes"])
        rooms = acc = None
        h = newest_hotel.get(airport)
        if h is not None:
            rts = [rt for ht in (h["hotels"] or []) for rt in (ht["room_types"] or [])]
            rooms = sum(rt["available"] or 0 for rt in rts)
            acc = sum(rt["available"] or 0 for rt in rts if rt["accessible"])
        expected.add((event_id, airport, f, pax, vul, rooms, acc))
    got = {tuple(r) for r in analytics.overnight_accommodation_demand(spark, tables_dir).collect()}
    assert got == expected
