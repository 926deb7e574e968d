"""Edge cases of enrichment, performance and alerts on small rows built here.

Flight numbers, names and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Row

from tarmac import schemas
from tarmac.operators import enrichment, notifications
from tarmac.operators.latest import dedupe_events

EVENT_COLS = [f.name for f in schemas.EVENT.fields]


def pax(pnr, name, ssr=None, conn=None):
    return Row(pnr=pnr, name=name, age=30, loyalty_tier=None, ssr_codes=ssr,
               travel_group=None, destination="BBB", onward_connection=conn)


def manifests(spark, rows):
    schema = "flight string, msg_offset bigint, passengers " + \
        schemas.MANIFEST["passengers"].dataType.simpleString()
    return spark.createDataFrame(rows, schema)


def event(spark_rows_spec):
    out = []
    for spec in spark_rows_spec:
        base = {c: None for c in EVENT_COLS}
        base.update(spec)
        out.append(base)
    return out


def events_df(spark, specs):
    fields = [("msg_ts", "timestamp")] + [(f.name, f.dataType.simpleString())
                                          for f in schemas.EVENT.fields]
    schema = ", ".join(f"{n} {t}" for n, t in fields)
    rows = [tuple(s.get(n) for n, _ in fields) for s in event(specs)]
    return spark.createDataFrame(rows, schema)


def test_vulnerable_means_any_code_and_null_or_empty_fail(spark):
    m = manifests(spark, [("F1", 1, [pax("P1", "A", ["WCHR", "MEDA"]), pax("P2", "B", []),
                                     pax("P3", "C", None), pax("P4", "D", ["INF"])])])
    r = enrichment.passenger_summary(m).collect()[0]
    assert r.vulnerable_count == 2
    assert [p.pnr for p in r.vulnerable_passengers] == ["P1", "P4"]
    assert r.total_passengers == 4


def test_replayed_manifest_multiplies_collections_not_total(spark):
    lst = [pax("P1", "A", ["WCHR"], "SIN"), pax("P2", "B")]
    m = manifests(spark, [("F1", 1, lst), ("F1", 2, lst)])
    rows = enrichment.passenger_summary(m).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_passengers, r.vulnerable_count, r.connection_count) == (2, 2, 2)


def test_two_lists_give_two_rows_per_event(spark):
    m = manifests(spark, [("F1", 1, [pax("P1", "A")]), ("F1", 2, [pax("P2", "B")])])
    e = events_df(spark, [{"event_id": "E1", "flight_number": "F1", "status": "DELAYED"}])
    out = enrichment.enrich_irops_events(e, m)
    assert out.count() == 2


def test_missing_empty_and_nobody_qualifies(spark):
    m = manifests(spark, [("F2", 1, []), ("F3", 2, [pax("P1", "A")])])
    e = events_df(spark, [{"event_id": "E1", "flight_number": "F1"},
                          {"event_id": "E2", "flight_number": "F2"},
                          {"event_id": "E3", "flight_number": "F3"},
                          {"event_id": "E4", "flight_number": None}])
    rows = {r.event_id: r for r in enrichment.enrich_irops_events(e, m).collect()}
    assert rows["E1"].vulnerable_passengers is None and rows["E1"].total_passengers == 0
    assert rows["E2"].connection_passengers is None and rows["E2"].vulnerable_count == 0
    assert rows["E3"].vulnerable_passengers == [] and rows["E3"].total_passengers == 1
    assert rows["E4"].connection_count == 0


def test_identical_passengers_kept_and_order_stable(spark):
    p = pax("P1", "A", ["WCHR"])
    m = manifests(spark, [("F1", 1, [pax("P9", "Z", ["INF"]), p, p])]).repartition(3)
    r = enrichment.passenger_summary(m).collect()[0]
    assert [x.pnr for x in r.vulnerable_passengers] == ["P1", "P1", "P9"]


def test_delay_defaults_and_strict_time(spark):
    m = manifests(spark, [])
    e = events_df(spark, [
        {"event_id": "E1", "flight_number": "F1", "timestamp": "2026-05-26T07:30:00Z",
         "delay_minutes": 90},
        {"event_id": "E2", "flight_number": "F1", "timestamp": "2026-05-26T07:30:00+10:00"},
        {"event_id": "E3", "flight_number": "F1", "timestamp": "2026-05-26T07:30:00.5Z"},
        {"event_id": "E4", "flight_number": "F1", "timestamp": "2026-02-30T07:30:00Z"},
    ])
    rows = {r.event_id: r for r in enrichment.enrich_irops_events(e, m).collect()}
    assert rows["E1"].delay_minutes == 90 and rows["E1"].timestamp is not None
    assert all(rows[k].timestamp is None for k in ("E2", "E3", "E4"))
    assert rows["E2"].delay_minutes == 0


def schedule_df(spark, rows):
    return spark.createDataFrame(
        rows, "flight_number string, msg_offset bigint, destination string, "
              "scheduled_arrival string, airline string")


def enriched_row(event_id, status, flight, conns):
    return (event_id, status, flight, [Row(pnr=p, name=n, onward_connection=c)
                                       for p, n, c in conns])


def test_alerts_one_per_booking_and_exact_status(spark):
    schema = "event_id string, status string, flight_number string, connection_passengers " + \
        schemas.CONNECTING.simpleString()
    df = spark.createDataFrame([
        enriched_row("E1", "DIVERTING", "F1", [("P1", "Ann", "SIN"), ("P1", "Bob", "LAX")]),
        enriched_row("E2", "DIVERTING", "F1", [("P1", "Ann", "SIN")]),
        enriched_row("E3", "OVERNIGHT_DIVERSION", "F1", [("P2", "Cy", "NRT")]),
        enriched_row("E4", "diverting", "F1", [("P3", "Di", "NRT")]),
        enriched_row("E5", "DIVERTING", "F1", [("P4", "Ed", None), (None, "Fy", "SIN")]),
    ], schema)
    rows = notifications.sms_connection_notifications(df).collect()
    keys = sorted((r.event_id, r.pnr) for r in rows)
    assert keys == [("E1", "P1"), ("E2", "P1"), ("E5", "P4")]
    e1 = [r for r in rows if r.event_id == "E1"][0]
    assert e1.passenger_name == "Bob"
    assert e1.message == ("URGENT: Flight F1 is diverting. Your connection to LAX may be "
                          "affected. Please contact airline staff upon landing.")
    e5 = [r for r in rows if r.event_id == "E5"][0]
    assert e5.message is None
    per_passenger = notifications.passenger_level_notifications(df)
    assert per_passenger.where("event_id = 'E1'").count() == 2


def test_dedupe_is_idempotent(spark):
    e = events_df(spark, [
        {"event_id": "E1", "flight_number": "F1", "delay_minutes": 10,
         "msg_ts": datetime.datetime(2026, 1, 1, 1)},
        {"event_id": "E1", "flight_number": "F1", "delay_minutes": 20,
         "msg_ts": datetime.datetime(2026, 1, 1, 2)},
    ])
    once = dedupe_events(e)
    assert [r.delay_minutes for r in once.collect()] == [20]
    twice = dedupe_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
