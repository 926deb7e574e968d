"""Flight performance, its reports, and alerts against plain Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from feed_tables import table_dirs

from tarmac.plans import analytics, core


def _time(text):
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") if text and len(text) == 20 else None
    except ValueError:
        return None


def _expected(spark, tables_dir):
    """Per flight: newest schedule row, greatest location, greatest event time."""
    newest, places, times = {}, defaultdict(list), defaultdict(list)
    for row in spark.read.parquet(f"{tables_dir}/flight_schedule.parquet").collect():
        old = newest.get(row.flight_number)
        if row.flight_number is not None and (old is None or row.msg_offset > old.msg_offset):
            newest[row.flight_number] = row
    for row in spark.read.parquet(f"{tables_dir}/irops_events.parquet").collect():
        place = row.diversion_airport if row.current_location is None else row.current_location
        places[row.flight_number] += [place] if place is not None else []
        times[row.flight_number] += [row["timestamp"]] if row["timestamp"] is not None else []
    for flight, row in newest.items():
        place, last = max(places[flight], default=None), max(times[flight], default=None)
        start, end = _time(row.scheduled_arrival), _time(last)
        delay = int((end - start).total_seconds() / 60) if start and end else None
        arrived = place is not None and place == row.destination
        yield (flight, row.destination, row.scheduled_arrival, place, last, delay,
               "ARRIVED_AT_SCHEDULED_DESTINATION" if arrived else "DIVERTED_TO_ALTERNATE")


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_flight_performance(spark, tables_dir):
    expected = list(_expected(spark, tables_dir))
    got = Counter(map(tuple, core.flight_performance_summary(spark, tables_dir).collect()))
    assert got == Counter(expected)
    routes = Counter((r[1], r[3]) for r in expected if r[6].startswith("DIVERTED") and r[3] is not None)
    assert {tuple(r)[:2]: r.flights for r in analytics.diversion_route_matrix(spark, tables_dir).collect()} == routes


@pytest.mark.parametrize("tables_dir", table_dirs()[:1])
def test_alerts_per_booking(spark, tables_dir):
    best = {}
    for event in core.enrich_irops_events(spark, tables_dir).where("status = 'DIVERTING'").collect():
        for who in event.connection_passengers or []:
            if event.event_id is not None and who.pnr is not None:
                key, value = (event.event_id, who.pnr), (who.name or "", who.onward_connection or "")
                best[key] = max(best.get(key, value), value)
    rows = core.sms_connection_notifications(spark, tables_dir).collect()
    assert {(r.event_id, r.pnr): (r.passenger_name or "", r.onward_connection or "") for r in rows} == best
    assert len(rows) == len(best)
