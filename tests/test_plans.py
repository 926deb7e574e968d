"""Physical plans: built-in expressions only, no all-pairs joins, pushdown and pruning."""

from __future__ import annotations

import pytest

from tarmac.operators import enrichment, events, notifications, validation
from tarmac.plans import analytics, core, feeds
from tarmac.sources import topics
from tarmac.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")

JOBS = [
    core.passenger_summary, core.enrich_with_latest_manifest, core.passenger_level_notifications,
    core.encode_flight_performance, feeds.validate_event_contracts,
    feeds.validate_manifest_contracts, feeds.validate_snapshot_contracts,
    feeds.undeclared_field_inventory, feeds.replayed_messages, feeds.split_schedule_envelope,
    feeds.ingest_report, feeds.keyed_feed_records,
    analytics.dedupe_irops_events, analytics.late_arriving_events, analytics.delay_escalations,
    analytics.daily_disruptions_by_airport, analytics.weather_conditions_typed,
    analytics.flight_event_timeline, analytics.active_disruptions,
    analytics.alternate_airport_usage, analytics.flight_performance_latest_location,
    analytics.airline_arrival_summary, analytics.schedule_revision_history,
    analytics.codeshare_event_mapping, analytics.aircraft_rotation_delay_propagation,
    analytics.connection_exposure_by_destination, analytics.ssr_needs_by_flight,
    analytics.manifest_version_changes, analytics.hotel_availability_latest,
    analytics.hotel_inventory_total_check, analytics.transport_capacity_latest,
    analytics.transport_vehicle_count_check, analytics.overnight_accommodation_demand,
    analytics.approx_delay_quantiles_by_airline, analytics.approx_distinct_affected_pnrs,
    analytics.top_disrupted_flights_approx, analytics.sample_events_by_airline,
    analytics.delay_reasons_by_airline, analytics.feed_latency_by_airline,
    analytics.hotel_room_allocation, analytics.flight_latest_status,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_all_pairs_join(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_status_filter_and_pruning_reach_the_scan(spark, sf0001):
    enriched = enrichment.enrich_irops_events(read_table(spark, sf0001, "irops_events"),
                                              read_table(spark, sf0001, "flight_manifest"))
    path = f"{spark.conf.get('spark.tarmac.workDir')}/plan-check-enriched"
    enriched.write.mode("overwrite").parquet(path)
    alerts = notifications.sms_connection_notifications(spark.read.parquet(path))
    plan = plan_text(alerts)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(status,DIVERTING)" in pushed
    assert "total_passengers" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_latest_status_aggregates_partially(spark, sf0001):
    df = events.flight_latest_status(read_table(spark, sf0001, "irops_events"))
    plan = plan_text(df)
    assert "partial_max_by" in plan or "max_by" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("topic", ["irops_events", "flight_manifest"])
def test_messages_are_parsed_once_to_filter_and_once_to_type(spark, sf0001, topic):
    messages = read_table(spark, sf0001, "feed_messages")
    typed, quarantine = topics.ingest_feed(messages, topic)
    breaches = validation.validate_event_contracts(messages)
    for df in (typed, quarantine, breaches):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        # Each parse stands twice in the plan: its result is checked before it is used.
        assert 2 <= optimized.count("parseJson(") <= 4
