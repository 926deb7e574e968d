"""Analytics jobs over the typed feeds, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import (
    accommodation, approx, events, latest, manifests, models, performance, schedules, snapshots)
from tarmac.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def latest_schedule_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_schedule_per_flight(_t(spark, tables_dir, "flight_schedule"))


def latest_manifest_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_manifest_per_flight(_t(spark, tables_dir, "flight_manifest"))


def dedupe_irops_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.dedupe_events(_t(spark, tables_dir, "irops_events"))


def late_arriving_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.late_arriving_events(_t(spark, tables_dir, "irops_events"))


def delay_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.delay_escalations(_t(spark, tables_dir, "irops_events"))


def daily_disruptions_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.daily_disruptions_by_airport(_t(spark, tables_dir, "irops_events"))


def delay_reasons_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.delay_reasons_by_airline(_t(spark, tables_dir, "irops_events"))


def crew_notification_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.crew_notification_gaps(_t(spark, tables_dir, "irops_events"))


def feed_latency_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.feed_latency_by_airline(_t(spark, tables_dir, "irops_events"))


def weather_conditions_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.weather_conditions_typed(_t(spark, tables_dir, "irops_events"))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.parse_event_times(_t(spark, tables_dir, "irops_events"))


def flight_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.flight_latest_status(_t(spark, tables_dir, "irops_events"))


def active_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.active_disruptions(_t(spark, tables_dir, "irops_events"))


def flight_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.flight_event_timeline(_t(spark, tables_dir, "irops_events"))


def diverting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.diverting_events(_t(spark, tables_dir, "irops_events"))


def alternate_airport_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.alternate_airport_usage(_t(spark, tables_dir, "irops_events"))


def latest_known_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.latest_known_location(_t(spark, tables_dir, "irops_events"))


def flight_performance_latest_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.flight_performance_latest_location(
        _t(spark, tables_dir, "flight_schedule"), _t(spark, tables_dir, "irops_events"))


def _performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.flight_performance_summary(
        _t(spark, tables_dir, "flight_schedule"), _t(spark, tables_dir, "irops_events"))


def airline_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.airline_arrival_summary(_performance(spark, tables_dir),
                                               _t(spark, tables_dir, "flight_schedule"))


def diversion_route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.diversion_route_matrix(_performance(spark, tables_dir))


def schedule_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedules.schedule_revision_history(_t(spark, tables_dir, "flight_schedule"))


def codeshare_event_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedules.codeshare_event_mapping(_t(spark, tables_dir, "irops_events"),
                                             _t(spark, tables_dir, "flight_schedule"))


def aircraft_rotation_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedules.aircraft_rotation_delay_propagation(
        _t(spark, tables_dir, "flight_schedule"), _t(spark, tables_dir, "irops_events"))


def manifest_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.manifest_passengers(_t(spark, tables_dir, "flight_manifest"))


def connecting_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.connecting_passengers(_t(spark, tables_dir, "flight_manifest"))


def passengers_with_ssr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.passengers_with_ssr(_t(spark, tables_dir, "flight_manifest"))


def connection_exposure_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.connection_exposure_by_destination(
        _t(spark, tables_dir, "irops_events"), _t(spark, tables_dir, "flight_manifest"))


def ssr_needs_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.ssr_needs_by_flight(_t(spark, tables_dir, "irops_events"),
                                         _t(spark, tables_dir, "flight_manifest"))


def manifest_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.manifest_version_changes(_t(spark, tables_dir, "flight_manifest"))


def hotel_availability_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.hotel_availability_latest(_t(spark, tables_dir, "hotel_inventory"))


def hotel_inventory_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.hotel_inventory_total_check(_t(spark, tables_dir, "hotel_inventory"))


def transport_capacity_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.transport_capacity_latest(_t(spark, tables_dir, "transport_availability"))


def transport_vehicle_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.transport_vehicle_count_check(
        _t(spark, tables_dir, "transport_availability"))


def approx_delay_quantiles_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles_by_airline(_t(spark, tables_dir, "irops_events"))


def approx_distinct_affected_pnrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_affected_pnrs(_t(spark, tables_dir, "irops_events"),
                                                _t(spark, tables_dir, "flight_manifest"))


def top_disrupted_flights_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_disrupted_flights(_t(spark, tables_dir, "irops_events"))


def sample_events_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_events_by_airline(_t(spark, tables_dir, "irops_events"))


def overnight_accommodation_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accommodation.overnight_accommodation_demand(
        _t(spark, tables_dir, "irops_events"), _t(spark, tables_dir, "flight_manifest"),
        _t(spark, tables_dir, "hotel_inventory"))


def hotel_room_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accommodation.hotel_room_allocation(
        _t(spark, tables_dir, "irops_events"), _t(spark, tables_dir, "flight_manifest"),
        _t(spark, tables_dir, "hotel_inventory"))


def diversion_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of diverting for each flight that is still in the air."""
    scores, _ = models.diversion_risk_model(_t(spark, tables_dir, "irops_events"),
                                            _t(spark, tables_dir, "flight_schedule"))
    return scores


def arrival_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted arrival delay of each operation, beside the actual one once it has landed."""
    predicted, _ = models.arrival_delay_model(_t(spark, tables_dir, "irops_events"),
                                              _t(spark, tables_dir, "flight_schedule"))
    return predicted
