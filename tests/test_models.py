"""Both models on held-out operations, against simple baselines, and what they must not score."""

from __future__ import annotations

import pytest

from tarmac.operators import models
from tarmac.sources.tables import read_table

from feed_tables import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "irops_events"), read_table(spark, sf001, "flight_schedule")


def test_delay_beats_the_mean_and_covers_open_flights(tables):
    predicted, metrics = models.arrival_delay_model(*tables)
    assert metrics["held_out_rmse"] < 0.6 * metrics["mean_baseline_rmse"]
    assert predicted.where("predicted_delay_minutes is null").isEmpty()
    assert not predicted.where("arrival_delay_minutes is null").isEmpty()
    assert predicted.groupBy("flight_number", "scheduled_departure").count().where("count > 1").isEmpty()


def test_risk_beats_chance_and_leaves_diverted_flights_out(tables):
    scores, metrics = models.diversion_risk_model(*tables)
    assert metrics["held_out_auc"] > 0.55
    assert {r.status for r in scores.select("status").distinct().collect()} <= {"AIRBORNE", "HOLDING"}
    assert scores.where("divert_probability between 0 and 1").count() == scores.count() > 0


def test_repeated_events_change_no_feature(tables):
    events, schedule = tables
    known = lambda rows: spark_rows(models.known_by(models._operation_events(rows), schedule, 0))
    assert known(events) == known(events.unionByName(events))


def test_nothing_to_learn_from(tables):
    events, schedule = tables
    for model in (models.diversion_risk_model, models.arrival_delay_model):
        rows, metrics = model(events.limit(0), schedule)
        assert rows.isEmpty() and metrics == {}
