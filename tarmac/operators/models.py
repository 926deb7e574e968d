"""Predictive jobs: which flights may divert, and how late they will arrive.

Both learn from single operations (a flight number and one scheduled departure
of it), and both know of an operation only what its events had said by a fixed
time after the scheduled departure.  So past and present flights, diverted or
not, are described alike, and nothing tells the model how a flight ended.

Spark ML fits the models by tree aggregation; only coefficients reach the driver.
A fifth of the operations is held out and measures them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import clean_code
from tarmac.functions.times import minutes_between
from tarmac.operators.operations import events_of_operations, scheduled_block
from tarmac.session import work_root

OPERATION = ["flight_number", "departure"]
DIVERSION_STATUSES = ("DIVERTING", "OVERNIGHT_DIVERSION")
IN_AIR_STATUSES = ("AIRBORNE", "HOLDING")
# A flight's diversion risk is judged by what was known so long after its scheduled departure.
RISK_MINUTES = 210

FEATURES = ["latest_delay", "max_delay", "holding", "weather", "low_fuel", "alternates", "block_minutes", "hour"]


def _operation_events(events: DataFrame) -> DataFrame:
    """The events of all operations, saved once because each model reads them several times."""
    work_root(events.sparkSession)
    columns = ["event_type", "status", "delay_minutes", "fuel_remaining_minutes", "alternate_airports"]
    return events_of_operations(events, columns).withColumn("status", clean_code("status")).checkpoint()


def known_by(rows: DataFrame, schedule: DataFrame, minutes: int) -> DataFrame:
    """FEATURES of every operation, from its events up to ``minutes`` after the scheduled departure.

    Repeated events change nothing.  An operation without earlier events has no delay yet.
    """
    known = rows.where(F.unix_seconds(F.col("event_time").cast("timestamp"))
                       <= F.unix_seconds(F.col("departure").cast("timestamp")) + 60 * minutes)
    said = lambda condition: F.coalesce(F.max(condition.cast("double")), F.lit(0.0))
    found = known.groupBy(*OPERATION).agg(
        F.max_by("delay_minutes", F.struct("event_time", "delay_minutes")).alias("latest_delay"),
        F.max("delay_minutes").alias("max_delay"), said(F.col("status") == "HOLDING").alias("holding"),
        said(F.col("event_type") == "WEATHER_ALERT").alias("weather"),
        said(F.col("fuel_remaining_minutes") < 60).alias("low_fuel"),
        said(F.size("alternate_airports") > 0).alias("alternates"))
    arrival = F.col("departure") + F.col("block")
    return rows.select(*OPERATION).distinct().join(found, OPERATION, "left") \
        .join(scheduled_block(schedule), "flight_number", "left") \
        .withColumns({"hour": F.hour("departure"), "block_minutes": minutes_between(F.col("departure"), arrival)}) \
        .select(*OPERATION, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def held_out() -> Column:
    """A fifth of the operations, the same ones in every run."""
    return F.pmod(F.xxhash64(*OPERATION), F.lit(5)) == 0


def _fit(estimator, rows: DataFrame):
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), estimator]).fit(rows)


def diversion_risk_model(events: DataFrame, schedule: DataFrame) -> tuple[DataFrame, dict]:
    """``(scores, metrics)``: the risk of every flight still in the air that has not diverted.

    ``scores`` has ``flight_number, scheduled_departure, status,
    divert_probability``.  The model learns from operations that have ended and
    had not diverted by the time they are judged at.  ``metrics`` has the area
    under ROC for held-out ones (0.5: no better than chance).
    """
    rows = _operation_events(events)
    diverted = F.col("status").isin(*DIVERSION_STATUSES)
    course = rows.groupBy(*OPERATION).agg(
        F.min(F.when(diverted, F.coalesce("event_time", "departure"))).alias("turned"),
        F.max_by("status", F.struct("event_time", "status")).alias("status"))
    data = known_by(rows, schedule, RISK_MINUTES).join(course, OPERATION) \
        .withColumn("label", F.col("turned").isNotNull().cast("double"))
    open_ = F.coalesce(F.col("status").isin(*IN_AIR_STATUSES), F.lit(False)) & F.col("turned").isNull()
    ended = F.col("turned").isNotNull() | (F.col("status") == "LANDED")
    late_enough = F.col("turned").isNull() | (minutes_between(F.col("departure"), F.col("turned")) > RISK_MINUTES)
    past = data.where(ended & late_enough)
    labels = {r.label for r in past.where(~held_out()).select("label").distinct().collect()}
    if not labels:
        return data.where(open_).select("flight_number", F.col("departure").alias("scheduled_departure"), "status",
                                        F.lit(None).cast("double").alias("divert_probability")), {}
    model = _fit(LogisticRegression(maxIter=50, regParam=0.01), past.where(~held_out()))
    judged = model.transform(past.where(held_out()))
    auc = BinaryClassificationEvaluator().evaluate(judged)
    # With one label only, Spark's model still gives the probability of both.
    scores = model.transform(data.where(open_)).select(
        "flight_number", F.col("departure").alias("scheduled_departure"), "status",
        F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("divert_probability"))
    return scores, {"held_out_auc": auc}


def arrival_delay_model(events: DataFrame, schedule: DataFrame) -> tuple[DataFrame, dict]:
    """``(predictions, metrics)``: the arrival delay of every operation, by what was known at its scheduled departure.

    ``predictions`` has ``flight_number, scheduled_departure,
    predicted_delay_minutes, arrival_delay_minutes``; the last is null while
    the flight has not landed.  Cancelled flights are left out.  ``metrics``
    compares the held-out error with that of always predicting the mean.
    """
    rows = _operation_events(events)
    course = rows.groupBy(*OPERATION).agg(
        F.max(F.when(F.col("status") == "LANDED", F.col("event_time"))).alias("landed"),
        F.bool_or(F.coalesce(F.col("status") == "CANCELLED", F.lit(False))).alias("cancelled"))
    arrival = F.col("departure") + F.col("block")
    data = known_by(rows, schedule, 0).join(course.where("not cancelled"), OPERATION) \
        .join(scheduled_block(schedule), "flight_number", "left") \
        .withColumn("label", minutes_between(arrival, F.col("landed")).cast("double"))
    landed = data.where(F.col("label").isNotNull())
    columns = ["flight_number", F.col("departure").alias("scheduled_departure")]
    if landed.where(~held_out()).isEmpty():
        return data.select(*columns, F.lit(None).cast("double").alias("predicted_delay_minutes"),
                           F.lit(None).cast("long").alias("arrival_delay_minutes")), {}
    model = _fit(LinearRegression(regParam=0.1), landed.where(~held_out()))
    error = RegressionEvaluator(metricName="rmse")
    mean = landed.where(~held_out()).agg(F.avg("label")).first()[0]
    test = landed.where(held_out())
    metrics = {"held_out_rmse": error.evaluate(model.transform(test)),
               "mean_baseline_rmse": error.evaluate(test.withColumn("prediction", F.lit(float(mean))))} \
        if not test.isEmpty() else {}
    return model.transform(data).select(
        *columns, F.col("prediction").alias("predicted_delay_minutes"),
        F.col("label").cast("long").alias("arrival_delay_minutes")), metrics
