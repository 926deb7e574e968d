"""Edge cases of time parsing, and samples that don't depend on partitions."""

from __future__ import annotations

import datetime

from tarmac.functions.times import is_rfc3339, strict_utc, strict_utc_instant
from tarmac.operators.approx import sample_events_by_airline


def test_only_valid_whole_seconds_in_utc_are_times(spark):
    texts = ["2026-01-04T10:59:59Z", "2026-01-04T10:59:60Z", "2026-01-04T10:59:59Z\n", "2026-02-30T10:00:00Z",
             "2026-01-04T24:00:00Z", "2026-01-04 10:59:59Z", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select(strict_utc("t").alias("plain"), strict_utc_instant("t").isNotNull().alias("instant")).collect()
    assert [r.plain for r in rows] == [datetime.datetime(2026, 1, 4, 10, 59, 59)] + [None] * 6
    assert [r.instant for r in rows] == [True] + [False] * 6


def test_offsets_must_be_possible(spark):
    texts = ["2026-01-04T10:00:00+10:00", "2026-01-04T10:00:00+99:99", "2026-01-04T10:00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_rfc3339("t").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False]


def test_sample_is_the_same_for_any_partitioning(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/irops_events.parquet")
    samples = [sorted(map(str, sample_events_by_airline(events.repartition(n), 5).collect())) for n in (2, 7)]
    assert samples[0] == samples[1]
