"""Minimum covariance determinant (MCD) estimates per group, as DataFrame operations.

The MCD is the mean and covariance of that share of a group's rows whose
covariance has the least determinant, so outliers don't shape it.  As in the
fast algorithm, each start is improved by concentration steps: estimate from
the kept rows, measure every row's Mahalanobis distance, keep the nearest.
All groups and starts take each step together, in two aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

# Share of the rows that an estimate rests on.
SUPPORT = 0.75
# One start keeps the rows near the median, the others keep a random share.
STARTS = 2
STEPS = 4
# Added to each variance: a statistic that is constant in the kept rows must not give infinite distances.
MIN_VARIANCE = 1e-3
# Steps of the approximate quantiles; an error of 1/ACCURACY of the rows.
ACCURACY = 2000


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _estimates(kept: DataFrame, keys: list[str], dims: list[str]) -> DataFrame:
    """Per group: the means, the inverse Cholesky factor of the covariance, and its log determinant."""
    p = range(len(dims))
    moments = [F.avg(dims[i]).alias(f"mean{i}") for i in p]
    moments += [F.avg(F.col(dims[i]) * F.col(dims[j])).alias(f"prod{i}{j}") for i in p for j in range(i + 1)]
    out = kept.groupBy(*keys).agg(*moments)
    for i in p:  # covariance = L L'; W = inverse of L
        for j in range(i):
            inner = [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)]
            cov = F.col(f"prod{i}{j}") - F.col(f"mean{i}") * F.col(f"mean{j}")
            out = out.withColumn(f"l{i}{j}", (cov - _total(inner) if inner else cov) / F.col(f"l{j}{j}"))
        var = F.greatest(F.col(f"prod{i}{i}") - F.col(f"mean{i}") ** 2, F.lit(0.0)) + MIN_VARIANCE
        own = [F.col(f"l{i}{k}") ** 2 for k in range(i)]
        rest = F.greatest(var - _total(own), F.lit(MIN_VARIANCE / 10)) if own else var
        out = out.withColumn(f"l{i}{i}", F.sqrt(rest))
    for i in p:
        out = out.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in reversed(range(i)):
            terms = [F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)]
            out = out.withColumn(f"w{i}{j}", -_total(terms) / F.col(f"l{i}{i}"))
    return out.select(
        *keys, F.array(*[F.col(f"mean{i}") for i in p]).alias("centre"),
        F.array(*[F.col(f"w{i}{j}") for i in p for j in range(i + 1)]).alias("factor"),
        _total([F.log(f"l{i}{i}") for i in p]).alias("log_det"))


def squared_distance(dims: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``factor``."""
    parts, at = [], 0
    for i in range(len(dims)):
        parts.append(_total([F.col("factor")[at + j] * (F.col(dims[j]) - F.col("centre")[j]) for j in range(i + 1)]))
        at += i + 1
    return _total([part * part for part in parts])


def minimum_covariance(rows: DataFrame, keys: list[str], dims: list[str]) -> DataFrame:
    """One row per group: ``keys``, ``centre``, ``factor`` and ``spread``.

    ``spread`` is the median squared distance of the group's rows, to put
    groups with different tails on one scale.  ``keys`` and ``dims`` must not be null.
    """
    medians = saved(rows.groupBy(*keys).agg(F.array(*[
        F.percentile_approx(d, 0.5, ACCURACY) for d in dims]).alias("medians"), *[
        F.stddev_pop(d).alias(f"dev{i}") for i, d in enumerate(dims)]), "mcd-start")
    near = _total([((F.col(d) - F.col("medians")[i]) ** 2) / (F.col(f"dev{i}") ** 2 + MIN_VARIANCE)
                   for i, d in enumerate(dims)])
    start = F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1)))
    ranked = rows.join(medians, keys).withColumn("start", start).withColumn(
        "far", F.when(F.col("start") == 0, near).otherwise(F.abs(F.xxhash64("start", *dims)).cast("double")))
    each = [*keys, "start"]
    for step in range(STEPS + 1):
        limits = ranked.groupBy(*each).agg(F.percentile_approx("far", SUPPORT, ACCURACY).alias("limit"))
        kept = ranked.join(limits, each).where("far <= limit")
        found = saved(_estimates(kept, each, dims), "mcd-step")
        ranked = rows.select(*keys, *dims).join(found, keys).withColumn("far", squared_distance(dims))
    best = found.groupBy(*keys).agg(F.min_by(F.struct("centre", "factor"), "log_det").alias("best")) \
        .select(*keys, "best.*")
    spread = rows.join(best, keys).groupBy(*keys) \
        .agg(F.percentile_approx(squared_distance(dims), 0.5, ACCURACY).alias("spread"))
    return saved(best.join(spread, keys), "mcd")
