"""What each of several document filters removes, in every order they can be applied in.

A filter's apparent worth depends on what ran before it.  The audit measures
each document once, as a mask of the filters that it fails, and counts the
documents of each mask.  Every order of filters then follows from those few
cells by folding, without touching the documents again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.quality import WHITE
from tarmac.llm.tables import saved

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each filter's letter and its bit in a mask: short, repetitive, shouted, marked up, copied.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
ORDERS = ["".join(order) for order in permutations(FILTERS)]

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_STEP = f"struct<{','.join(f'{name}:bigint' for name in COUNTS)}>"


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``mask``, the sum of the bits of all failed filters.

    A text is a copy if a smaller ``doc_id`` has the same one, told by its
    SHA-256.  Rows with a null ``doc_id`` are neither copies nor originals.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    bit = lambda name, failed: F.when(failed, FILTERS[name]).otherwise(0)
    measured = saved(
        docs.select("doc_id", "source", text.alias("text"), F.size(words).alias("n_words"),
                    F.size(F.array_distinct(words)).alias("n_distinct")).select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2("text", 256)).alias("digest"),
            (bit("A", F.col("n_words") < MIN_WORDS)
             + bit("B", 100 * F.col("n_distinct").cast("long") < MIN_DISTINCT_PERCENT * F.col("n_words").cast("long"))
             + bit("C", 100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.char_length("text").cast("long"))
             + bit("D", F.col("text").rlike(SYMBOLS))).alias("mask")), "filter-audit")
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    return measured.join(first, "digest", "left").select(
        "doc_id", "part", (F.col("mask") + bit("E", F.col("doc_id") > F.col("first"))).alias("mask"))


def _fold(cell: Column, orders: Column) -> Column:
    """The counts of one mask's documents at each step of every order, one after another."""
    n, mask = cell["n"], cell["mask"]
    count = lambda condition, value: F.when(condition, value).otherwise(F.lit(0).cast("long"))

    def step(state: Column, letter: Column) -> Column:
        fails = mask.bitwiseAND(letter) != 0
        here = fails & ~state["gone"]
        counts = F.struct(
            count(~(state["gone"] | fails), n).alias("kept"), count(here, n).alias("removed"),
            count(fails & state["gone"], n).alias("redundant"), count(mask == letter, n).alias("unique_fails"),
            count(here, cell["good"]).alias("good_lost"), count(here, cell["toxic"]).alias("toxic_lost"))
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per source, order of filters and step, with each filter's removals summed over all orders.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) says which losses hurt; a
    document labelled twice counts by its greatest labels, an unlabelled one as
    neither good nor toxic.  Null sources and texts are empty, repeated rows
    count as often as they stand, and no documents give no rows.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    # A source has 32 masks at most, so its cells fit one row.
    cells = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))
    cells = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    orders = F.lit([[FILTERS[letter] for letter in order] for order in ORDERS])

    added = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])
    nothing = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]),
                             len(ORDERS) * len(FILTERS))
    merged = cells.select("part", F.aggregate(
        "cells", nothing, lambda total, cell: F.zip_with(total, _fold(cell, orders), added)).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("place", "counts")).select(
        "part", F.get(F.lit(ORDERS), F.floor(F.col("place") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), "counts.*")
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    worth = rows.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return rows.withColumn("letter", letter).join(worth, ["part", "letter"]).drop("letter")
