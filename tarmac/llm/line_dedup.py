"""Removing boilerplate lines that spread over many sites.

Each distinct line is known by its hash.  A HyperLogLog sketch of the sites
where it stands merges under partial aggregation, so a line that a third of
all documents carry still sends one small sketch per task.  Lines whose
estimate lies near the threshold are counted exactly.  A boilerplate line stays
in the document with the smallest id among those that have it, so no content
is lost, and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

# A line on so many distinct sites is boilerplate.
MIN_SITES = 10
# Sketches have 2^LG_K slots; their standard error is about 1.04 / sqrt(2^LG_K).
LG_K = 10
# Estimates within so many standard errors (and one site) of the threshold are counted exactly.
NEAR_ERRORS = 4


def _line_hash(line):
    """The key of a line: 64 bits that depend on its text and its length."""
    return F.xxhash64(line, F.char_length(line))


def line_sites(docs: DataFrame, site: str) -> DataFrame:
    """``hash``, ``site`` and ``doc_id`` of every line that is not blank."""
    lines = docs.select(F.col(site).alias("site"), "doc_id", F.explode(F.split("text", "\n")).alias("line"))
    return lines.where(F.col("line").rlike(r"[^ \x09-\x0D]")) \
        .select(_line_hash(F.col("line")).alias("hash"), "site", "doc_id")


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``hash`` and ``keeper`` (least document) of lines on at least ``min_sites`` distinct sites."""
    margin = max(1.0, NEAR_ERRORS * 1.04 / 2 ** (LG_K / 2) * min_sites)
    # One row for each line of a site: however often a line stands there, no later step sees its copies.
    spots = lines.groupBy("hash", "site").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))
    # A line must occur min_sites times to be on as many sites: the rest need no sketch.
    frequent = spots.groupBy("hash").agg(F.sum("n").alias("total")).where(F.col("total") >= min_sites).select("hash")
    candidates = saved(spots.join(frequent, "hash").select("hash", "site", "keeper"), "line-sites")
    spread = saved(candidates.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_K)).alias("sites"), F.min("keeper").alias("keeper")),
        "line-spread")
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("hash", "keeper")
    exact = candidates.where("site is not null").select("hash").join(near, "hash") \
        .groupBy("hash", "keeper").agg(F.count("*").alias("sites"))
    sure = spread.where(F.col("sites") - min_sites > margin)
    return sure.select("hash", "keeper").union(exact.where(F.col("sites") >= min_sites).select("hash", "keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and ``n_lines_removed``.

    All other columns and rows stay, repeated rows too.  A null text stays
    null; a null site counts as no site.  Rows without ``doc_id`` keep a line
    only if no row with an id has it.
    """
    lines = line_sites(docs, site)
    common = saved(boilerplate(lines, min_sites), "boilerplate")
    drops = lines.join(common, "hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy(F.col("doc_id").alias("drop_doc_")).agg(F.collect_set("hash").alias("drop_lines_"))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(
        F.array_contains("drop_lines_", _line_hash(line)), F.lit(False)))
    n_lines = F.size(F.split("text", "\n"))
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["drop_doc_"]), "left")
    return joined.withColumn("kept_lines_", F.when(F.col("drop_lines_").isNotNull(), kept)).withColumns({
        "n_lines_removed": F.coalesce(n_lines - F.size("kept_lines_"), F.lit(0)),
        "text": F.when(F.col("kept_lines_").isNull(), F.col("text")).otherwise(F.array_join("kept_lines_", "\n")),
    }).drop("drop_doc_", "drop_lines_", "kept_lines_")
