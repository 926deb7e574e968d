"""Near-duplicate documents by SimHash, linked through a byte-position index.

A document's fingerprint has 64 bits; each is set if more than half of its word
shingles' hashes have it set.  Two fingerprints that differ in at most ``d``
bits have at least ``8 - d`` equal bytes in the same positions.  The index
therefore files every distinct fingerprint under each choice of ``8 - d``
positions and the bytes there: exactly the pairs with enough matching bytes
meet, and each is then verified by its bit distance.

Documents with one fingerprint are handled as one entry, and a group of entries
gives links that join its members, not all its pairs.  A place in the index
with more than ``GROUP_LIMIT`` fingerprints is filed again by half bytes, which
bounds every group by the number of values its free bits can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import saved

GROUP_LIMIT = 4096
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[block:block + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        run, "doc_id long, fingerprint long")


def _keeping(freed: tuple[int, ...], width: int) -> Column:
    """A literal mask of all bits but those of the ``freed`` groups of ``width`` bits."""
    mask = ((1 << 64) - 1) & ~sum(((1 << width) - 1) << (width * group) for group in freed)
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def _filed(entries: DataFrame, masks: Column, level: str) -> DataFrame:
    """Each fingerprint once for every mask: the mask's number, and the bits that it keeps."""
    return entries.select("*", F.posexplode(masks).alias(f"{level}_slot", "mask")) \
        .withColumn(f"{level}_kept", F.col("fp").bitwiseAND(F.col("mask"))).drop("mask")


def _shared(filed: DataFrame, keys: list[str]) -> DataFrame:
    """Entries whose place holds others too, with the number of entries there.

    Spark takes the index to be as small as the fingerprints that it was made
    from, and would send it whole to every executor; a merge join never does.
    """
    return filed.hint("merge").join(filed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1"), keys)


def _group_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected among ``fps``: to the first member of each component."""
    rest = np.sort(fps.view(np.uint64))  # bits of negative numbers would be counted without their sign
    while len(rest) > 1:
        reached, edge, rest = rest[:1], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = np.zeros(len(rest), bool)
            for one in edge:
                near |= np.bitwise_count(rest ^ one) <= max_bits
            edge, rest = rest[near], rest[~near]
            reached = np.concatenate((reached, edge))
        first, *others = reached.view(np.int64).tolist()
        yield from ((first, other) for other in others)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``max_bits`` bits of each other."""
    keys = ["byte_slot", "byte_kept"]
    # Fingerprints fill few partitions, but each is about to become many rows.
    distinct = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    freed = list(combinations(range(8), max_bits))
    by_bytes = F.array(*[_keeping(chosen, 8) for chosen in freed])
    shared = saved(_shared(_filed(distinct, by_bytes, "byte"), keys), "simhash-index")
    # In a crowded place only the freed bytes vary, and at most max_bits of their halves differ.
    by_halves = F.array(*[F.array(*[_keeping(halves, 4) for halves in
                                    combinations([2 * b + i for b in chosen for i in (0, 1)], max_bits)])
                          for chosen in freed])
    crowded = shared.where(F.col("n") > GROUP_LIMIT).drop("n")
    halves = _filed(crowded, by_halves[F.col("byte_slot")], "half")
    groups = shared.where(F.col("n") <= GROUP_LIMIT).groupBy(*keys) \
        .agg(F.collect_set("fp").alias("fps")).select("fps") \
        .union(halves.groupBy(*keys, "half_slot", "half_kept").agg(F.collect_set("fp").alias("fps")).select("fps")
               .where(F.size("fps") > 1))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {pair for fps in batch["fps"] for pair in _group_links(np.asarray(fps, np.int64), max_bits)}
            yield pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the least ``doc_id`` that links of at most ``max_bits``
    differing bits lead to, the document itself included.  Texts that are null
    or have no words share the fingerprint 0.  A null ``doc_id`` is never a
    component's id unless all its documents have none.
    """
    prints = saved(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    labels = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labels.join(least, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(by_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
