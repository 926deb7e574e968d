"""Removing byte strings that an earlier document already has.

A byte goes if a string of ``SPAN`` bytes around it also starts in a document
with a smaller id.  Finding such strings takes no comparison of all texts:

1. In every span the k-gram with the smallest hash is its *anchor*.  Equal
   spans have equal anchors, and neighbouring spans mostly share theirs, so
   only one byte position in 15 counts.  Anchors that occur once are done.
2. The bytes around an anchor that its spans can cover are its *context*.
   Copies have equal contexts: all but the first document lose them whole.
3. An anchor with several contexts, as at the edges of a shared passage, needs
   the spans themselves.  The first document of each context sends it to a task
   where a suffix sort brings equal spans together, and their bytes are compared.

Texts are never shuffled.  What steps find lies in hash arrays that the tasks
map into memory while they scan the texts again (``hash_store``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hash_store import BLOB_SCHEMA, HashStore, blobs, count_of_counts, each_shard, even_shard, summed
from tarmac.llm.suffix_sort import HashedText, sort_suffixes
from tarmac.llm.tokens import mix, text_bytes, text_groups
from tarmac.session import new_run_dir

SPAN = 50
GRAM = 20
OFFSETS = SPAN - GRAM + 1  # where an anchor can stand in a span; the bits of one 32-bit value
# Anchors are sought in so many bytes at a time, whose arrays stay in a core's cache.
WINDOW = 64 << 10
# A task compares about so many contexts.  Anchors with more send each span by its own hash instead.
CONTEXTS_PER_TASK = 20_000

_BLOBS = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_NO_ID = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each value and the ``width - 1`` after it."""
    out, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        out[:-step] = pick(out[:-step], out[step:])
        span += step
    return out


class Anchors:
    """The anchors of a group of texts: position, document, k-gram hash, and context."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        data, self.bounds = text_bytes(texts)
        self.text = HashedText(data)
        self.ids = ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        found = [self._between(low, end) for low in range(0, max(len(data) - SPAN + 1, 1), WINDOW)]
        self.at, self.gram = (np.concatenate(parts) for parts in zip(*found))
        self.doc = np.searchsorted(self.bounds, self.at, "right") - 1
        self._bound()

    def _between(self, low: int, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors from ``low`` on; ``end`` is where each byte's text ends."""
        size = len(end)
        # The last window also takes the anchors behind the start of the last span.
        high = low + WINDOW if low + WINDOW < size - SPAN + 1 else size - GRAM + 1
        first = max(low - OFFSETS + 1, 0)
        spots = np.arange(first, min(high + OFFSETS - 1, size - GRAM + 1))
        if size < SPAN:
            return spots[:0], np.zeros(0, np.uint64)
        worst = np.uint64(2 ** 64 - 1)
        grams = np.where(spots + GRAM <= end[spots], self.text.hashes(spots, spots + GRAM), worst)
        starts = spots[:min(high, size - SPAN + 1) - first]
        lowest = np.where(starts + SPAN <= end[starts], _sliding(grams, OFFSETS, np.minimum)[:len(starts)], 0)
        # A k-gram is an anchor if it is the lowest of any span that holds it.
        held = np.zeros(len(spots) + OFFSETS - 1, np.uint64)
        held[OFFSETS - 1:OFFSETS - 1 + len(lowest)] = lowest
        chosen = (_sliding(held, OFFSETS, np.maximum)[:len(spots)] >= grams) & (grams < worst)
        own = np.flatnonzero(chosen[low - first:high - first]) + low - first
        return spots[own], grams[own]

    def _bound(self) -> None:
        self.start = np.maximum(self.at - (SPAN - GRAM), self.bounds[self.doc])
        self.end = np.minimum(self.at + SPAN, self.bounds[self.doc + 1])

    def keep(self, chosen: np.ndarray) -> None:
        self.at, self.doc, self.gram = self.at[chosen], self.doc[chosen], self.gram[chosen]
        self._bound()

    def contexts(self) -> np.ndarray:
        """A key for each anchor's context and its place in it."""
        return mix(self.text.hashes(self.start, self.end) + (self.at - self.start).astype(np.uint64))

    def places(self) -> np.ndarray:
        """A key for each anchor's document and position there."""
        own = mix(self.ids[self.doc].view(np.uint64))
        return mix(own + (self.at - self.bounds[self.doc]).astype(np.uint64))


def _halves(ids: np.ndarray) -> np.ndarray:
    """Ids as two 32-bit values that order like the ids."""
    shifted = ids.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.stack([shifted >> np.uint64(32), shifted & np.uint64(0xFFFFFFFF)], axis=1)


def _first_document(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, each with the row of its smallest document."""
    order = np.lexsort((values[:, 1], values[:, 0], keys))
    first = order[np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))] if len(keys) else order
    return keys[first], values[first]


def _scan(docs: DataFrame, use, schema: str) -> DataFrame:
    """``use(anchors)`` over all texts in groups of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in text_groups(batch.column("text")):
                part = batch.slice(start, rows)
                yield from use(Anchors(part.column("doc_id"), part.column("text")), part)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _packed(frame: pd.DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(frame, schema=_BLOBS, preserve_index=False)


def _sorted_extensions(data: np.ndarray, starts: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` within their anchor, and how many bytes each shares with the one before."""
    text = HashedText(np.concatenate((data, np.zeros(SPAN + 1, np.uint8))))
    order = sort_suffixes(text, starts, grams, SPAN)
    shared = np.full(len(order), -1)  # -1: the first of its anchor
    inner = np.flatnonzero(grams[order[1:]] == grams[order[:-1]]) + 1
    shared[inner] = text.agreeing_bytes(starts[order[inner - 1]], starts[order[inner]], SPAN)
    return order, shared


def _equal_spans(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Which spans of the contexts in a shard also stand in a smaller document, as bits per anchor.

    Contexts are sorted by the suffix from their anchor on, and by the reversed
    text before it.  Two spans are equal if both extensions are long enough.
    """
    data = np.frombuffer(b"".join(rows["context"]), np.uint8)
    sizes = rows["context"].map(len).to_numpy()
    anchor = rows["anchor"].to_numpy()
    at = np.cumsum(sizes) - sizes + anchor
    grams, ids = rows["gram"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
    right, right_shared = _sorted_extensions(data, at, grams)
    left, left_shared = _sorted_extensions(data[::-1], len(data) - at, grams)
    bits = np.zeros(len(rows), np.int64)
    after, before = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for offset in range(OFFSETS):
        after[right] = np.cumsum(right_shared < SPAN - offset)
        before[left] = np.cumsum(left_shared < offset)
        fits = np.flatnonzero((anchor >= offset) & (sizes - anchor >= SPAN - offset))
        if not len(fits):
            continue
        key = after[fits] * (len(rows) + 1) + before[fits]
        order = np.lexsort((ids[fits], key))
        key, fits = key[order], fits[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        least = np.repeat(ids[fits[first]], np.diff(first, append=len(key)))
        bits[fits[ids[fits] > least]] |= 1 << offset
    found = bits > 0
    return blobs(rows["place"].to_numpy().view(np.uint64)[found], bits[found, None], shards, even_shard)


class _Steps:
    """What the scans find, from anchors that recur to spans that an earlier document has."""

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        folder = new_run_dir(spark, "repeated-text")
        self.shards = shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

        def grams(found: Anchors, _) -> Iterator[pa.RecordBatch]:
            yield _packed(blobs(found.gram, np.ones((len(found.gram), 1), np.uint32), shards, even_shard))

        self.shared = shared = summed(_scan(docs, grams, BLOB_SCHEMA), f"{folder}/grams", 1, shards, even_shard, least=2)

        def contexts(found: Anchors, _) -> Iterator[pa.RecordBatch]:
            found.keep(shared.lookup(found.gram)[:, 0] > 0)
            values = np.column_stack((_halves(found.ids[found.doc]), found.gram >> np.uint64(32)))
            yield _packed(blobs(found.contexts(), values, shards, even_shard, _first_document))

        self.first = first = summed(_scan(docs, contexts, BLOB_SCHEMA), f"{folder}/contexts", 3, shards, even_shard,
                                    _first_document)

        def variants(keys: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
            yield blobs(values[:, 2].astype(np.uint64), np.ones((len(keys), 1), np.uint32), shards, even_shard)

        self.variants = variants_ = summed(each_shard(spark, first, variants, BLOB_SCHEMA), f"{folder}/variants", 1,
                                           shards, even_shard, least=2)

        *_, n_contexts = count_of_counts(spark, variants_, 0)
        tasks = max(shards, n_contexts // CONTEXTS_PER_TASK)

        def edges(found: Anchors, _) -> Iterator[pa.RecordBatch]:
            n, _ = own_variants(found, shared, first, variants_)
            for crowded in (False, True):
                chosen = np.flatnonzero((n > CONTEXTS_PER_TASK) if crowded else (n > 1) & (n <= CONTEXTS_PER_TASK))
                yield _context_rows(found, chosen, crowded, tasks)

        rows = _scan(docs, edges, CONTEXT_SCHEMA)
        covered = rows.groupBy("shard").applyInPandas(lambda rows: _equal_spans(rows, shards), BLOB_SCHEMA)
        self.covered = summed(covered, f"{folder}/spans", 1, shards, even_shard)


CONTEXT_SCHEMA = "shard int, doc_id long, gram long, place long, anchor int, context binary"


def own_variants(found: Anchors, shared: HashStore, first: HashStore, variants: HashStore) \
        -> tuple[np.ndarray, np.ndarray]:
    """Keep recurring anchors; the number of contexts of each that is the first with its own, else 0.

    Also tells which anchors stand in a copy of an earlier document's context.
    """
    found.keep(shared.lookup(found.gram)[:, 0] > 0)
    own = (first.lookup(found.contexts())[:, :2].astype(np.uint64) == _halves(found.ids[found.doc])).all(axis=1)
    whole = found.end - found.start >= SPAN
    n = np.zeros(len(own), np.int64)
    n[own & whole] = variants.lookup(found.gram[own & whole] >> np.uint64(32))[:, 0]
    return n, ~own & whole


def _context_rows(found: Anchors, chosen: np.ndarray, crowded: bool, shards: int) -> pa.RecordBatch:
    """Contexts to compare, placed by anchor; for crowded anchors each span alone, placed by its hash."""
    start, end, at = found.start[chosen], found.end[chosen], found.at[chosen]
    doc, gram, place = found.ids[found.doc[chosen]], found.gram[chosen], found.places()[chosen]
    key = gram
    if crowded:
        spans = end - start - SPAN + 1
        pick = np.repeat(np.arange(len(start)), spans)
        start = start[pick] + np.arange(len(pick)) - np.repeat(np.cumsum(spans) - spans, spans)
        inside = (at[pick] >= start) & (at[pick] - start < OFFSETS)
        pick, start = pick[inside], start[inside]
        end, at, doc, gram, place = start + SPAN, at[pick], doc[pick], gram[pick], place[pick]
        key = found.text.hashes(start, end)
    data = found.text.data.tobytes()
    return pa.RecordBatch.from_arrays([
        pa.array(even_shard(key, shards).astype(np.int32)), pa.array(doc), pa.array(gram.view(np.int64)),
        pa.array(place.view(np.int64)), pa.array((at - start).astype(np.int32)),
        pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
        names=[c.split()[0] for c in CONTEXT_SCHEMA.split(", ")])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of byte offsets) and ``kept`` (the bytes left) per document.

    Rows with one id never remove text from each other.  Rows without an id
    come after all others.  A null text is empty.
    """
    steps = _Steps(docs)
    shared, first, variants, covered = steps.shared, steps.first, steps.variants, steps.covered

    def cut(found: Anchors, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n, copied = own_variants(found, shared, first, variants)
        size = len(found.text.data)
        change = np.zeros(size + 1, np.int64)
        np.add.at(change, found.start[copied], 1)
        np.add.at(change, found.end[copied], -1)
        edge = np.flatnonzero(n > 1)
        bits = covered.lookup(found.places()[edge])[:, 0]
        for offset in range(OFFSETS):
            start = found.at[edge[(bits >> offset) & 1 == 1]] - offset
            np.add.at(change, start, 1)
            np.add.at(change, start + SPAN, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, kept = [], []
        for a, b in zip(found.bounds.tolist(), found.bounds[1:].tolist()):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False]))))
            removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(found.text.data[a:b][~own].tobytes() if len(edges) else found.text.data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(np.diff(found.bounds)),
            pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return _scan(docs, cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
