"""Finding benchmark items in documents, paraphrased ones included.

1. Document frequencies of all words give TF-IDF weights.
2. A randomised SVD of the items' TF-IDF passages spans a latent space, with far
   fewer dimensions than there are passages once a benchmark is large.
3. Every word of a document is projected once.  Windows of several lengths slide
   over the running sums, so a window's projection is one subtraction.  A window
   whose weight lies mostly outside the items' vocabulary can't be similar to any
   item; the others are compared with all items by the cosine in the latent space.
4. A similar pair is a match if most of the item's words follow in order in the
   text around the window (longest common subsequence) and, if the item has an
   answer, half of the answer's words are there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved
from tarmac.llm.tokens import hash_words, text_bytes, text_groups

# Word hashes share this many document frequencies.
BUCKETS = 1 << 20
SLICE = 1 << 14
# Words in a larger share of the documents are stop words, unless an item has them: a frequent item makes
# its own words frequent.
STOP_SHARE = 0.02
STOP_WEIGHT = 0.01
MIN_ITEM_WEIGHT = 0.5
# Dimensions of the latent space; at most a third as many as there are passages, but never under LEAST_RANK.
RANK = 128
LEAST_RANK = 32
# Items are searched for in blocks of so many passages, which bounds what each task holds.
BLOCK_PASSAGES = 4096
# How often the SVD refines the latent space.
PASSES = 2
WINDOWS = (16, 32, 64)
MIN_COSINE = 0.6
# Share of a window's weight that must lie in the items' vocabulary.
MIN_KNOWN = 0.16
# So many windows are compared with all items at once.
GROUP_WINDOWS = 4096
# Share of an item's words that must occur in order.
MIN_OVERLAP = 0.6


def _sum_vectors(parts: DataFrame) -> np.ndarray:
    """Sum of vectors that tasks send in slices (``slice``, ``part``: float64 bytes)."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(part) for part in rows["part"]], axis=0)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "part": [total.tobytes()]})

    # In two levels, so that no task takes a part from every other one.
    some = parts.withColumn("task", F.spark_partition_id() % 64).groupBy("slice", "task") \
        .applyInPandas(add, "slice int, part binary")
    rows = some.groupBy("slice").applyInPandas(add, "slice int, part binary").collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(rows, key=lambda r: r.slice)])


def _sliced(vector: np.ndarray) -> pd.DataFrame:
    parts = [vector[i:i + SLICE].astype(np.float64).tobytes() for i in range(0, len(vector), SLICE)]
    return pd.DataFrame({"slice": np.arange(len(parts), dtype=np.int32), "part": parts})


def word_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of each bucket of word hashes, over all documents, and which are stop words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1)
        for batch in batches:
            for start, rows in text_groups(batch.column("text")):
                words, _, before = hash_words(*text_bytes(batch.column("text").slice(start, rows)))
                doc = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(before))
                both = np.sort(doc * np.uint64(BUCKETS) + words % np.uint64(BUCKETS))
                once = both[np.concatenate((both[:1] == both[:1], both[1:] != both[:-1]))]
                total[:BUCKETS] += np.bincount((once % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                total[BUCKETS] += rows
        yield pa.RecordBatch.from_pandas(_sliced(total), preserve_index=False)

    total = _sum_vectors(docs.select("text").mapInArrow(count, "slice int, part binary"))
    share = (total[:BUCKETS] + 1) / (total[BUCKETS] + 1)
    return -np.log(share).astype(np.float32), share > max(STOP_SHARE, 10 / (total[BUCKETS] + 1))


def randomised_svd(rows: DataFrame, width: int, rank: int) -> np.ndarray:
    """Leading right singular vectors (``width`` x ``rank``) of sparse ``rows`` (``columns``, ``values``).

    Tasks multiply their rows with the current basis and back; the driver only
    orthogonalises the sum, which has the size of the basis.
    """
    def multiply(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(basis.shape)
            for batch in batches:
                for columns, values in zip(batch["columns"], batch["values"]):
                    total[columns] += np.outer(values, values @ basis[columns])
            yield _sliced(total.ravel())

        return _sum_vectors(rows.mapInPandas(run, "slice int, part binary")).reshape(basis.shape)

    basis = np.random.default_rng(3).standard_normal((width, min(rank, width)))
    for _ in range(PASSES):
        basis = np.linalg.qr(multiply(basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ multiply(basis))
    return (basis @ turn[:, strength > 1e-9]).astype(np.float32)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, one bit per element of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class ItemIndex:
    """A block of benchmark items in a latent space, and the search for them in texts."""

    def __init__(self, spark, items: list, weights: np.ndarray, stop: np.ndarray):
        self.ids = [item.item_id for item in items]
        hashed = [hash_words(*text_bytes(pa.array([item.text])))[0] for item in items]
        self.words = [h.tolist() for h in hashed]
        self.counts = [Counter(words) for words in self.words]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
        own = (self.vocabulary % np.uint64(BUCKETS)).astype(np.int64)
        self.weights = np.where(stop, np.float32(STOP_WEIGHT), weights)
        self.weights[own] = np.maximum(weights[own], MIN_ITEM_WEIGHT)
        # Size, stride, least number of known words, and which words are known.
        self.windows = [(size, size // 4, 0, np.ones(len(self.vocabulary), bool)) for size in WINDOWS]
        # The shortest windows always have one that lies inside an item, unless the item is shorter than this.
        # Such items also get windows of their own length at every word, for copies without neighbours.
        for size in sorted({len(h) for h in hashed if len(h) < WINDOWS[0] + WINDOWS[0] // 4 - 1}):
            words = np.concatenate([h for h in hashed if len(h) == size])
            self.windows.append((size, 1, MIN_OVERLAP * size, np.isin(self.vocabulary, words)))
        answers = [item.answer if "answer" in item else None for item in items]
        self.answers = [set(hash_words(*text_bytes(pa.array([answer])))[0].tolist()) for answer in answers]
        # Long items are searched for by passages of the longest window.
        passages = [(i, *self._vector(h[a:a + WINDOWS[-1]])) for i, h in enumerate(hashed)
                    for a in range(0, len(h), WINDOWS[-1]) if a == 0 or len(h) - a >= WINDOWS[0]]
        self.item = np.array([i for i, _, _ in passages])
        rows = spark.createDataFrame([(c.tolist(), v.tolist()) for _, c, v in passages],
                                     "columns array<int>, values array<double>")
        basis = randomised_svd(rows, len(self.vocabulary), min(RANK, max(LEAST_RANK, len(passages) // 3)))
        latent = np.array([v @ basis[c] for _, c, v in passages], np.float32)
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        # Where each word of the vocabulary, with its weight, lies in the latent space.
        self.projected = np.ascontiguousarray((basis * self.weights[own][:, None]).T, np.float32)

    def _vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns and normalised TF-IDF weights of a passage."""
        distinct, counts = np.unique(words, return_counts=True)
        values = counts * self.weights[(distinct % np.uint64(BUCKETS)).astype(np.int64)]
        return np.searchsorted(self.vocabulary, distinct), values / max(np.linalg.norm(values), 1e-9)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """``(text, item, cosine, overlap)`` of every match in hashed texts; ``bounds`` are in words."""
        weight = self.weights[(words % np.uint64(BUCKETS)).astype(np.int64)]
        column = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[column] == words
        all_sums = np.concatenate(([0], np.cumsum(weight.astype(np.float64) ** 2)))
        path = np.zeros((len(self.projected), int(known.sum()) + 1), np.float32)
        np.cumsum(np.take(self.projected, column[known], axis=1), axis=1, out=path[:, 1:])
        steps = np.concatenate(([0], np.cumsum(known)))
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for size, stride, least, members in self.windows:
            own = known & members[column]
            own_sums = np.concatenate(([0], np.cumsum(np.where(own, weight, 0).astype(np.float64) ** 2)))
            own_words = np.concatenate(([0], np.cumsum(own)))
            count = np.maximum(np.diff(bounds) - size + stride - 1, 0) // stride + 1
            count[np.diff(bounds) == 0] = 0
            text = np.repeat(np.arange(len(count)), count)
            start = bounds[text] + stride * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
            end = np.minimum(start + size, bounds[text + 1])
            share = (own_sums[end] - own_sums[start]) / np.maximum(all_sums[end] - all_sums[start], 1e-9)
            near = np.flatnonzero((share >= MIN_KNOWN) & (own_words[end] - own_words[start] >= least))
            for group in np.split(near, range(GROUP_WINDOWS, len(near), GROUP_WINDOWS)):
                windows = np.take(path, steps[end[group]], axis=1) - np.take(path, steps[start[group]], axis=1)
                windows /= np.maximum(np.linalg.norm(windows, axis=0), 1e-6)
                cosines = windows.T @ self.latent.T
                for row, passage in np.argwhere(cosines >= MIN_COSINE).tolist():
                    i, cosine = group[row], cosines[row]
                    a, b = start[i], end[i]
                    pair = int(text[i]), int(self.item[passage])
                    if cosine[passage] <= found.get(pair, (0.0, 0.0))[0] and found[pair][1] >= MIN_OVERLAP:
                        continue
                    item = self.words[pair[1]]
                    around = words[max(bounds[pair[0]], a - len(item)):min(bounds[pair[0] + 1], b + len(item))].tolist()
                    # No more words can follow in order than stand there at all.
                    counts = self.counts[pair[1]]
                    if sum(map(counts.get, counts.keys() & around)) < MIN_OVERLAP * len(item):
                        continue
                    overlap = common_subsequence(item, around) / len(item)
                    answer = self.answers[pair[1]]
                    if 2 * len(answer.intersection(around)) >= len(answer):
                        old = found.get(pair, (0.0, 0.0))
                        found[pair] = max(old[0], float(cosine[passage])), max(old[1], overlap)
        yield from ((*pair, *scores) for pair, scores in found.items() if scores[1] >= MIN_OVERLAP)


def item_blocks(items: Iterable) -> Iterator[list]:
    """``items`` in lists of at most BLOCK_PASSAGES passages; an item with more has a list of its own."""
    block, size = [], 0
    for item in items:
        passages = -(-len(item.text.split()) // WINDOWS[-1])
        if block and size + passages > BLOCK_PASSAGES:
            yield block
            block, size = [], 0
        block.append(item)
        size += passages
    if block:
        yield block


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``overlap`` of each document that holds a benchmark item.

    ``items`` has ``item_id`` and ``text``, and ``answer`` if known.  Items and
    documents without words match nothing.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, cosine double, overlap double"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    columns = [c for c in ("item_id", "text", "answer") if c in items.columns]
    source = items.select(*columns).where(F.col("text").rlike(r"[^ \x09-\x0D]")).toLocalIterator()
    frequencies, result = None, spark.createDataFrame([], schema)
    for block in item_blocks(source):
        frequencies = frequencies or word_weights(texts)
        index = ItemIndex(spark, block, *frequencies)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, rows in text_groups(batch.column("text")):
                    words, _, bounds = hash_words(*text_bytes(batch.column("text").slice(start, rows)))
                    ids = batch.column("doc_id").slice(start, rows).to_pylist()
                    found = [(ids[t], index.ids[i], c, o) for t, i, c, o in index.search(words, bounds)] \
                        if len(words) else []
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in
                                                      enumerate(kinds)], names=["doc_id", "item_id", "cosine", "overlap"])

        result = result.union(saved(texts.mapInArrow(run, schema), "contaminated"))
    return result
