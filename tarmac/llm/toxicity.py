"""Toxicity of texts by a convolutional classifier.

Words are embedded by two hashes, of the whole word and of its first letters, so
that inflected forms share what was learned.  Filters of several widths slide
over the words, each gives its greatest response in the text, and a logistic
layer turns these into a score.  A text of any length is scored whole.

The network learns from every labelled text.  In each round all tasks improve a
copy of it on their own texts, and the changes are averaged.  Its size is fixed:
hashes share a bounded number of embeddings.  As a filter is linear, each word's
contribution to each place of each filter is looked up rather than multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved
from tarmac.llm.tokens import mix, powers, text_bytes, text_groups

# Hashes with the same lowest bits share an embedding, which is used if so many texts have it.
BUCKETS = 1 << 18
MIN_TEXTS = 3
STEM_BYTES = 5

DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
ROUNDS = 3
# Small tables are gone through again until so many texts have been looked at.
VISITS = 48_000
BATCH = 32
RATE = 0.05

# The network travels in so many parts, each summed up on its own.
PARTS = 64
# Scores are counted in steps of 1/LEVELS to find thresholds.
LEVELS = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Letters, digits and all bytes of other alphabets; punctuation separates words.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_VALUES = np.random.default_rng(23).integers(1, 2 ** 64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def hash_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each word and of its stem, one row a word, and each text's first word."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = _IN_WORD[data]
    begins = inside[:-1].astype(bool)
    begins[1:] &= ~inside[:-2].astype(bool)
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts].astype(bool)  # a text's first word does not continue the one before
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(inside == 0), len(data))
    ends = np.minimum(stops[np.searchsorted(stops, starts)], bounds[np.searchsorted(bounds, starts, "right")])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_INVERSE, len(data))[starts]
    stem = np.minimum(ends, starts + STEM_BYTES)
    words = mix((sums[ends] - sums[starts]) * back)
    stems = mix((sums[stem] - sums[starts]) * back + np.uint64(1))
    return np.stack([words, stems], 1), np.searchsorted(starts, bounds)


def _hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in groups of bounded size with their hashed words and each text's first word."""
    for batch in batches:
        for first, count in text_groups(batch.column("text")):
            part = batch.slice(first, count)
            yield part, *hash_features(*text_bytes(part.column("text")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``place`` (a hash of the text), ``lang``, ``text`` and ``toxic`` of every different text with a label.

    Equal texts count once, and as toxic if any of them is.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    # Only hashes meet the labels; then each text is fetched from its first document.
    first = docs.select("doc_id", F.xxhash64(text).alias("place")).join(marks, "doc_id").groupBy("place").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    return saved(docs.select("doc_id", "lang", text.alias("text"), F.xxhash64(text).alias("place"))
                 .join(first, ["place", "doc_id"]).dropDuplicates(["place", "doc_id"])
                 .select("place", "lang", "text", "toxic"), "toxicity-labelled")


@dataclass
class Network:
    """Embeddings for the buckets that are ``used``, filters by width, and the logistic layer."""

    used: np.ndarray
    embeddings: np.ndarray  # the first row, all zero, is for buckets that are not used
    filters: list[np.ndarray]  # width x dimension x filter
    weights: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Where the embeddings of hashed features stand."""
        bucket = (features & np.uint64(BUCKETS - 1)).astype(np.int64)
        return np.where(self.used[bucket], bucket + 1, 0)


PAD = max(WIDTHS)


def _padded(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for the words of each text with room behind it, and where its filters start first and stop.

    A filter may start right behind the last word, and still covers no word of the next text.
    """
    texts = np.arange(len(bounds) - 1)
    starts = bounds[:-1] + PAD * texts
    return np.arange(bounds[-1]) + PAD * np.repeat(texts, np.diff(bounds)), starts, starts + np.diff(bounds) + 1


def score_words(network: Network, tables: list[np.ndarray], features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The score of each text between ``bounds`` in a row of hashed words."""
    places, starts, stops = _padded(bounds)
    spans = np.stack([starts, stops], 1).ravel()
    length = int(bounds[-1]) + PAD * (len(bounds) - 1)
    rows = np.zeros((length, 2), np.int64)
    rows[places] = network.rows(features)
    known = np.flatnonzero(rows.any(1))
    pooled, table = [], iter(tables)
    for width in WIDTHS:
        responses = np.zeros((length + width - 1, FILTERS), np.float32)
        for back in range(width):  # the word's share in the filter that began `back` words before it
            share = next(table)
            at = known[known >= back]
            responses[at - back] += share[rows[at, 0]] + share[rows[at, 1]]
        pooled.append(np.maximum.reduceat(responses[:length], spans, axis=0)[::2])
    z = np.maximum(np.hstack(pooled), 0) @ network.weights + network.bias[0]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def lookup_tables(network: Network) -> list[np.ndarray]:
    """Each embedding's product with each place of each filter."""
    return [(network.embeddings @ place).astype(np.float32) for filters in network.filters for place in filters]


class _Adagrad:
    """Gradient steps that shrink where a parameter has already moved much."""

    def __init__(self, values: np.ndarray):
        self.values, self.squares = values, np.full(values.shape, 1e-3, values.dtype)

    def step(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.squares[rows] += gradient ** 2
        self.values[rows] -= RATE * gradient / np.sqrt(self.squares[rows])


def count_buckets(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many texts with label 0 and 1 have each bucket."""
    counts = np.zeros((BUCKETS, 2))
    for text, label in zip(texts, toxic):
        counts[np.unique(text & np.uint64(BUCKETS - 1)).astype(np.int64), int(label)] += 1
    return counts


def new_network(counts: np.ndarray, sizes: np.ndarray, seed: int = 5) -> Network:
    """A network that knows how often texts of either label have each bucket; ``sizes`` counts these texts."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    # The first dimension starts as the smoothed log-odds of a toxic text given the word.
    share = np.maximum(sizes, 1) / np.maximum(sizes, 1).sum()
    good, bad = np.log(counts / share + 1).T
    embeddings[1:, 0] = (bad - good) / 4
    embeddings[0] = 0
    filters = [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)) for width in WIDTHS]
    for bank in filters:
        bank[:, 0] = np.abs(bank[:, 0]) + 0.5
    return Network(counts.sum(1) >= MIN_TEXTS, embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.3), np.array([-2.0]))


class Trainer:
    """Improves a network in place; ``sizes`` counts all texts of either label, which weigh the same together."""

    def __init__(self, network: Network, sizes: np.ndarray, seed: int = 5):
        self.network, self.random = network, np.random.default_rng(seed)
        self.table, self.layers = _Adagrad(network.embeddings), [_Adagrad(bank) for bank in network.filters]
        self.last, self.offset = _Adagrad(network.weights), _Adagrad(network.bias)
        self.balance = sizes.sum() / (2 * np.maximum(sizes, 1))

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray, passes: int) -> None:
        """Go through hashed texts (see ``hash_features``) and their 0/1 labels ``passes`` times."""
        embeddings, filters, weights = self.network.embeddings, self.network.filters, self.network.weights
        places = [self.network.rows(text).astype(np.int32) for text in texts]
        for _ in range(passes):
            order = self.random.permutation(len(texts))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                bounds = np.cumsum([0, *(len(texts[i]) for i in batch)])
                at, starts, stops = _padded(bounds)
                rows = np.zeros((int(bounds[-1]) + PAD * (len(batch) + 1), 2), np.int64)
                rows[at] = np.concatenate([np.zeros((0, 2), np.int64), *(places[i] for i in batch)])
                words = embeddings[rows[:, 0]] + embeddings[rows[:, 1]]
                tops, best = [], []
                for bank in filters:
                    length = len(rows) - len(bank) + 1
                    responses = sum(words[k:k + length] @ bank[k] for k in range(len(bank)))
                    top = np.array([a + responses[a:b].argmax(0) for a, b in zip(starts, stops)])
                    tops.append(top)
                    best.append(np.take_along_axis(responses, top, 0))
                pooled = np.hstack(best)
                active = np.maximum(pooled, 0)
                z = active @ weights + self.offset.values[0]
                error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[batch]) * self.balance[toxic[batch].astype(int)] / len(batch)
                slope = error[:, None] * weights * (pooled > 0)
                for k, (bank, top) in enumerate(zip(filters, tops)):
                    part = slope[:, k * FILTERS:(k + 1) * FILTERS]
                    covered = top[:, :, None] + np.arange(len(bank))  # text x filter x width
                    towards = np.einsum("tf,wdf->tfwd", part, bank)
                    self.layers[k].step(np.einsum("tf,tfwd->wdf", part, words[covered]) + 1e-4 * bank)
                    for side in (0, 1):
                        touched, where = np.unique(rows[covered, side], return_inverse=True)
                        change = np.zeros((len(touched), DIMENSIONS))
                        np.add.at(change, where.ravel(), towards.reshape(-1, DIMENSIONS))
                        self.table.step(change + 1e-4 * embeddings[touched], touched)
                embeddings[0] = 0
                self.last.step(active.T @ error + 1e-4 * weights)
                self.offset.step(np.array([error.sum()]))


def _passes(sizes: np.ndarray) -> int:
    return int(-(-VISITS // (ROUNDS * max(sizes.sum(), 1))))


def train(texts: list[np.ndarray], toxic: np.ndarray) -> Network:
    """Fit a network to hashed texts and labels that are at hand."""
    sizes = np.bincount(toxic.astype(int), minlength=2)
    network = new_network(count_buckets(texts, toxic), sizes)
    Trainer(network, sizes).learn(texts, toxic, ROUNDS * _passes(sizes))
    return network


def _summed(texts: DataFrame, use: Callable[[Iterator], list[np.ndarray]]) -> list[np.ndarray]:
    """The sums over all tasks of the arrays that ``use`` makes of their hashed texts, words and labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (([features[a:b] for a, b in zip(bounds, bounds[1:])], part.column("toxic").to_numpy().astype(float))
                  for part, features, bounds in _hashed_texts(batches))
        for part, values in enumerate(use(groups)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.astype(np.float32).tobytes()])],
                                             names=["part", "values"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(values, np.float32).astype(np.float64) for values in rows["values"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "values": [total.tobytes()]})

    schema = "part int, values binary"
    rows = texts.select("text", "toxic").mapInArrow(run, schema).groupBy("part").applyInPandas(add, schema).collect()
    return [np.frombuffer(r["values"]) for r in sorted(rows, key=lambda r: r.part)]


def _layers(network: Network) -> list[np.ndarray]:
    return [*network.filters, network.weights, network.bias]


def _round(texts: DataFrame, network: Network, sizes: np.ndarray, seed: int) -> None:
    """Let every task improve the network on its texts, and add the mean of the changes."""
    def improve(groups: Iterator) -> list[np.ndarray]:
        own = deepcopy(network)
        trainer, learned = Trainer(own, sizes, seed), 0
        for features, toxic in groups:
            trainer.learn(features, toxic, _passes(sizes))
            learned += len(toxic)
        if not learned:
            return []
        change = own.embeddings[1:] - network.embeddings[1:]
        change = np.column_stack((change, change.any(1)))  # with the number of tasks that met the bucket
        dense = [(new - old).ravel() for new, old in zip(_layers(own), _layers(network))]
        return [*np.split(change, PARTS), np.concatenate([*dense, [1.0]])]

    *parts, dense = _summed(texts, improve)
    change = np.concatenate(parts).reshape(BUCKETS, DIMENSIONS + 1)
    network.embeddings[1:] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    at = 0
    for layer in _layers(network):
        layer += dense[at:at + layer.size].reshape(layer.shape) / dense[-1]
        at += layer.size


def best_threshold(levels: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float | None:
    """Midway between the scores where splitting gives the best F1; None if one label is missing.

    ``good`` and ``bad`` count the texts of either label at each score.
    """
    if not good.sum() or not bad.sum():
        return None
    order = np.argsort(-levels)
    f1 = 2 * np.cumsum(bad[order]) / (np.cumsum((good + bad)[order]) + bad.sum())
    at = int(f1.argmax())
    return float((levels[order[at]] + levels[order[min(at + 1, len(order) - 1)]]) / 2)


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on all documents labelled toxic or not, and set a threshold for each language.

    A fifth of the texts is not trained on but used for the thresholds; a
    language in which it lacks a label takes the common one.
    """
    texts = labelled_texts(docs, labels)
    aside = F.pmod("place", F.lit(5)) == 4
    known = texts.where(~aside)
    found = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sizes = np.array([found.get(0, 0), found.get(1, 0)])
    if not sizes.sum():
        return new_network(np.zeros((BUCKETS, 2)), sizes)
    counts = _summed(known, lambda groups: np.split(sum((count_buckets(*group) for group in groups),
                                                        np.zeros((BUCKETS, 2))), PARTS))
    network = new_network(np.concatenate(counts).reshape(BUCKETS, 2), sizes)
    for seed in range(ROUNDS):
        _round(known, network, sizes, seed)
    scores = score_documents(texts.where(aside).withColumn("doc_id", F.col("toxic")), network)
    rows = scores.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.round(F.col("score") * LEVELS).alias("level")).agg(
        F.sum(1 - F.col("doc_id")).alias("good"), F.sum("doc_id").alias("bad")).toPandas()
    split = lambda some: best_threshold(*(some[c].to_numpy(float) for c in ("level", "good", "bad")))
    common = split(rows.groupby("level", as_index=False)[["good", "bad"]].sum())
    network.threshold = 0.5 if common is None else common / LEVELS
    own = {lang: split(some) for lang, some in rows.groupby("lang")}
    network.thresholds = {lang: level / LEVELS for lang, level in own.items() if level is not None}
    return network


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (0 to 1) and ``toxic``, whether it reaches the language's threshold.

    The score depends on the text alone; null and empty texts have that of no
    words.  Repeated rows stay, and other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = lookup_tables(network)
        for part, features, bounds in _hashed_texts(batches):
            scores = score_words(network, tables, features, bounds).astype(np.float64)
            limits = [network.thresholds.get(lang or "", network.threshold) for lang in part.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(scores), pa.array(scores >= np.array(limits))],
                names=["doc_id", "lang", "score", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        score, "doc_id long, lang string, score double, toxic boolean")
