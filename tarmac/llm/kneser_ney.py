"""Scoring texts with an interpolated, modified Kneser-Ney bigram model.

The model is counted over all training texts: how often each word follows
another, in how many contexts a word occurs, and how many words follow a
context once, twice or more.  The counts lie in sorted hash arrays that the
scoring tasks map into memory (``hash_store``).

A text's tokens are its words in lower case (A-Z only) and one end.  The model
tells words apart by 32 bits of their hash; the plain unigram score beside it
uses all 64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hash_store import BLOB_SCHEMA, HashStore, blobs, count_of_counts, each_shard, even_shard, pair_shard, summed
from tarmac.llm.tokens import hash_words, text_bytes, text_groups
from tarmac.session import new_run_dir

BEGIN, END = np.uint64(1 << 32), np.uint64(2 << 32)
# A task adds up so many tokens before it sends their counts.
TOKENS_PER_BLOB = 3_000_000
# Every shard holds the counts of about so many tokens.
TOKENS_PER_SHARD = 4_000_000

SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in a row, ends included, and where each text's end stands."""
    hashes, _, before = hash_words(*text_bytes(column))
    ends = before[1:] + np.arange(len(column))
    return np.insert(hashes, before[1:], END), ends


def pair_keys(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The codes of each token's predecessor and of the token, in one key."""
    previous = np.concatenate(([BEGIN], tokens[:-1]))
    previous[ends[:-1] + 1] = BEGIN
    high = np.uint64(0xFFFFFFFF00000000)
    return (previous & high) | (tokens >> np.uint64(32))


def _counted(texts: DataFrame, pairs: bool, shards: int) -> DataFrame:
    """Counts of tokens, or of pairs of tokens, as blobs per shard."""
    shard = pair_shard if pairs else even_shard

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start, rows in text_groups(batch.column("text")):
                tokens, ends = token_hashes(batch.column("text").slice(start, rows))
                held.append(pair_keys(tokens, ends) if pairs else tokens)
                size += len(tokens)
                if size >= TOKENS_PER_BLOB:
                    keys, held, size = np.concatenate(held), [], 0
                    yield pa.RecordBatch.from_pandas(blobs(keys, np.ones((len(keys), 1), np.uint32), shards, shard),
                                                     schema=_BLOBS)
        if held:
            keys = np.concatenate(held)
            yield pa.RecordBatch.from_pandas(blobs(keys, np.ones((len(keys), 1), np.uint32), shards, shard),
                                             schema=_BLOBS)

    return texts.select("text").mapInArrow(count, BLOB_SCHEMA)


_BLOBS = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])  # too few counts to estimate from
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))])


@dataclass
class BigramModel:
    """Counts and discounts; ``log10_probability`` scores tokens in their contexts."""

    words: HashStore       # 64-bit word hash: occurrences
    pairs: HashStore       # codes of two words: occurrences
    contexts: HashStore    # word code: occurrences as context; followers seen once, twice, more; predecessors
    n_tokens: int
    n_words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_pairs: int
    word_rest: float       # share of the unigram level that goes to the uniform distribution

    def log10_probability(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        pair = pair_keys(tokens, ends)
        word = self.contexts.lookup(pair & np.uint64(0xFFFFFFFF))[:, 4]
        uniform = 1 / (self.n_words + 1)
        lower = (word - self.word_discounts[np.minimum(word, 3)]) / max(self.n_pairs, 1) + self.word_rest * uniform
        seen = self.pairs.lookup(pair)[:, 0]
        context = self.contexts.lookup(pair >> np.uint64(32))
        rest = context[:, 1:4] @ self.pair_discounts[1:]
        total = context[:, 0]
        upper = (seen - self.pair_discounts[np.minimum(seen, 3)] + rest * lower) / np.maximum(total, 1)
        return np.log10(np.where(total > 0, upper, lower))


def _context_parts(store: HashStore, shards: int):
    """Per pair shard, what its pairs add to the statistics of both words."""
    def use(keys: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
        count = values[:, 0].astype(np.uint32)
        first = np.stack([count, count == 1, count == 2, count > 2, np.zeros_like(count)], axis=1)
        second = np.zeros((len(keys), 5), np.uint32)
        second[:, 4] = 1
        codes = np.concatenate((keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)))
        yield blobs(codes, np.concatenate((first, second)), shards, even_shard)

    return use


def train(texts: DataFrame) -> BigramModel:
    """Count a model over all rows of ``texts`` (column ``text``; null is empty)."""
    spark = texts.sparkSession
    folder = new_run_dir(spark, "bigram-model")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = summed(_counted(texts, False, tasks), f"{folder}/words", 1, tasks, even_shard)
    *_, n_tokens = count_of_counts(spark, words, 0)
    shards = max(tasks, n_tokens // TOKENS_PER_SHARD)
    pairs = summed(_counted(texts, True, shards), f"{folder}/pairs", 1, shards, pair_shard)
    parts = each_shard(spark, pairs, _context_parts(pairs, shards), BLOB_SCHEMA)
    contexts = summed(parts, f"{folder}/contexts", 5, shards, even_shard)
    pair_counts = count_of_counts(spark, pairs, 0)
    word_counts = count_of_counts(spark, contexts, 4)
    word_discounts = discounts(*word_counts[:4])
    n_pairs = word_counts[5]
    freed = np.array([word_counts[0], word_counts[1], sum(word_counts[2:5])]) @ word_discounts[1:]
    return BigramModel(words, pairs, contexts, n_tokens, sum(n for _, n in words.files.values()),
                       discounts(*pair_counts[:4]), word_discounts, n_pairs, freed / n_pairs if n_pairs else 1.0)


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """SCORE_SCHEMA for every document: token counts, unigram score and model score.

    ``base_score`` is the log10 probability under add-one smoothed token counts,
    ``score`` that under the model.  A null or empty text has its end alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.log10(model.n_tokens + model.n_words + 1)
        for batch in batches:
            for start, rows in text_groups(batch.column("text")):
                tokens, ends = token_hashes(batch.column("text").slice(start, rows))
                starts = np.concatenate(([0], ends[:-1] + 1))
                known = model.words.lookup(tokens)[:, 0]
                sums = lambda values: np.add.reduceat(values, starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, rows), pa.array(ends - starts + 1),
                    pa.array(sums((known > 0).astype(np.int64))), pa.array(sums(np.log10(known + 1) - floor)),
                    pa.array(sums(model.log10_probability(tokens, ends)))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORE_SCHEMA)


def held_out(doc_id: Column, parts: int = 7, part: int = 2) -> Column:
    """True for about one document in ``parts``, by the CRC-32 of its id; a null id is never held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part
