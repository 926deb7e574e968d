"""Byte-level BPE over a corpus, encoding text that documents share only once.

A rolling hash over the last bytes cuts each text into chunks, so equal
passages give equal chunks wherever they stand.  A cut may fall inside a word,
where the two sides encoded apart would not give the tokens of the whole.  The
join is therefore repaired: everything from the last safe boundary before the
cut to the first one after it is encoded as one piece.  A boundary is safe
where white space follows an ASCII character that is not white space; the
pre-tokenizer of byte-level BPE always splits there and looks no further back,
so both sides keep exactly the tokens they have in the whole text.

Documents that share a line are placed in the same tasks first, where a
bounded cache keeps the tokens of recent chunks.  The tokenizer and the cache
serve all tasks of a Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import kept

# Chunks have about this many bytes (a power of two).
CHUNK_BYTES = 1024
# Bytes of chunk text and tokens that a Python worker keeps for reuse.
CACHE_BYTES = 48 << 20
# Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 2 << 20

_GEAR = np.random.default_rng(7).integers(0, 2 ** 32, 256, dtype=np.uint32)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


# How byte-level BPE splits a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The byte for each character of a vocabulary: itself if printable, else numbered from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """A byte-level BPE read from a ``tokenizers`` JSON file, run by the faster ``tiktoken``.

    Both give the same tokens if ids follow the order of merges, which is checked.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} numbers its tokens in another order than its merges")
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
        self._coder = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        tokens = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._flat = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        return self._coder.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ids) else 0)
        return self._flat[at].tobytes().decode("utf-8", "replace")


def kept_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, built once in each Python worker."""
    return kept(("bpe tokenizer", path), lambda: Tokenizer(path))


def piece_bounds(texts: list[bytes]) -> np.ndarray:
    """Where the joined UTF-8 ``texts`` are split into pieces that encode independently."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    # Sum of shifted table values over the last 16 bytes, by doubling the span.
    rolling = _GEAR[data]
    for span in (1, 2, 4, 8):
        rolling[span:] += rolling[:-span] << np.uint32(span)
    cuts = np.flatnonzero(rolling < np.uint32(2 ** 32 // CHUNK_BYTES)) + 1
    space = _SPACE[data]
    marked = np.zeros(len(data) + 1, bool)
    marked[1:-1] = space[1:] & ~space[:-1] & (data[:-1] < 0x80)
    marked[ends] = True
    safe = np.flatnonzero(marked)
    marked[:] = False
    marked[ends] = True
    marked[safe[np.searchsorted(safe, cuts, "right") - 1]] = True
    marked[safe[np.searchsorted(safe, cuts, "left")]] = True
    return np.flatnonzero(marked)


class _Encoder:
    """Encodes texts piece by piece, keeping the tokens of recent pieces."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def _ids(self, piece: bytes) -> np.ndarray:
        ids = self.known.get(piece)
        if ids is None:
            self.known[piece] = ids = self.tokenizer.encode(piece.decode())
            self.held += len(piece) + ids.nbytes + 200
        return ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and where each text's tokens start and end."""
        joined, bounds = b"".join(texts), piece_bounds(texts)
        cut = bounds.tolist()
        ids = [self._ids(joined[a:b]) for a, b in zip(cut, cut[1:])]
        while self.held > CACHE_BYTES:  # the oldest go first
            piece = next(iter(self.known))
            self.held -= len(piece) + self.known.pop(piece).nbytes + 200
        tokens = np.cumsum([0, *map(len, ids)])
        ends = np.searchsorted(bounds, np.cumsum([0, *map(len, texts)]))
        return np.concatenate([np.zeros(0, np.int32), *ids]), tokens[ends].astype(np.int32)


def _groups(column: pa.Array) -> Iterator[list[bytes]]:
    """The UTF-8 texts of a column in groups of bounded size; null is empty."""
    group, size = [], 0
    for value in column.cast(pa.binary()):
        text = value.as_py() or b""
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every text.

    The tokens are those of the tokenizers library for the whole text with
    ``add_special_tokens=False``.  A null text has none.  Repeated rows stay.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("bpe encoder", tokenizer_file), lambda: _Encoder(kept_tokenizer(tokenizer_file)))
        for batch in batches:
            done = 0
            for group in _groups(batch.column("text")):
                ids, offsets = encoder.encode(group)
                tokens = pa.ListArray.from_arrays(offsets, ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(group)), tokens], schema=schema)
                done += len(group)

    # Copies share their lines, so the smallest line hash brings them together;
    # rebalancing splits a place that many documents share.
    place = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    together = docs.select(F.col("doc_id").cast("long"), "text", place.alias("place")) \
        .hint("rebalance", F.col("place")).drop("place")
    return together.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``token_ids`` stand for, special tokens included."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_tokenizer(tokenizer_file)
        for batch in batches:
            offsets = batch.column("token_ids").offsets.to_numpy()
            ids = batch.column("token_ids").values.to_numpy(zero_copy_only=False)
            texts = [tokenizer.decode(ids[a:b])
                     for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
