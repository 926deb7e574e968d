"""Counts by 64-bit key, as sorted arrays in shared files that tasks map into memory.

``summed`` adds up blobs of keys and values from many tasks, one group per
shard, and writes each shard as a file: its sorted keys, then one array per
value.  ``HashStore`` finds the values of any keys.  Pages of the files that
no lookup touches are never loaded.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import open_store
from tarmac.llm.tables import saved
from tarmac.llm.tokens import mix

BLOB_SCHEMA = "shard int, keys binary, counts binary"
INDEX_SCHEMA = "shard int, file string, n long, width int"


def even_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Keys spread over the shards by their hash."""
    return (mix(keys) % np.uint64(shards)).astype(np.int64)


def pair_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Pairs of 32-bit codes by the first, in 8 parts, so that a frequent one fills no shard alone."""
    part = keys & np.uint64(7)
    return even_shard((keys >> np.uint64(32)) * np.uint64(8) + part, shards)


def total(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their rows of ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], (np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0])


def blobs(keys: np.ndarray, values: np.ndarray, shards: int, shard: Callable, combine: Callable = total) \
        -> pd.DataFrame:
    """Distinct keys and combined values of a task as one row per shard (BLOB_SCHEMA)."""
    keys, values = combine(keys, values)
    place = shard(keys, shards)
    order = np.argsort(place, kind="stable")
    cut = np.searchsorted(place[order], np.arange(shards + 1))
    rows = [(s, keys[order[a:b]].tobytes(), values[order[a:b]].astype(np.uint32).tobytes())
            for s, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
    return pd.DataFrame(rows, columns=["shard", "keys", "counts"])


@dataclass
class HashStore:
    """Values by key, from shard files in ``folder``; keys that are missing have zeros."""

    folder: str
    files: dict[int, tuple[str, int]]
    width: int
    shards: int
    shard: Callable
    _open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def arrays(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values (one row per key) of a shard, mapped into memory."""
        if shard not in self._open:
            name, n = self.files[shard]
            store, root = open_store(self.folder)
            path = f"{root}/{name}"
            if isinstance(store, fs.LocalFileSystem):
                data = np.memmap(path, np.uint8, "r")
            else:  # a local copy that goes when the task does
                with tempfile.NamedTemporaryFile() as copy:
                    with store.open_input_stream(path) as source:
                        while part := source.read(8 << 20):
                            copy.write(part)
                    copy.flush()
                    data = np.memmap(copy.name, np.uint8, "r")
            values = data[8 * n:]
            kind = np.dtype(f"u{len(values) // (n * self.width)}")
            self._open[shard] = data[:8 * n].view(np.uint64), values.view(kind).reshape(n, self.width)
        return self._open[shard]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The row of values for each key."""
        distinct, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(distinct), self.width), np.int64)
        place = self.shard(distinct, self.shards)
        order = np.argsort(place, kind="stable")
        cut = np.searchsorted(place[order], np.arange(self.shards + 1))
        for shard in self.files:
            own = order[cut[shard]:cut[shard + 1]]
            if len(own):
                known, values = self.arrays(shard)
                at = np.minimum(np.searchsorted(known, distinct[own]), len(known) - 1)
                hit = known[at] == distinct[own]
                found[own[hit]] = values[at[hit]]
        return found[back]


def summed(parts: DataFrame, folder: str, width: int, shards: int, shard: Callable,
           combine: Callable = total, least: int = 0) -> HashStore:
    """Combine blobs (BLOB_SCHEMA) with ``width`` values per key into a new store below ``folder``.

    Values are added up unless ``combine`` does otherwise.  Keys whose first
    value stays below ``least`` are left out.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"]), np.uint32).reshape(-1, width)
        keys, counts = combine(keys, counts.astype(np.int64))
        keys, counts = keys[counts[:, 0] >= least], counts[counts[:, 0] >= least]
        if not len(keys):
            return pd.DataFrame([], columns=["shard", "file", "n", "width"])
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.counts"
        kind = max(np.min_scalar_type(int(counts.max())), np.dtype(np.uint8))
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(keys.tobytes())
            out.write(counts.astype(kind).tobytes())
        return pd.DataFrame([(rows["shard"].iloc[0], name, len(keys), width)], columns=["shard", "file", "n", "width"])

    index = saved(parts.groupBy("shard").applyInPandas(merge, INDEX_SCHEMA), "hash-store")
    files = {row.shard: (row.file, row.n) for row in index.collect()}  # one row per shard
    return HashStore(folder, files, width, shards, shard)


def each_shard(spark, store: HashStore, use: Callable[[np.ndarray, np.ndarray], Iterator[pd.DataFrame]],
               schema: str) -> DataFrame:
    """``use(keys, values)`` over every shard of a store, one task per shard."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                if shard in store.files:
                    yield from use(*store.arrays(shard))

    return spark.range(0, store.shards, 1, store.shards).mapInPandas(run, schema)


def count_of_counts(spark, store: HashStore, value: int) -> list[int]:
    """How many keys have 1, 2, 3 and 4 as the given value; how many have more; and the values' sum."""
    def use(keys: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
        own = values[:, value].astype(np.int64)
        counts = np.bincount(np.minimum(own, 5), minlength=6)[1:].tolist()
        yield pd.DataFrame([[*counts, int(own.sum())]], columns=list("abcdes"))

    names = list("abcdes")
    rows = each_shard(spark, store, use, ", ".join(f"{n} long" for n in names))
    return [int(x or 0) for x in rows.agg(*[F.sum(n) for n in names]).first()]
