"""Web archives: writing pages as WARC records, indexing them, reading them by byte range.

``write_archives`` writes one gzip member per record and returns an index with
the file, offset, length, URL and payload digest of each.  Only records of
tasks that Spark committed appear in the index, so files of failed or repeated
attempts are never read.  ``read_records`` takes any selection of index rows,
sorts it by position and reads neighbouring records with one request.

A page whose payload has at least ``REVISIT_MIN_BYTES`` bytes and equals that
of a page with a smaller id is stored as a ``revisit`` without payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stores import open_store

REVISIT_MIN_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("page_id long, url string, payload_digest string, record_type string, "
                "file string, offset long, length long")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long")

# Files are closed at this size, so that one task never writes an unwieldy archive.
MAX_FILE_BYTES = 1 << 30
# Records closer than MAX_GAP are read with one request of at most MAX_READ bytes.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20


def plan_records(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest, and whether each is stored whole or as a revisit.

    A null ``html`` is an empty payload.  Null ids come after all others; rows
    that share the smallest id and the payload are all stored whole.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    keyed = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    repeated = keyed.where(F.octet_length("payload") >= REVISIT_MIN_BYTES) \
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(revisits, F.col("first_id")).alias("refers_to"))


def _record_id(page_id) -> str:
    return f"<urn:page:{'none' if pd.isna(page_id) else int(page_id)}>"


def _page_id(record_id: str | None) -> int | None:
    name = (record_id or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or its headers alone for a revisit."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress(data) + member.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives below ``folder``; returns the lazy index (INDEX_SCHEMA).

    The archives are written when the index is: save it once and use the saved copy.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                if out is None or offset >= MAX_FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = _gzip(_record(page_id, url, bytes(payload), digest, refers_to, date))
                out.write(member)
                rows.append((page_id, url, digest, "response" if pd.isna(refers_to) else "revisit",
                             name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX_SCHEMA.split(", ")]) \
                .astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    return plan_records(pages).mapInPandas(write, INDEX_SCHEMA)


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Index rows in file order, cut where the next record is far away or the read gets long."""
    start = 0
    files, offsets, lengths = (rows[c].tolist() for c in ("file", "offset", "length"))
    for i in range(1, len(rows) + 1):
        if i == len(rows) or files[i] != files[start] \
                or offsets[i] - (offsets[i - 1] + lengths[i - 1]) > MAX_GAP \
                or offsets[i] + lengths[i] - offsets[start] > MAX_READ:
            yield rows.iloc[start:i]
            start = i


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_records(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records that ``index`` selects (RECORD_SCHEMA, and ``payload`` if asked for).

    The digest and length of a response are those of the bytes read, and a
    digest that differs from the record's own is an error.  A revisit states
    its digest; its length is null, since its payload lies in another record.
    """
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for rows in _ranges(batch):
                start = rows["offset"].iloc[0]
                end = rows["offset"].iloc[-1] + rows["length"].iloc[-1]
                with store.open_input_file(f"{root}/{rows['file'].iloc[0]}") as file:
                    data = file.read_at(int(end - start), int(start))
                found = []
                for offset, length in zip(rows["offset"] - start, rows["length"]):
                    fields, payload = _parse(zlib.decompress(data[offset:offset + length], 31))
                    stated = fields["WARC-Payload-Digest"].partition(":")[2]
                    whole = fields["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != stated:
                        raise ValueError(f"damaged record at {offset + start} of {rows['file'].iloc[0]}")
                    found.append((_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                                  fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")), stated,
                                  len(payload) if whole else None, payload if whole else None))
                names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload"]
                out = pd.DataFrame(found, columns=names) \
                    .astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
                yield out if with_payload else out.drop(columns="payload")

    # A stated number of partitions stays: the index is small, but what it points to isn't.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.select("file", "offset", "length") \
        .repartition(tasks, "file", F.floor(F.col("offset") / (4 * MAX_READ))) \
        .sortWithinPartitions("file", "offset")
    return placed.mapInPandas(read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with the payload length of each revisit taken from the response it repeats."""
    stored = records.where("record_type = 'response'").groupBy("payload_digest") \
        .agg(F.max("payload_bytes").alias("stored_bytes"))
    return records.join(stored, "payload_digest", "left").select(
        "page_id", "url", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
