"""The corpus jobs over whole tables, against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from tarmac.llm import kneser_ney, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOOTER = ["Home", "All rights reserved", "Read more | Log in"]
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, hash string, site string, keeper long",
    "pages": "page_id long, url string, html string, record_type string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def text_of(i: int) -> str | None:
    if i % 23 == 0:
        return None if i % 2 else ""
    own = " ".join(f"Word{i * k % 61} of{k % 7}" for k in range(i % 9 + 2))
    # Line k of the footer stands on more sites the greater k is.
    return "\n".join([own, " \t", own if i % 5 == 0 else f"# ${i}", *(f for k, f in enumerate(FOOTER) if i % 14 < 8 + 2 * k)])


DOCUMENTS = [(i, text_of(i), "en", None if i % 14 == 13 else f"site{i % 14}", "x", "y", 5) for i in range(150)]
DOCUMENTS += [DOCUMENTS[7], (None, DOCUMENTS[8][1], None, None, None, None, None)]
PAGES = [(i, f"http://made.up/{i}", None if i == 3 else "é" * (20 * (i % 4)), "x") for i in range(24)]


def folder(spark, **tables) -> str:
    root = tempfile.mkdtemp(prefix="corpus-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def tables(spark):
    return folder(spark, documents=DOCUMENTS, pages=PAGES)


def test_boilerplate_equals_plain_python(spark, tables):
    sites, keeper = defaultdict(set), {}
    for doc, text, _, site, *_ in DOCUMENTS:
        for line in (text or "").split("\n"):
            if WORD.search(line):
                sites[line] |= {site} - {None}
                if doc is not None:
                    keeper[line] = min(doc, keeper.get(line, doc))
    common = {line for line, found in sites.items() if len(found) >= 10}
    assert common == set(FOOTER[1:])
    expected = Counter()
    for doc, text, *_ in DOCUMENTS:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x not in common or keeper[x] == doc)
        expected[doc, kept] += 1
    assert Counter((r.doc_id, r.text) for r in queries.documents_without_boilerplate(spark, tables).collect()) == expected


def test_archived_pages_equal_plain_python(spark, tables):
    first, expected = {}, set()
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        known = first.setdefault(data, page) if len(data) >= 100 else page
        expected.add((page, len(data), hashlib.sha256(data).hexdigest(), "response" if known == page else "revisit",
                      None if known == page else known))
    rows = queries.archive_pages(spark, tables).collect()
    assert len(rows) == len(PAGES)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


def test_language_model_equals_plain_python(spark, tables):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = lambda text: [*WORD.findall((text or "").translate(lower)), 1]
    held = lambda doc: zlib.crc32(str("" if doc is None else doc).encode()) % 7 == 2
    words, pairs = Counter(), Counter()
    for doc, text, *_ in DOCUMENTS:
        if not held(doc):
            own = tokens(text)
            words.update(own)
            pairs.update(zip([0, *own], own))
    n, v = sum(words.values()), len(words)
    before = Counter(b for _, b in pairs)
    tally = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    upper, below = kneser_ney.discounts(*tally(pairs)), kneser_ney.discounts(*tally(before))
    followers = defaultdict(list)
    for (a, _), c in pairs.items():
        followers[a].append(c)
    rest = sum(below[min(c, 3)] for c in before.values()) / len(pairs)

    def probability(a, b):
        low = (before[b] - below[min(before[b], 3)]) / len(pairs) + rest / (v + 1)
        if a not in followers:
            return low
        c, all_ = pairs[a, b], followers[a]
        return (c - upper[min(c, 3)] + sum(upper[min(x, 3)] for x in all_) * low) / sum(all_)

    for a in [0, "of1", "never seen"]:
        assert math.isclose(sum(probability(a, b) for b in [*words, "unseen"]), 1)
    texts = {doc: text for doc, text, *_ in DOCUMENTS}
    rows = queries.language_model_scores(spark, tables).collect()
    assert len(rows) == len(DOCUMENTS)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == \
            (held(r.doc_id), len(own), sum(words[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(a, b)) for a, b in zip([0, *own], own)), rel_tol=1e-9)


def test_fingerprints_equal_plain_python(spark, tables):
    xxhash = pytest.importorskip("xxhash")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def fingerprint(text):
        words = WORD.findall((text or "").translate(lower))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    expected = Counter((doc, fingerprint(text)) for doc, text, *_ in DOCUMENTS)
    assert Counter((r.doc_id, r.fingerprint) for r in queries.simhash_components(spark, tables).collect()) == expected
