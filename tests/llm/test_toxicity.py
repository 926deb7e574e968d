"""The toxicity classifier on made-up texts, in which invented words stand for insults."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import toxicity
from tarmac.llm.tokens import text_bytes


@pytest.fixture(scope="module")
def tables(spark):
    random = np.random.default_rng(3)
    endings = ["", "s", "ing", "heit", "mente"]
    rows, labels = [], []
    for i in range(900):
        lang, stem = [("en", "grumplor"), ("de", "schnozzel")][i % 2]
        words = [f"plain{k}" for k in random.zipf(1.3, random.integers(20, 200)) % 3000]
        bad = i % 5 == 0
        if bad:
            for _ in range(3):
                words.insert(int(random.integers(len(words))), stem + endings[random.integers(5)])
        rows.append((i, " ".join(words) + ".", lang, "clash"))
        labels.append((i, int(bad)))
    rows += [(1000, None, None, ""), (1001, "", "en", ""), (1002, " \n", "fr", ""), (None, "plain1 grumplors!", "fr", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    return docs, spark.createDataFrame([*labels, (None, 1), (1000, None)], "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    network = toxicity.fit(docs.where(~toxicity.held_out(docs.doc_id)), labels)
    rows = toxicity.score_documents(docs, network).collect()
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    held = {r.doc_id for r in docs.where(toxicity.held_out(docs.doc_id)).collect()}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in rows if r.doc_id in held and r.doc_id is not None and r.doc_id < 900]
    assert len(rows) == 904 and len(right) > 100 and np.mean(right) > 0.97
    assert set(network.thresholds) == {"en", "de"}
    empty = {r.score for r in rows if r.doc_id in (1000, 1001, 1002)}
    assert len(empty) == 1 and 0 <= min(empty) < 0.5
    assert next(r for r in rows if r.doc_id is None).score > 0.5


def test_nothing_to_learn_from(spark, tables):
    docs, labels = tables
    network = toxicity.fit(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score_documents(docs, network).collect())
    assert toxicity.score_documents(docs.limit(0), network).count() == 0


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    texts = [f"plain{i} words" for i in range(4000)] + ["long " * 6000, "plain1 words"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id = 4001 as int) toxic")
    known = {r.text: r.toxic for r in toxicity.labelled_texts(docs, labels).collect()}
    assert known == {text: int(text == "plain1 words") for text in texts}
    seen = []
    monkeypatch.setattr(toxicity, "new_network", lambda counts, sizes, old=toxicity.new_network: seen.append(
        (counts, sizes)) or old(counts, sizes))
    monkeypatch.setattr(toxicity, "VISITS", 1)
    toxicity.fit(docs, labels)
    (counts, sizes), = seen
    assert sizes.sum() > 3000 and counts.max() == sizes[0]


def test_words_and_stems_ignore_case_and_punctuation():
    texts = ["Idle, idle", "", "!", "idlers x", "é"]
    features, bounds = toxicity.hash_features(*text_bytes(pa.array(texts)))
    assert bounds.tolist() == [0, 2, 2, 2, 4, 5]
    assert (features[0] == features[1]).all() and features[0, 0] != features[2, 0]


def test_score_does_not_depend_on_neighbours():
    random = np.random.default_rng(0)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 40, n)) for n in (1, 2, 3, 50, 7, 1)]
    features, bounds = toxicity.hash_features(*text_bytes(pa.array(texts)))
    cut = [features[a:b] for a, b in zip(bounds, bounds[1:])]
    network = toxicity.train(cut * 4, np.array([0, 1, 0, 1, 0, 1] * 4, float))
    tables = toxicity.lookup_tables(network)
    together = toxicity.score_words(network, tables, features, bounds)
    alone = [toxicity.score_words(network, tables, f, np.array([0, len(f)]))[0] for f in cut]
    assert np.allclose(together, alone, atol=1e-5)
