"""The filter audit against applying the filters one after another in plain Python; all texts are made up."""

from __future__ import annotations

import re
from itertools import permutations

from tarmac.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(220))


def expected(docs, labels):
    texts = {i: (i_d, text or "", source or "") for i, (i_d, text, source) in enumerate(docs)}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, (_, t, _) in texts.items()}
    fails = {i: {
        "A": len(words[i]) < 200, "B": 100 * len(set(words[i])) < 50 * len(words[i]),
        "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
        "E": d is not None and any(e is not None and e < d and t == u for e, u, _ in texts.values())}
        for i, (d, t, _) in texts.items()}
    out = {}
    for part in {p for _, _, p in texts.values()}:
        mine = [i for i in texts if texts[i][2] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, letter in enumerate(order, 1):
                failing = {i for i in mine if fails[i][letter]}
                here, left_before = failing & left, left
                left = left - failing
                total[letter] += len(here)
                marked = lambda name: sum(labels.get(texts[i][0], {}).get(name) == 1 for i in here)
                out[part, "".join(order), step] = [
                    len(left), len(here), len(failing - left_before),
                    sum(sum(fails[i].values()) == 1 for i in failing), marked("quality"), marked("toxic")]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_equals_plain_python(spark):
    docs = [(1, LONG, "a"), (2, LONG, "b"), (3, LONG + " # SHOUTED WORDS" * 9, "a"), (4, "a " * 300, "a"), (5, None, None),
            (6, "", ""), (7, "Short & Loud", "b"), (2, LONG, "b"), (None, LONG, "a"), (9, LONG + "é", "b")]
    labels = {1: {"quality": 1, "toxic": 0}, 2: {"quality": 1, "toxic": 1}, 3: {"quality": 0, "toxic": 1}}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame([(i, m["quality"], m["toxic"]) for i, m in labels.items()] + [(1, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    rows = audit_filters(table, marks).collect()
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                                r.toxic_lost, r.shapley] for r in rows}
    assert len(rows) == 3 * 600 and found == expected(docs, labels)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
