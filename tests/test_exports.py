"""Registry JSON framing, index documents and the end-to-end flow."""

from __future__ import annotations

import json
from collections import Counter

from tarmac import schemas
from tarmac.plans import core, flow
from tarmac.sources import index as index_src
from tarmac.sources import registry
from tarmac.sources.tables import read_table


def parsed(text):
    return json.dumps(json.loads(text), sort_keys=True)


def row_docs(df):
    """Rows as the JSON objects an index should hold (timestamps as ISO text)."""
    out = Counter()
    for r in df.collect():
        d = r.asDict(recursive=True)
        if d.get("timestamp") is not None and "event_type" in d:
            d["timestamp"] = d["timestamp"].strftime("%Y-%m-%dT%H:%M:%S")
        out[json.dumps(d, sort_keys=True)] += 1
    return out


def test_registry_round_trip_keeps_nulls(spark):
    rows = [("F1", None, "2026-01-01T00:00:00Z", None, None, None, "DIVERTED_TO_ALTERNATE")]
    df = spark.createDataFrame(rows, schemas.FLIGHT_PERFORMANCE)
    enc = registry.encode_registry_json(df, "flight_number")
    value = enc.collect()[0].value
    assert bytes(value[:5]) == bytes([0, 0, 0, 0, 1])
    body = json.loads(bytes(value[5:]).decode("utf-8"))
    assert set(body) == {f.name for f in schemas.FLIGHT_PERFORMANCE.fields}
    assert body["actual_landing_airport"] is None
    back = registry.decode_registry_json(enc, schemas.FLIGHT_PERFORMANCE)
    assert back.collect() == df.collect()


def test_index_raw_topics_documents(spark, sf001):
    docs = core.index_raw_topics(spark, sf001).collect()
    messages = read_table(spark, sf001, "feed_messages").collect()
    kept = [m for m in messages if m.topic in index_src.RAW_INDEXED_TOPICS]
    good = Counter()
    for m in kept:
        try:
            ok = isinstance(json.loads(m.value), dict)
        except (TypeError, ValueError):
            ok = False
        if ok:
            good[(m.topic, f"{m.topic}+0+{m.msg_offset}", m.value)] += 1
    assert Counter((d["index"], d.doc_id, d.body) for d in docs) == good


def test_end_to_end_flow_documents(spark, sf0001):
    docs = flow.disruption_flow_end_to_end(spark, sf0001).collect()
    by_index = Counter(d["index"] for d in docs)
    assert by_index["enriched_irops_events"] > 0
    assert by_index["flight_performance_summary"] > 0
    for index in by_index:
        ids = [d.doc_id for d in docs if d["index"] == index]
        assert len(set(ids)) == len(ids)
    for d in docs:
        assert isinstance(json.loads(d.body), dict)
