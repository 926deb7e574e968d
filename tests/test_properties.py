"""Property tests: random small manifests and events against a plain-Python version.

All flights, bookings and names are generated for the tests.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac import schemas
from tarmac.operators import enrichment
from tarmac.operators.latest import latest_per_key

PASSENGER_TYPE = schemas.MANIFEST["passengers"].dataType.simpleString()

passenger = st.tuples(
    st.sampled_from(["P1", "P2", "P3", None]),          # pnr
    st.sampled_from(["Ann", "Bob", "ann ", None]),       # name
    st.one_of(st.none(), st.lists(st.sampled_from(["WCHR", "INF", "MEDA"]), max_size=2)),
    st.sampled_from([None, "", "SIN", "LAX"]),           # onward connection
)
passenger_list = st.one_of(st.none(), st.lists(passenger, max_size=4))
manifest_rows = st.lists(st.tuples(st.sampled_from(["F1", "F2", None]), passenger_list),
                         max_size=6)
event_rows = st.lists(st.tuples(st.sampled_from(["E1", "E2", "E3"]),
                                st.sampled_from(["F1", "F2", "F3", None])), max_size=6)


def as_rows(manifests):
    return [(f, None if lst is None else [
        (p, n, codes, 30, None, None, "BBB", c) for p, n, codes, c in lst])
        for f, lst in manifests]


def manifest_df(spark, manifests):
    schema = ("flight string, passengers array<struct<pnr:string,name:string,"
              "ssr_codes:array<string>,age:bigint,loyalty_tier:string,travel_group:string,"
              "destination:string,onward_connection:string>>")
    df = spark.createDataFrame(as_rows(manifests), schema)
    fields = [f.name for f in schemas.PASSENGER.fields]
    from pyspark.sql import functions as F
    return df.select("flight", F.transform("passengers", lambda p: F.struct(
        *[p[f].alias(f) for f in fields])).cast(PASSENGER_TYPE).alias("passengers"))


def python_summary(manifests):
    def key(v):
        # Ascending with nulls first, field by field.
        return (v is not None, v if not isinstance(v, list) else tuple(v))

    groups = Counter((f, tuple((p, n, tuple(c) if c is not None else None, o)
                                for p, n, c, o in lst))
                     for f, lst in manifests if lst)
    out = {}
    for (f, lst), copies in groups.items():
        vul = sorted([(p, n, list(c)) for p, n, c, _ in lst if c] * copies,
                     key=lambda t: tuple(key(x) for x in t))
        con = sorted([(p, n, o) for p, n, _, o in lst if o is not None] * copies,
                     key=lambda t: tuple(key(x) for x in t))
        out[(f, lst)] = (vul, con, len(lst))
    return out


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(manifests=manifest_rows, events=event_rows)
def test_summary_and_enrichment_match_python(spark, manifests, events):
    mdf = manifest_df(spark, manifests)
    expected = python_summary(manifests)
    got = enrichment.passenger_summary(mdf).collect()
    assert len(got) == len(expected)
    got_set = Counter()
    for r in got:
        vul = [(v.pnr, v.name, v.ssr_codes) for v in r.vulnerable_passengers]
        con = [(c.pnr, c.name, c.onward_connection) for c in r.connection_passengers]
        assert r.vulnerable_count == len(vul) and r.connection_count == len(con)
        got_set[(r.flight, str(vul), str(con), r.total_passengers)] += 1
    exp_set = Counter((f, str(v), str(c), t) for (f, _), (v, c, t) in expected.items())
    assert got_set == exp_set

    edf = spark.createDataFrame(
        [(e, f, None, None, None, None, None, None, None) for e, f in events],
        "event_id string, flight_number string, event_type string, timestamp string, "
        "status string, origin string, destination string, delay_minutes bigint, "
        "reason string")
    rows = enrichment.enrich_irops_events(edf, mdf).collect()
    groups_per_flight = Counter(f for (f, _) in expected if f is not None)
    assert len(rows) == sum(max(1, groups_per_flight.get(f, 0)) for _, f in events)
    for r in rows:
        if groups_per_flight.get(r.flight_number, 0) == 0:
            assert r.vulnerable_passengers is None and r.total_passengers == 0


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["K1", "K2", None]), st.integers(0, 5),
                          st.sampled_from([None, "a", "b"])), max_size=12))
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {(r.k, r.o, r.v) for r in latest_per_key(df, ["k"], ["o", "v"]).collect()}

    def rank(row):
        return (row[1], row[2] is not None, row[2] or "")

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert got == set(best.values())
