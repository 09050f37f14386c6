"""Randomised checks against brute-force Python, and invariance under repartitioning."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epiframe.operators.aggregates import argmax_by_key, rate_per_period
from epiframe.plans.procurement import top_supplier_per_category

names = st.sampled_from(["", "Alfa", "alfa", "Beta", "Beta ", "Ç-Med"])
categories = st.sampled_from(["Masks", "Gloves", "X-ray", "masks"])
quantities = st.one_of(st.none(), st.integers(min_value=-5, max_value=5), st.just(3_000_000_000))
rows_strategy = st.lists(st.tuples(st.one_of(st.none(), names), categories, quantities), min_size=1, max_size=30)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_top_supplier(rows):
    sums = defaultdict(int)
    seen = set()
    for supplier, category, qty in rows:
        if supplier is None or qty is None:
            continue
        sums[(category, supplier)] += qty
        seen.add(category)
    out = []
    for category in sorted(seen, key=lambda c: c.encode()):
        cands = [(s, q) for (c, s), q in sums.items() if c == category]
        best = min(cands, key=lambda sq: (-sq[1], sq[0].encode()))
        out.append((category, best[0], best[1]) if best[1] > 0 else (category, "", 0))
    return out


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_top_supplier_matches_brute_force_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, s, c, q) for i, (s, c, q) in enumerate(rows)],
                               "supply_id bigint, supplier string, category string, quantity bigint")
    want = brute_top_supplier(rows)
    got = [tuple(r) for r in top_supplier_per_category(df.repartition(parts)).collect()]
    assert got == want


counters = st.lists(st.tuples(st.sampled_from(["N", "S", "E"]), st.integers(0, 20), st.integers(-3, 9),
                              st.integers(0, 9)), min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=counters, per_day=st.integers(min_value=1, max_value=4))
def test_rate_per_period_matches_brute_force(spark, rows, per_day):
    df = spark.createDataFrame(rows, "region string, seq int, flow int, counter int").repartition(3)
    days = len(rows) // per_day
    got = {r.region: (r.flow_avg, r.counter_avg) for r in
           rate_per_period(df, "region", {"flow_avg": "flow"}, {"counter_avg": "counter"}, "seq", per_day).collect()}
    for region in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == region), key=lambda r: r[1])
        flow = sum(r[2] for r in mine)
        last = mine[-1][3]
        want = (flow / days, last / days) if days else (None, None)
        assert got[region] == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", "z", ""]),
                               st.integers(-2, 2)), min_size=1, max_size=20))
def test_argmax_by_key_floor_and_ties(spark, rows):
    df = spark.createDataFrame(rows, "k string, label string, v bigint")
    got = {r.k: (r.label, r.v) for r in argmax_by_key(df, "k", "label", "v").collect()}
    for k in {r[0] for r in rows}:
        cands = [(r[1], r[2]) for r in rows if r[0] == k]
        best = min(cands, key=lambda lv: (-lv[1], lv[0]))
        assert got[k] == (best if best[1] > 0 else ("", 0))
