"""Graph measures, approximate summaries and models, checked against brute-force
computations on small inputs built here (invented values) and on the small tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflux.operators import analytics, graph, models
from mobiflux.plans import jobs


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "start_id string, end_id string, n_crisis bigint, n_baseline bigint")


def _pagerank_numpy(rows, d=0.85):
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, e, c, _ in rows:
        if s != e and c is not None and c > 0:
            w[idx[s], idx[e]] += c
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = x[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += x[i] * w[i] / out[i]
        x = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, x))


# A small made-up network: a cycle, a sink ('D' has no out-edges), a self-loop and a NULL flow.
SMALL = [
    ("A", "B", 10, 1), ("B", "C", 5, 1), ("C", "A", 5, 1), ("C", "D", 5, 1),
    ("A", "A", 100, 1), ("B", "A", None, 1), ("E", "A", 1, 1),
]


def test_pagerank_matches_power_iteration(spark):
    got = {r["province_id"]: r["rank"] for r in graph.province_pagerank(_pairs(spark, SMALL)).collect()}
    want = _pagerank_numpy(SMALL)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-10)


def test_pagerank_on_small_tables(spark, sf_small):
    pairs = jobs.movement_pair_totals(spark, sf_small)
    rows = [tuple(r) for r in pairs.collect()]
    got = {r["province_id"]: r["rank"] for r in graph.province_pagerank(pairs).collect()}
    want = _pagerank_numpy(rows)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-10


def _reach_numpy(rows, k):
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    q = np.zeros((len(nodes), len(nodes)))
    for s, e, p in rows:
        if p is not None and p > 0:
            q[idx[s], idx[e]] = p
    for i in range(len(nodes)):
        if q[i].sum() == 0:
            q[i, i] = 1.0
    qk = np.linalg.matrix_power(q, k)
    return {(nodes[i], nodes[j]): qk[i, j] for i in range(len(nodes)) for j in range(len(nodes)) if qk[i, j] > 0}


@pytest.mark.parametrize("k", [1, 2, 7])
def test_k_step_reach_matches_matrix_power(spark, sf_small, k):
    probs = jobs.movement_total_probabilities(spark, sf_small)
    rows = [(r["start_id"], r["end_id"], r["n_crisis_prob"]) for r in probs.collect()]
    got = {(r["start_id"], r["end_id"]): r["prob"] for r in graph.mobility_k_step_reach(probs, k).collect()}
    want = _reach_numpy(rows, k)
    assert set(got) == set(want)
    assert max(abs(got[x] - want[x]) for x in want) < 1e-12
    sums = {}
    for (s, _), p in got.items():
        sums[s] = sums.get(s, 0.0) + p
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_components_match_union_find(spark, sf_small):
    daily = jobs.movement_prov_totalday(spark, sf_small)
    rows = [
        (r["date"], r["start_id"], r["end_id"])
        for r in daily.collect()
        if r["start_id"] != r["end_id"] and r["n_crisis"] is not None and r["n_crisis"] > 0
    ]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a, b in rows:
        parent.setdefault((d, a), (d, a))
        parent.setdefault((d, b), (d, b))
        ra, rb = find((d, a)), find((d, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for node in parent:
        root = find(node)
        comp.setdefault(root, []).append(node)
    want = {}
    for members in comp.values():
        smallest = min(m[1].encode() for m in members).decode()
        for d, p in members:
            want[(d, p)] = smallest
    got = {(r["date"], r["province_id"]): r["component"] for r in graph.od_connected_components_daily(daily).collect()}
    assert got == want


def test_communities_cover_every_province(spark, sf_small):
    pairs = jobs.movement_pair_totals(spark, sf_small)
    comm = graph.flow_communities(pairs).collect()
    nodes = {r["start_id"] for r in pairs.collect()} | {r["end_id"] for r in pairs.collect()}
    assert {r["province_id"] for r in comm} == nodes
    sizes = {}
    for r in comm:
        sizes[r["community"]] = sizes.get(r["community"], 0) + 1
    assert all(sizes[r["community"]] == r["community_size"] for r in comm)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(*map(float, xi), float(yi)) for xi, yi in zip(x, y)], "a double, b double, c double, y double")
    fit = models.fit_ols(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(300), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(fit["coef"], want, atol=1e-9)
    assert 0.99 < fit["r2"] <= 1.0


def test_gravity_fit_recovers_known_coefficients(spark):
    # Made-up provinces on a grid with flows generated by an exact gravity law.
    provs = [(f"P{i}", 1000.0 * (i + 1), 40 + i * 0.3, 9 + (i % 4) * 0.5) for i in range(12)]
    pop = spark.createDataFrame([(p, v) for p, v, _, _ in provs], "province_id string, pop double")
    cents = spark.createDataFrame([(p, la, lo) for p, _, la, lo in provs], "province_id string, lat double, lon double")
    rows = []
    for a, pa, la, loa in provs:
        for b, pb, lb, lob in provs:
            if a != b:
                dist = _haversine(la, loa, lb, lob)
                flow = math.exp(0.3) * pa**0.8 * pb**0.6 / dist**1.2
                rows.append((a, b, int(round(flow * 1000)), 0))
    pairs = _pairs(spark, rows)
    design = models.gravity_design(pairs, pop, cents)
    fit = models.fit_ols(design, models.GRAVITY_TERMS, "log_flow")
    assert fit["coef"][1] == pytest.approx(0.8, abs=0.01)
    assert fit["coef"][2] == pytest.approx(0.6, abs=0.01)
    assert fit["coef"][3] == pytest.approx(-1.2, abs=0.01)


def _haversine(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def test_forecast_beats_the_mean_on_held_out_days(spark, data_root):
    out = jobs.cases_forecast_from_mobility(spark, os.path.join(data_root, "sf0.01"))
    held = out.where(F.col("holdout") & F.col("actual").isNotNull()).select("predicted", "actual").collect()
    assert len(held) > 100
    pred = np.array([r["predicted"] for r in held])
    act = np.array([r["actual"] for r in held])
    model_err = np.abs(pred - act).mean()
    baseline_err = np.abs(act.mean() - act).mean()
    assert model_err < baseline_err


def test_approx_distinct_tiles_within_five_percent(spark, sf_small):
    from tests.conftest import duck_over

    got = {r["date"]: r["n_tiles"] for r in jobs.approx_distinct_tiles_daily(spark, sf_small).collect()}
    exact = {d: n for d, n in duck_over(sf_small).execute(jobs.DISTINCT_TILES_DAILY_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_meet_rank_bounds(spark, sf_small):
    daily_from = jobs.movement_prov_totalday_totalfrom(spark, sf_small)
    values = {}
    for r in daily_from.where(F.col("n_crisis").isNotNull()).collect():
        values.setdefault(r["start_id"], []).append(r["n_crisis"])
    for r in analytics.approx_outflow_quantiles(daily_from).collect():
        vals = sorted(values[r["start_id"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - math.ceil(q * n)) <= math.ceil(0.01 * n)


def test_heavy_hitters_are_exact(spark, sf_small):
    tiles = jobs.movement_tile_table(spark, sf_small)
    sums, total = {}, 0.0
    for r in tiles.where(F.col("n_crisis").isNotNull()).collect():
        key = (r["start_quadkey"], r["end_quadkey"])
        sums[key] = sums.get(key, 0.0) + r["n_crisis"]
        total += r["n_crisis"]
    got = {(r["start_quadkey"], r["end_quadkey"]): r["share"] for r in analytics.tile_pair_heavy_hitters(tiles).collect()}
    want = {k: v / total for k, v in sums.items() if v / total >= 0.001}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-5 for k in want)


def _communities_python(rows, strongest=3, max_iter=30):
    """The same label propagation, written out plainly over collected pair totals."""
    flows, out = {}, {}
    nodes = {r[0] for r in rows} | {r[1] for r in rows}
    for s, e, c, _ in rows:
        if s != e and c is not None and c > 0:
            flows[(s, e)] = flows.get((s, e), 0) + c
            out[s] = out.get(s, 0) + c
    ties = {}
    for (a, b), f in flows.items():
        if (b, a) in flows:
            ties[(a, b)] = min(f / out[a], flows[(b, a)] / out[b])
    keep = set()
    for a in nodes:
        mine = sorted(((w, b) for (x, b), w in ties.items() if x == a), key=lambda t: (-t[0], t[1]))[:strongest]
        for _, b in mine:
            keep.add((a, b))
            keep.add((b, a))
    edges = {k: w for k, w in ties.items() if k in keep}
    self_w = {}
    for (a, _), w in edges.items():
        self_w[a] = max(self_w.get(a, 0.0), w)
    labels = {n: n for n in nodes}
    for _ in range(max_iter):
        scores = {}
        for (a, b), w in list(edges.items()) + [((a, a), w) for a, w in self_w.items()]:
            key = (a, labels[b])
            scores[key] = scores.get(key, 0.0) + w
        new = dict(labels)
        best = {}
        for (a, lab), sc in scores.items():
            if a not in best or (-sc, lab) < (-best[a][0], best[a][1]):
                best[a] = (sc, lab)
        for a, (_, lab) in best.items():
            new[a] = lab
        if new == labels:
            break
        labels = new
    return labels


def test_communities_match_plain_label_propagation(spark, sf_small):
    pairs = jobs.movement_pair_totals(spark, sf_small)
    rows = [tuple(r) for r in pairs.collect()]
    got = {r["province_id"]: r["community"] for r in graph.flow_communities(pairs).collect()}
    assert got == _communities_python(rows)


def test_measures_that_do_not_converge_raise(spark):
    import pytest

    from mobiflux.operators import graph

    pairs = spark.createDataFrame([(a, b, 1 + k) for k, (a, b) in enumerate(["ab", "bc", "cd", "da", "ac"])], "start_id string, end_id string, n_crisis long")
    with pytest.raises(graph.NotConverged):
        graph.province_pagerank(pairs, max_iter=5)
    with pytest.raises(graph.NotConverged):
        graph.od_connected_components_daily(pairs.selectExpr("DATE'2020-03-01' AS date", "*"), max_iter=1)
