"""Graph measures on the province movement network, as iterative DataFrame jobs.

Nodes are provinces and edges are aggregated flows, so the graph is bounded by
the crosswalk, not by the raw data; still, every step is a distributed join and
aggregation and nothing is gathered on the driver except convergence scalars.
Each iteration references the previous state once, so iterations can be chained
without the plan growing exponentially; the state is written to the shared
checkpoint folder between rounds, so joins know its size and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflux.session import stored

_VIRTUAL = "\u0000dangling"  # carrier of the mass held by nodes without out-edges
ONE_TASK_NODES = 1000


class NotConverged(RuntimeError):
    """An iterative measure was still changing after its last allowed round."""


def _nodes(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.col("start_id").alias("id"))
        .unionByName(pairs.select(F.col("end_id").alias("id")))
        .distinct()
    )


def province_pagerank(
    pair_totals: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 600, chain: int = 5
) -> DataFrame:
    """PageRank over all-time crisis flow between different provinces.

    rank_e = (1-d)/N + d * (sum over edges s->e of rank_s * w/W_s + dangling mass / N).
    The dangling mass is routed through a virtual carrier row: dangling nodes
    send all their rank to it and it spreads that rank evenly one step later.
    The fixed point is the PageRank vector; iteration stops when the L1 change
    between steps falls below ``tol``.
    """
    spark = pair_totals.sparkSession
    pair_totals = stored(pair_totals.select("start_id", "end_id", "n_crisis"))
    # Materialised so that every step's teleport term is a plain scan, not a distinct.
    nodes = stored(_nodes(pair_totals))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "province_id string, rank double")
    edges = pair_totals.where((F.col("start_id") != F.col("end_id")) & (F.col("n_crisis") > 0)).select(
        F.col("start_id").alias("src"), F.col("end_id").alias("dst"), F.col("n_crisis").cast("double").alias("w")
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    flow = edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_total")).alias("p"))
    dangling = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti")
    to_carrier = dangling.select(F.col("id").alias("src"), F.lit(_VIRTUAL).alias("dst"), F.lit(1.0).alias("p"))
    from_carrier = nodes.select(F.lit(_VIRTUAL).alias("src"), F.col("id").alias("dst"), F.lit(damping / n).alias("p"))
    transitions = stored(flow.unionByName(to_carrier).unionByName(from_carrier))
    teleport = nodes.select(F.col("id"), F.lit((1.0 - damping) / n).alias("rank"))

    def step(state: DataFrame) -> DataFrame:
        moved = state.withColumnRenamed("id", "src").join(transitions, "src").select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("p")).alias("rank")
        )
        arrived = teleport.unionByName(moved)
        # a small network fits one task, which spares every step its shuffle
        return (arrived.coalesce(1) if n <= ONE_TASK_NODES else arrived).groupBy("id").agg(F.sum("rank").alias("rank"))

    state = nodes.select("id", F.lit(1.0 / n).alias("rank")).unionByName(
        spark.createDataFrame([(_VIRTUAL, 0.0)], "id string, rank double")
    )
    done = 0
    while done < max_iter:
        for _ in range(chain - 1):
            state = step(state)
        prev = stored(state)
        state = step(prev)
        done += chain
        delta = (
            state.join(prev.withColumnRenamed("rank", "_prev"), "id", "full")
            .agg(F.sum(F.abs(F.coalesce(F.col("rank"), F.lit(0.0)) - F.coalesce(F.col("_prev"), F.lit(0.0)))))
            .collect()[0][0]
        )
        if delta is not None and delta < tol:
            break
    else:
        raise NotConverged(f"ranks still changed by {delta} after {max_iter} steps")
    state = stored(state)
    return state.where(F.col("id") != _VIRTUAL).select(F.col("id").alias("province_id"), "rank")


def mobility_k_step_reach(total_probabilities: DataFrame, k: int = 7) -> DataFrame:
    """Row ``start`` of Q^k: where a traveller is after ``k`` trips.

    Q holds the positive crisis probabilities of each origin; a province without
    any positive outgoing probability keeps its mass (Q[s][s] = 1). Powers are
    taken by repeated squaring, each product a join on the middle province and a
    sum per (start, end), keeping only entries of paths that exist.
    """
    total_probabilities = stored(total_probabilities.select("start_id", "end_id", "n_crisis_prob"))
    probs = total_probabilities.select(
        "start_id", "end_id", F.coalesce(F.col("n_crisis_prob"), F.lit(0.0)).alias("p")
    )
    positive = probs.where(F.col("p") > 0)
    nodes = _nodes(total_probabilities)
    absorbing = nodes.join(positive.select(F.col("start_id").alias("id")).distinct(), "id", "left_anti").select(
        F.col("id").alias("start_id"), F.col("id").alias("end_id"), F.lit(1.0).alias("p")
    )
    q = stored(positive.unionByName(absorbing))

    def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
        left = a.select("start_id", F.col("end_id").alias("_mid"), F.col("p").alias("_a"))
        right = b.select(F.col("start_id").alias("_mid"), "end_id", F.col("p").alias("_b"))
        prod = left.join(right, "_mid").groupBy("start_id", "end_id").agg(F.sum(F.col("_a") * F.col("_b")).alias("p"))
        return stored(prod.where(F.col("p") > 0))

    result, base, e = None, q, k
    while e > 0:
        if e & 1:
            result = base if result is None else multiply(result, base)
        e >>= 1
        if e:
            base = multiply(base, base)
    if result is None:  # k == 0: identity over all provinces
        return nodes.select(F.col("id").alias("start_id"), F.col("id").alias("end_id"), F.lit(1.0).alias("prob"))
    return result.select("start_id", "end_id", F.col("p").alias("prob"))


def od_connected_components_daily(daily: DataFrame, max_iter: int = 200) -> DataFrame:
    """Per day, the connected components of positive flows between different provinces.

    Each province starts with its own id as label and repeatedly takes the
    smallest label among itself and its neighbours that day, then the label of
    its label (pointer jumping), until no label changes; the label is then the
    smallest id in its component.
    """
    links = stored(
        daily.where((F.col("start_id") != F.col("end_id")) & (F.col("n_crisis") > 0)).select(
            "date", F.col("start_id").alias("a"), F.col("end_id").alias("b")
        )
    )
    edges = stored(links.unionByName(links.select("date", F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(edges.select("date", F.col("a").alias("province_id"), F.col("a").alias("component")).distinct())
    for _ in range(max_iter):
        offered = labels.withColumnRenamed("province_id", "a").join(edges, ["date", "a"]).select(
            "date", F.col("b").alias("province_id"), F.col("component")
        )
        hooked = labels.unionByName(offered).groupBy("date", "province_id").agg(F.min("component").alias("component"))
        # Pointer jumping: also take the label of one's label, halving the distance to the root.
        parents = hooked.select("date", F.col("province_id").alias("component"), F.col("component").alias("_up"))
        new = stored(
            hooked.join(parents, ["date", "component"], "left").select(
                "date", "province_id", F.least("component", F.coalesce("_up", "component")).alias("component")
            )
        )
        changed = new.join(labels.withColumnRenamed("component", "_old"), ["date", "province_id"]).where(
            F.col("component") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise NotConverged(f"components still changed after {max_iter} rounds")
    return labels


def flow_communities(pair_totals: DataFrame, strongest: int = 3, max_iter: int = 30) -> DataFrame:
    """Communities of strong mutual movement by weighted label propagation.

    The tie between two provinces is the smaller of the two directional shares:
    the flow from a to b as a share of a's outflow to other provinces, and the
    reverse. A tie is kept when it is among the ``strongest`` ties of either
    province, so every province links only to its closest partners. Every round, each province adopts the label with
    the largest total tie weight among its neighbours (its own label counts with
    its strongest tie, which damps oscillation; ties go to the smallest label),
    until no label changes. Provinces without strong ties
    are their own community. Also reports each community's size.
    """
    spark = pair_totals.sparkSession
    pair_totals = stored(pair_totals.select("start_id", "end_id", "n_crisis"))
    moves = pair_totals.where((F.col("start_id") != F.col("end_id")) & (F.col("n_crisis") > 0)).select(
        "start_id", "end_id", F.col("n_crisis").cast("double").alias("flow")
    )
    out_total = moves.groupBy("start_id").agg(F.sum("flow").alias("_out"))
    shares = moves.join(out_total, "start_id").select(
        "start_id", "end_id", (F.col("flow") / F.col("_out")).alias("share")
    )
    fwd = shares.select(F.col("start_id").alias("a"), F.col("end_id").alias("b"), F.col("share").alias("s_ab"))
    rev = shares.select(F.col("end_id").alias("a"), F.col("start_id").alias("b"), F.col("share").alias("s_ba"))
    ties = fwd.join(rev, ["a", "b"]).select("a", "b", F.least("s_ab", "s_ba").alias("w"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.col("w").desc(), F.col("b")))
    top = ties.select("a", "b", "w", rank.alias("_r")).where(F.col("_r") <= strongest)
    kept = top.select("a", "b").unionByName(top.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = stored(ties.join(kept, ["a", "b"], "left_semi"))
    self_w = edges.groupBy("a").agg(F.max("w").alias("w")).select(F.col("a"), F.col("a").alias("b"), "w")
    with_self = stored(edges.unionByName(self_w))
    nodes = _nodes(pair_totals)
    labels = stored(nodes.select(F.col("id").alias("province_id"), F.col("id").alias("community")))
    for _ in range(max_iter):
        votes = labels.withColumnRenamed("province_id", "b").join(with_self, "b").select(
            F.col("a").alias("province_id"), F.col("community"), F.col("w")
        )
        scored = votes.groupBy("province_id", "community").agg(F.sum("w").alias("score"))
        best = scored.groupBy("province_id").agg(
            F.min_by("community", F.struct(-F.col("score"), F.col("community"))).alias("_best")
        )
        new = stored(
            labels.join(best, "province_id", "left").select(
                "province_id", F.coalesce("_best", "community").alias("community")
            )
        )
        changed = new.join(labels.withColumnRenamed("community", "_old"), "province_id").where(
            F.col("community") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise NotConverged(f"communities still changed after {max_iter} rounds")
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select("province_id", "community", "community_size")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{movement_total_probabilities}`` and
# ``{movement_prov_totalday}`` are filled with the upstream relations.
# ---------------------------------------------------------------------------
def k_step_reach_sql(k: int = 7) -> str:
    """Q^k by k chained products, each summed per (start, end)."""
    steps = ["m1 AS (SELECT start_id, end_id, p FROM q)"]
    for i in range(2, k + 1):
        steps.append(
            f"m{i} AS (SELECT a.start_id, b.end_id, SUM(a.p * b.p) AS p FROM m{i - 1} a "
            f"JOIN q b ON b.start_id = a.end_id GROUP BY 1, 2 HAVING SUM(a.p * b.p) > 0)"
        )
    return (
        "WITH t AS ({movement_total_probabilities}),\n"
        "pos AS (SELECT start_id, end_id, coalesce(n_crisis_prob, 0.0) AS p FROM t WHERE coalesce(n_crisis_prob, 0.0) > 0),\n"
        "nodes AS (SELECT start_id AS id FROM t UNION SELECT end_id FROM t),\n"
        "q AS (SELECT * FROM pos UNION ALL SELECT id, id, 1.0 FROM nodes WHERE id NOT IN (SELECT start_id FROM pos)),\n"
        + ",\n".join(steps)
        + f"\nSELECT start_id, end_id, p AS prob FROM m{k}"
    )


MOBILITY_K_STEP_REACH_SQL = k_step_reach_sql(7)

OD_CONNECTED_COMPONENTS_DAILY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT date, start_id AS a, end_id AS b FROM ({movement_prov_totalday})
  WHERE start_id <> end_id AND n_crisis > 0
  UNION SELECT date, end_id, start_id FROM ({movement_prov_totalday}) WHERE start_id <> end_id AND n_crisis > 0),
r(date, src, dst) AS (
  SELECT DISTINCT date, a, a FROM e
  UNION SELECT r.date, r.src, e.b FROM r JOIN e ON e.date = r.date AND e.a = r.dst)
SELECT date, src AS province_id, MIN(dst) AS component FROM r GROUP BY 1, 2
"""
