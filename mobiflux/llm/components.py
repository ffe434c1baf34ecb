"""Links between members of shared buckets, and connected components of them, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflux.session import discard, stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Union-find on a table: every id takes the smallest name among its neighbours
    and follows that name to its own, until nothing changes. Groups around a
    centre take two steps, long chains about as many as their length has digits.
    """
    pairs = links.select("a", "b").where("a <> b")
    ends = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    names = stored(ends.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "names")
    before = names
    while True:
        near = ends.join(names.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        above = names.select(F.col("id").alias("component"), F.col("component").alias("above"))
        step = names.join(near, "id").join(above, "component")
        least = F.least("component", "near", "above")
        found = stored(step.select("id", least.alias("component"), (least != F.col("component")).alias("moved")), "names")
        discard(before)
        names, before = found.select("id", "component"), found
        if found.where("moved").isEmpty():
            discard(ends)
            return names


Side = Callable[[str], Column]

# One member in so many is met by all others of its buckets, first few and at last everyone.
SHARES = (16, 1)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (id, group) after joining those that the links (a, b) connect; only group names are followed."""
    name = lambda end: groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
    between = links.join(name("a"), "a").join(name("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    names = components(between).withColumnRenamed("id", "group")
    return groups.join(names, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The merged groups, stored in place of the former ones."""
    merged = stored(_merged(groups, links), "groups")
    discard(groups)
    return merged


def connect(
    index: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    fits: Callable[[Side, Side], Column],
    may_link: Callable[[Side, Side], Column] | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """(id, group) for all ids: the smallest id that verified pairs within buckets connect each with.

    ``index`` has a row (bucket, id, ...) per membership; ``verify`` keeps the
    pairs (a, b) that really link; ``fits`` and ``may_link`` rule out pairs by the
    index's further columns, the latter only where every shared bucket is looked at;
    it can also use the columns of ``details`` (id, ...), too wide for the index.

    First each member meets one other of its buckets, another one each time, for as
    long as that finds many links: large groups of copies collapse in a few rounds.
    The first to be met is the one in the largest buckets, as the text that others are copies of is
    closer to each than they are to one another.
    Then members meet a fixed share of their buckets, and at last all others that are still in another group
    and pass the filters. So no link is missed, and a text that could link with thousands of copies
    joins them by a few links instead of all.
    """
    crowds = index.groupBy("bucket").agg(F.count("*").alias("crowd"))
    crowds = index.select("bucket", "id").join(crowds, "bucket").groupBy("id").agg(F.sum("crowd").alias("crowd"))
    groups = stored(crowds.withColumn("group", F.col("id")), "groups")
    rest = [c for c in index.columns if c != "bucket"]
    turn, most = 0, 0
    while True:
        turn += 1
        members = index.join(groups, "id")
        first = -F.col("crowd") if turn == 1 else F.xxhash64("id", F.lit(turn))
        head = F.struct(first.alias("order"), *rest, "group")
        heads = members.groupBy("bucket").agg(F.min(head).alias("head"))
        other = (F.col("head.group") != F.col("group")) & fits(lambda c: F.col(f"head.{c}"), F.col)
        tried = members.join(heads, "bucket").where(other).groupBy(F.col("id").alias("a")).agg(F.min("head").alias("head"))
        found = stored(verify(tried.select("a", F.col("head.id").alias("b"))), "links")
        n_found = found.count()
        if n_found:
            groups = _joined(groups, found)
        discard(found)
        most = max(most, n_found)
        if n_found <= most // 10:
            break
    for share in SHARES:
        members = index.join(groups, "id")
        split = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        members = members.join(split.select("bucket"), "bucket")
        members = stored(members.join(details, "id") if details else members, "members")
        a, b = members.alias("a"), members.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).alias("b")
        left, right = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
        apart = (left("bucket") == right("bucket")) & (left("group") != right("group"))
        once = left("id") < right("id") if share == 1 else F.lit(True)
        pairs = a.join(b, apart & once & fits(left, right) & (may_link or fits)(left, right))
        found = stored(verify(pairs.select(left("id").alias("a"), right("id").alias("b")).distinct()), "links")
        if not found.isEmpty():
            groups = _joined(groups, found)
        discard(members, found)
    return groups
