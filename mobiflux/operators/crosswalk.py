"""Province crosswalk: alias expansion, resolution joins and validation.

The crosswalk has one row per province code with three independent,
pipe-separated alias lists: mobility region ids, mobility region names and
health-series keys. Each list is exploded on its own (never zipped with the
others) into a two-column map, then the facts join the map with exact string
equality. The maps are bounded by the crosswalk, so they are broadcast after a
size check and the fact side is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.datasets import LOOKUP_ALIAS_COLUMNS, LOOKUP_COLUMNS
from mobiflux.functions import split_aliases
from mobiflux.session import sized_broadcast


def alias_map(lookup: DataFrame, list_column: str) -> DataFrame:
    """One row per alias piece of ``list_column``, paired with its province code.

    Pieces are neither trimmed, case-folded nor de-duplicated.
    """
    return lookup.select(F.explode(split_aliases(list_column)).alias(list_column), F.col("province_id"))


def fbid2id(lookup: DataFrame) -> DataFrame:
    return alias_map(lookup, "fb_province_id")


def fbname2id(lookup: DataFrame) -> DataFrame:
    return alias_map(lookup, "fb_province_name")


def issname2id(lookup: DataFrame) -> DataFrame:
    return alias_map(lookup, "iss_province_name")


def resolve_od(movement: DataFrame, id_map: DataFrame) -> DataFrame:
    """Both ends of each movement row mapped to province codes; unmatched rows vanish."""
    m = sized_broadcast(id_map)
    starts = m.select(F.col("fb_province_id").alias("_start_alias"), F.col("province_id").alias("start_id"))
    ends = m.select(F.col("fb_province_id").alias("_end_alias"), F.col("province_id").alias("end_id"))
    return (
        movement.join(starts, movement["start_polygon_id"] == starts["_start_alias"], "inner")
        .join(ends, movement["end_polygon_id"] == ends["_end_alias"], "inner")
        .drop("_start_alias", "_end_alias")
    )


def resolve_names(population: DataFrame, name_map: DataFrame) -> DataFrame:
    """Population rows resolved by exact region name (case, spaces and Unicode form matter)."""
    m = sized_broadcast(name_map).withColumnRenamed("fb_province_name", "_name_alias")
    return population.join(m, population["polygon_name"] == m["_name_alias"], "inner").drop("_name_alias")


def resolve_health(series: DataFrame, key_map: DataFrame) -> DataFrame:
    """Health rows resolved by exact health-series key."""
    m = sized_broadcast(key_map).withColumnRenamed("iss_province_name", "_key_alias")
    return series.join(m, series["province"] == m["_key_alias"], "inner").drop("_key_alias")


def resolve_pairs(colocation: DataFrame, id_map: DataFrame) -> DataFrame:
    """Co-location rows with both polygon ids mapped to province codes."""
    m = sized_broadcast(id_map)
    p1 = m.select(F.col("fb_province_id").alias("_a1"), F.col("province_id").alias("province1_id"))
    p2 = m.select(F.col("fb_province_id").alias("_a2"), F.col("province_id").alias("province2_id"))
    return (
        colocation.join(p1, colocation["polygon1_id"] == p1["_a1"], "inner")
        .join(p2, colocation["polygon2_id"] == p2["_a2"], "inner")
        .drop("_a1", "_a2")
    )


def crosswalk_violations(lookup: DataFrame, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> DataFrame:
    """Aliases (and codes) occurring more than once within their column.

    Alias lists are split on '|'; ``province_id`` is taken whole. An empty result
    means joins through the crosswalk cannot multiply rows.
    """
    stacks = []
    for c in columns:
        values = split_aliases(c) if c in LOOKUP_ALIAS_COLUMNS else F.array(F.col(c))
        stacks.append(lookup.select(F.lit(c).alias("list_column"), F.explode(values).alias("value")))
    stacked = stacks[0]
    for s in stacks[1:]:
        stacked = stacked.unionByName(s)
    return stacked.groupBy("list_column", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


class CrosswalkError(ValueError):
    pass


def validate_lookup(lookup: DataFrame) -> None:
    """Reject a crosswalk whose alias lists repeat an alias; the message names them."""
    bad = crosswalk_violations(lookup, LOOKUP_ALIAS_COLUMNS).orderBy("list_column", "value").collect()
    if bad:
        listed = ", ".join(f"{r['list_column']}='{r['value']}' x{r['n']}" for r in bad)
        raise CrosswalkError(f"crosswalk repeats aliases: {listed}")


def unmatched_polygon_report(movement_adm: DataFrame, population_adm: DataFrame, lookup: DataFrame) -> DataFrame:
    """Region ids and names of loaded rows that match no crosswalk alias, with row counts.

    Each value is counted before the anti-join, so only distinct values meet the
    (broadcast) alias set.
    """
    ids = sized_broadcast(fbid2id(lookup).select(F.col("fb_province_id").alias("value")).distinct())
    names = sized_broadcast(fbname2id(lookup).select(F.col("fb_province_name").alias("value")).distinct())

    ends = F.explode(
        F.array(
            F.struct(F.lit("movement_start").alias("source"), F.col("start_polygon_id").alias("value")),
            F.struct(F.lit("movement_end").alias("source"), F.col("end_polygon_id").alias("value")),
        )
    )
    # Both ends of a movement row come from one scan; values are counted before the anti-join.
    moving = (
        movement_adm.select(ends.alias("_e"))
        .groupBy(F.col("_e.source").alias("source"), F.col("_e.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(ids, "value", "left_anti")
    )
    named = (
        population_adm.groupBy(F.col("polygon_name").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(names, "value", "left_anti")
        .select(F.lit("population_name").alias("source"), "value", "n_rows")
    )
    return moving.select("source", "value", "n_rows").unionByName(named)


# Reference SQL (DuckDB) over the stored crosswalk table.
FBID2ID_SQL = (
    "SELECT unnest(string_split(fb_province_id, '|')) AS fb_province_id, province_id FROM province_crosswalk"
)
FBNAME2ID_SQL = (
    "SELECT unnest(string_split(fb_province_name, '|')) AS fb_province_name, province_id FROM province_crosswalk"
)
ISSNAME2ID_SQL = (
    "SELECT unnest(string_split(iss_province_name, '|')) AS iss_province_name, province_id FROM province_crosswalk"
)
CROSSWALK_VIOLATIONS_SQL = """
SELECT list_column, value, count(*) AS n FROM (
  SELECT 'fb_province_id' AS list_column, unnest(string_split(fb_province_id, '|')) AS value FROM province_crosswalk
  UNION ALL SELECT 'fb_province_name', unnest(string_split(fb_province_name, '|')) FROM province_crosswalk
  UNION ALL SELECT 'iss_province_name', unnest(string_split(iss_province_name, '|')) FROM province_crosswalk
  UNION ALL SELECT 'province_id', province_id FROM province_crosswalk
) GROUP BY list_column, value HAVING count(*) >= 2
"""
