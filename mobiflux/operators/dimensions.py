"""Dimension tables: one location per region id or map tile, from its first line.

"First" is a total order over lines: source path, then member (a loose file's
NULL member first), then row number. Each key takes all its attributes from its
single first line. Lines are first combined by hashing to one row per key, file
and attribute values; only that much smaller result is compared in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.datasets import COLOCATION, DEFAULT_ROOT, POPULATION_TILE, folder_path
from mobiflux.functions import parse_float
from mobiflux.operators.cleaning import read_lines


def line_order():
    """Sort key of a line: path, then member with a loose file's NULL first, then row number."""
    return F.struct(
        F.col("source_path"),
        F.col("source_member").isNotNull().alias("_has_member"),
        F.col("source_member"),
        F.col("row_no"),
    )


def first_per_key(lines: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """For each ``key`` the raw ``attrs`` of its first line (output name -> raw field)."""
    seen = lines.groupBy(key, "source_path", "source_member", *attrs.values()).agg(F.min("row_no").alias("row_no"))
    picked = F.min_by(F.struct(*[F.col(src).alias(out) for out, src in attrs.items()]), line_order())
    return seen.groupBy(key).agg(picked.alias("_first")).select(key, *[f"_first.{out}" for out in attrs])


def ref_adm(colocation_lines: DataFrame, country: str = "IT", root: str | None = DEFAULT_ROOT) -> DataFrame:
    """Region dimension from co-location lines: name and location of each ``polygon1_id``.

    An empty link value does not remove a line here.
    """
    lines = read_lines(colocation_lines, folder_path(COLOCATION, root) if root is not None else None)
    lines = lines.where(F.col("country") == country)
    first = first_per_key(
        lines, "polygon1_id", {"polygon_name": "polygon1_name", "lat": "latitude_1", "lon": "longitude_1"}
    )
    return first.select(
        F.col("polygon1_id").alias("polygon_id"),
        "polygon_name",
        parse_float("lat", "latitude_1").alias("latitude"),
        parse_float("lon", "longitude_1").alias("longitude"),
    )


def ref_tile(tile_population_lines: DataFrame, country: str = "IT", root: str | None = DEFAULT_ROOT) -> DataFrame:
    """Tile dimension: latitude and longitude of each quadkey from its first line."""
    lines = read_lines(tile_population_lines, folder_path(POPULATION_TILE, root) if root is not None else None)
    lines = lines.where(F.col("country") == country)
    first = first_per_key(lines, "quadkey", {"lat": "lat", "lon": "lon"})
    return first.select(
        "quadkey",
        parse_float("lat", "lat").alias("latitude"),
        parse_float("lon", "lon").alias("longitude"),
    )


def _first_sql(table: str, key: str, cols: str, folder_filter: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
           ORDER BY source_path, source_member NULLS FIRST, row_no) AS rn
  FROM {table} WHERE {folder_filter} AND country = 'IT') WHERE rn = 1
"""


REF_ADM_SQL_TEMPLATE = _first_sql(
    "colocation_rows",
    "polygon1_id",
    "polygon1_id AS polygon_id, polygon1_name AS polygon_name, CAST(NULLIF(latitude_1, '') AS FLOAT) AS latitude, "
    "CAST(NULLIF(longitude_1, '') AS FLOAT) AS longitude",
    "{read_filter}",
)
REF_TILE_SQL_TEMPLATE = _first_sql(
    "tile_population_rows",
    "quadkey",
    "quadkey, CAST(NULLIF(lat, '') AS FLOAT) AS latitude, CAST(NULLIF(lon, '') AS FLOAT) AS longitude",
    "{read_filter}",
)
