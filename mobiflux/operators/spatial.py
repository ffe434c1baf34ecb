"""Map tiles placed in provinces by their nearest region, and movement between tiles summed over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.functions import rounded_sum
from mobiflux.operators.models import haversine_km
from mobiflux.session import sized_broadcast

# No point of a cell of one degree is further from its centre than half a degree each way, in all one.
CELL_REACH_KM = 111.2


def located_regions(ref_adm: DataFrame, fbid2id: DataFrame) -> DataFrame:
    """(polygon_id, province_id, latitude, longitude) of the regions with a province and a location."""
    known = ref_adm.join(sized_broadcast(fbid2id), F.col("polygon_id") == F.col("fb_province_id"))
    return known.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "polygon_id", "province_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    )


def nearest_province(tiles: DataFrame, regions: DataFrame) -> DataFrame:
    """(quadkey, province_id) of every located tile: the province of the region at the smallest great-circle distance.

    Ties go to the smallest polygon_id. Regions are few, at most as many as the crosswalk
    has ids. They are looked up by cells of one degree: the region nearest to a tile lies at most two
    cell reaches further from the cell's centre than the region nearest to the centre,
    so a tile is compared with its cell's few candidates only.
    """
    struct = lambda *values: F.struct(*(F.lit(v).alias(n) for v, n in zip(values, ("polygon_id", "province_id", "lat", "lon"), strict=True)))
    everywhere = F.array(*(struct(*r) for r in regions.distinct().collect()))  # bounded by the crosswalk
    placed = tiles.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "quadkey", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )
    placed = placed.withColumns({"cell_lat": F.floor("lat"), "cell_lon": F.floor("lon")})
    centre = lambda r: haversine_km(F.col("cell_lat") + 0.5, F.col("cell_lon") + 0.5, r["lat"], r["lon"])
    cells = placed.select("cell_lat", "cell_lon").distinct().withColumn("least", F.array_min(F.transform(everywhere, centre)))
    cells = cells.withColumn("near", F.filter(everywhere, lambda r: centre(r) <= F.col("least") + 2 * CELL_REACH_KM)).drop("least")
    distance = lambda r: haversine_km(F.col("lat"), F.col("lon"), r["lat"], r["lon"]).alias("km")
    best = F.array_min(F.transform("near", lambda r: F.struct(distance(r), r["polygon_id"], r["province_id"].alias("province_id"))))
    found = placed.join(sized_broadcast(cells), ["cell_lat", "cell_lon"])
    return found.select("quadkey", best["province_id"].alias("province_id")).where("province_id IS NOT NULL")


def resolve_tiles(movement_tile: DataFrame, tile_province: DataFrame) -> DataFrame:
    """Tile movement with start_id and end_id, the provinces of both tiles; NULL for a tile without one."""
    side = lambda end: sized_broadcast(
        tile_province.select(F.col("quadkey").alias(f"{end}_quadkey"), F.col("province_id").alias(f"{end}_id"))
    )
    return movement_tile.join(side("start"), "start_quadkey", "left").join(side("end"), "end_quadkey", "left")


def province_flows(resolved: DataFrame) -> DataFrame:
    """Movement per slot and pair of provinces, rounded once after summing; rows without a province on either side are left out."""
    both = resolved.where("start_id IS NOT NULL AND end_id IS NOT NULL")
    return both.groupBy("date_time", "start_id", "end_id").agg(
        rounded_sum("n_crisis").alias("n_crisis"), rounded_sum("n_baseline").alias("n_baseline")
    )


TILE_MOVEMENT_BY_PROVINCE_SQL = """
WITH regions AS (SELECT polygon_id, province_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
  FROM ({ref_adm}) JOIN ({fbid2id}) ON fb_province_id = polygon_id WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
tiles AS (SELECT quadkey, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon FROM ({ref_tile})),
apart AS (SELECT quadkey, polygon_id, province_id,
    2 * asin(sqrt(sin((r.lat - t.lat) / 2) ** 2 + cos(t.lat) * cos(r.lat) * sin((r.lon - t.lon) / 2) ** 2)) AS distance
  FROM tiles t, regions r WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL),
placed AS (SELECT quadkey, province_id FROM apart
  QUALIFY row_number() OVER (PARTITION BY quadkey ORDER BY distance, polygon_id, province_id) = 1)
SELECT date_time, s.province_id AS start_id, e.province_id AS end_id,
       round_even(SUM(n_crisis::DOUBLE), 0)::INTEGER AS n_crisis, round_even(SUM(n_baseline::DOUBLE), 0)::INTEGER AS n_baseline
FROM ({movement_tile}) JOIN placed s ON s.quadkey = start_quadkey JOIN placed e ON e.quadkey = end_quadkey
GROUP BY ALL
"""
