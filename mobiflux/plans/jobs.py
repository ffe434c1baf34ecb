"""Jobs: one function per published relation or report, reading stored raw tables.

Each job takes a ``SparkSession`` and the folder holding the stored raw tables
(``movement_rows``, ``population_rows``, ``tile_movement_rows``,
``tile_population_rows``, ``colocation_rows``, ``health_rows``, ``raw_files``,
``province_crosswalk``, ``health_key_list``, one Parquet dataset each) and
returns a DataFrame; nothing is collected. Jobs whose relation is a stored table
write it into a warehouse (by default a new folder under the session's
``spark.checkpoint.dir``) as a full refresh and return the stored rows.

The ``*_SQL`` constants state the same results in DuckDB SQL over those raw
tables; the test suite compares the jobs against them.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mobiflux.datasets import (
    COLOCATION,
    MOVEMENT_ADM,
    MOVEMENT_TILE,
    POPULATION_ADM,
    POPULATION_TILE,
    folder_path,
)
from mobiflux.operators import (
    analytics,
    cleaning,
    crosswalk,
    dimensions,
    epidemic,
    graph,
    health,
    hotspots,
    models,
    quality,
    rollups,
    spatial,
    transitions,
)
from mobiflux.functions import parse_slot
from mobiflux.plans.warehouse import Warehouse
from mobiflux.session import scratch_path
from mobiflux.sources import files as file_sources
from mobiflux.sources.keyed import scan_keyed_files as _scan_keyed_files
from mobiflux.sources.keyed import SCAN_KEYED_FILES_SQL
from mobiflux.sources.lookup import lookup_text
from mobiflux.sources.tables import RawTables


log = logging.getLogger(__name__)


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------- typed tables
def movement_adm_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(_raw(spark, folder).lines(MOVEMENT_ADM), MOVEMENT_ADM)


def population_adm_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(_raw(spark, folder).lines(POPULATION_ADM), POPULATION_ADM)


def movement_tile_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(_raw(spark, folder).lines(MOVEMENT_TILE), MOVEMENT_TILE)


def population_tile_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(_raw(spark, folder).lines(POPULATION_TILE), POPULATION_TILE)


def colocation_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(_raw(spark, folder).lines(COLOCATION), COLOCATION)


def health_series_table(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return health.clean_health_series(raw.health_lines(), raw.key_list())


def lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_text(_raw(spark, folder).lookup())


def _ingest(spark, folder, spec, warehouse_root):
    """The stored table after a refresh; without a dataset folder, the old one or else no rows."""
    from mobiflux.plans.refresh import ingest_dataset

    raw = _raw(spark, folder)
    stored, _ = ingest_dataset(_warehouse(spark, warehouse_root), raw, spec.table)
    return stored if stored is not None else cleaning.clean(raw.lines(spec), spec).where("false")


def ingest_movement_adm(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Typed region movement (Italian lines with a crisis count), written as a full refresh."""
    return _ingest(spark, folder, MOVEMENT_ADM, warehouse_root)


def ingest_population_adm(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, POPULATION_ADM, warehouse_root)


def ingest_movement_tile(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, MOVEMENT_TILE, warehouse_root)


def ingest_population_tile(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, POPULATION_TILE, warehouse_root)


def ingest_colocation(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _ingest(spark, folder, COLOCATION, warehouse_root)


def ingest_health_series(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """The four health series of listed keys; missing files are reported, the rest loaded."""
    from mobiflux.plans.refresh import health_table, ingest_health

    wh = _warehouse(spark, warehouse_root)
    stored = [health_table(wh, ind).withColumn("indicator", F.lit(ind)) for ind in ingest_health(wh, _raw(spark, folder))]
    found = reduce(DataFrame.unionByName, stored) if stored else health_series_table(spark, folder).where("false")
    return found.select("indicator", "province", "date_time", "cases")


def load_province_lookup(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """The crosswalk as text, rejected if an alias repeats, written as a full refresh."""
    lookup = lookup_table(spark, folder)
    crosswalk.validate_lookup(lookup)
    return _warehouse(spark, warehouse_root).write_table("province_lookup", lookup)


# ---------------------------------------------------------------- file scans
def scan_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    scan = file_sources.scan_dataset_files(_raw(spark, folder).listing())
    file_sources.warn_on_scan(scan)
    return scan


def scan_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    return file_sources.scan_zip_members(_raw(spark, folder).listing())


def scan_keyed_files(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return _scan_keyed_files(raw.key_list(), raw.listing())


# ---------------------------------------------------------------- crosswalk
def _write_map(spark, folder, name, fn, warehouse_root):
    return _warehouse(spark, warehouse_root).write_table(name, fn(lookup_table(spark, folder)))


def fbid2id(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _write_map(spark, folder, "fbid2id", crosswalk.fbid2id, warehouse_root)


def fbname2id(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _write_map(spark, folder, "fbname2id", crosswalk.fbname2id, warehouse_root)


def issname2id(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _write_map(spark, folder, "issname2id", crosswalk.issname2id, warehouse_root)


def crosswalk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk.crosswalk_violations(lookup_table(spark, folder))


def unmatched_polygon_report(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk.unmatched_polygon_report(
        movement_adm_table(spark, folder), population_adm_table(spark, folder), lookup_table(spark, folder)
    )


# ---------------------------------------------------------------- province tables
def movement_prov_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Province flow per slot, as a plan (not written)."""
    return rollups.movement_prov(movement_adm_table(spark, folder), lookup_table(spark, folder))


def movement_prov(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    from mobiflux.plans.refresh import write_movement_prov

    return write_movement_prov(_warehouse(spark, warehouse_root), movement_prov_frame(spark, folder))


def population_prov(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    pp = rollups.population_prov(population_adm_table(spark, folder), lookup_table(spark, folder))
    return _warehouse(spark, warehouse_root).write_table("population_prov", pp)


def covid_prov_frame(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.covid_prov(health_series_table(spark, folder), lookup_table(spark, folder))


def covid_prov(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return _warehouse(spark, warehouse_root).write_table("covid_prov", covid_prov_frame(spark, folder))


def health_prov_all_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.health_prov_all_indicators(health_series_table(spark, folder), lookup_table(spark, folder))


def colocation_prov(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.colocation_prov(colocation_table(spark, folder), lookup_table(spark, folder))


# ---------------------------------------------------------------- published views
def movement_prov_totalfrom(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_prov_totalfrom(movement_prov_frame(spark, folder))


def movement_prov_totalto(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_prov_totalto(movement_prov_frame(spark, folder))


def movement_prov_totalday(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_prov_totalday(movement_prov_frame(spark, folder))


def movement_prov_totalday_totalfrom(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_prov_totalday_totalfrom(movement_prov_totalday(spark, folder))


def movement_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_pair_totals(movement_prov_frame(spark, folder))


def movement_prov_totalweek(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.movement_prov_totalweek(movement_prov_totalday(spark, folder))


def movement_daily_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.movement_daily_probabilities(movement_prov_totalday(spark, folder))


def movement_total_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.movement_total_probabilities(movement_pair_totals(spark, folder))


def movement_weekra_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.movement_weekra_probabilities(movement_prov_totalday(spark, folder))


def movement_weekly_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.movement_weekly_transition_matrix(movement_prov_totalday(spark, folder))


# ---------------------------------------------------------------- tiles
def movement_tile_rollup(spark: SparkSession, folder: str, level: int = 10) -> DataFrame:
    return rollups.movement_tile_rollup(movement_tile_table(spark, folder), level)


def population_tile_rollup(spark: SparkSession, folder: str, level: int = 10) -> DataFrame:
    return rollups.population_tile_rollup(population_tile_table(spark, folder), level)


def tile_daily_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.tile_daily_probabilities(movement_tile_table(spark, folder))


def approx_distinct_tiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_tiles_daily(population_tile_table(spark, folder))


def tile_pair_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tile_pair_heavy_hitters(movement_tile_table(spark, folder))


def tile_hotspot_days(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.tile_hotspot_days(population_tile_table(spark, folder))


# ---------------------------------------------------------------- dimensions
def ref_adm(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    dim = dimensions.ref_adm(_raw(spark, folder).lines(COLOCATION))
    return _warehouse(spark, warehouse_root).write_table("ref_adm", dim)


def ref_tile(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    dim = dimensions.ref_tile(_raw(spark, folder).lines(POPULATION_TILE))
    return _warehouse(spark, warehouse_root).write_table("ref_tile", dim)


def tile_movement_by_province(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Province flows derived from tile movement, each tile placed in the province of its nearest region.

    Stores each located tile's province as ``tile_province`` and the flows as ``movement_tile_prov``,
    and logs how many movement rows are left out because a tile has no province.
    """
    raw, wh = _raw(spark, folder), _warehouse(spark, warehouse_root)
    regions = spatial.located_regions(dimensions.ref_adm(raw.lines(COLOCATION)), crosswalk.fbid2id(lookup_table(spark, folder)))
    tiles = wh.write_table("tile_province", spatial.nearest_province(dimensions.ref_tile(raw.lines(POPULATION_TILE)), regions))
    seen = Observation(f"tile_rows_{uuid.uuid4().hex[:8]}")
    left_out = F.count_if(F.col("start_id").isNull() | F.col("end_id").isNull())
    resolved = spatial.resolve_tiles(movement_tile_table(spark, folder), tiles)
    resolved = resolved.observe(seen, F.count("*").alias("rows"), left_out.alias("left_out"))
    flows = wh.write_table("movement_tile_prov", spatial.province_flows(resolved))
    log.warning("%d of %d tile movement rows left out: a tile has no province", seen.get["left_out"], seen.get["rows"])
    return flows


# ---------------------------------------------------------------- quality
def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    names = ("movement_rows", "population_rows", "tile_movement_rows", "tile_population_rows", "colocation_rows")
    return quality.duplicate_files({n: raw.read(n) for n in names})


def duplicate_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_raw_lines(_raw(spark, folder).lines(MOVEMENT_ADM))


def ingest_rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_rejects_by_file(_raw(spark, folder).lines(MOVEMENT_ADM))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    loaded = cleaning.loadable(raw.lines(MOVEMENT_ADM), MOVEMENT_ADM).select(
        "source_path", "source_member", parse_slot("date_time").alias("date_time")
    )
    return quality.late_arrivals_by_day(loaded, raw.listing())


def health_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_series_gaps(health_series_table(spark, folder))


# ---------------------------------------------------------------- analytics
def movement_net_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.movement_net_flow_daily(movement_prov_totalday(spark, folder))


def self_loop_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.self_loop_share_daily(movement_prov_totalday(spark, folder))


def top_destinations_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_destinations_daily(movement_prov_totalday(spark, folder))


def province_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.province_daily_reach(movement_prov_totalday(spark, folder))


def outflow_change_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.outflow_change_ratio(movement_prov_totalday_totalfrom(spark, folder))


def covid_mobility_panel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.covid_mobility_panel(covid_prov_frame(spark, folder), movement_prov_totalday_totalfrom(spark, folder))


def imported_case_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.imported_case_pressure(movement_daily_probabilities(spark, folder), covid_prov_frame(spark, folder))


def covid_prov_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return health.covid_prov_weekly_growth(covid_prov_frame(spark, folder))


def epidemic_lead_lag(spark: SparkSession, folder: str, max_lag: int = epidemic.MAX_LAG) -> DataFrame:
    """For every pair of provinces, which one's positives run ahead of the other's, and by how many days."""
    return epidemic.epidemic_lead_lag(covid_prov_frame(spark, folder), max_lag)


def province_exposure_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly exposure of each province to others' positives through co-location."""
    return epidemic.province_exposure_index(colocation_prov(spark, folder), covid_prov_frame(spark, folder))


def lagged_mobility_case_correlation(spark: SparkSession, folder: str, lag_days: int = 14) -> DataFrame:
    return analytics.lagged_mobility_case_correlation(
        movement_prov_totalday_totalfrom(spark, folder), covid_prov_frame(spark, folder), lag_days
    )


def outflow_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.outflow_anomalies(movement_prov_totalday_totalfrom(spark, folder))


def approx_outflow_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_outflow_quantiles(movement_prov_totalday_totalfrom(spark, folder))


def movement_prov_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.movement_prov_monthly_summary(movement_prov_totalday(spark, folder))


def colocation_weekly_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.colocation_weekly_probabilities(colocation_prov(spark, folder))


# ---------------------------------------------------------------- network and models
def province_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.province_pagerank(movement_pair_totals(spark, folder))


def mobility_k_step_reach(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    return graph.mobility_k_step_reach(movement_total_probabilities(spark, folder), k)


def od_connected_components_daily(spark: SparkSession, folder: str) -> DataFrame:
    return graph.od_connected_components_daily(movement_prov_totalday(spark, folder))


def flow_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.flow_communities(movement_pair_totals(spark, folder))


def gravity_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    lookup = lookup_table(spark, folder)
    pp = rollups.population_prov(population_adm_table(spark, folder), lookup)
    dim = dimensions.ref_adm(raw.lines(COLOCATION))
    return models.gravity_model_fit(movement_pair_totals(spark, folder), pp, dim, crosswalk.fbid2id(lookup))


def cases_forecast_from_mobility(spark: SparkSession, folder: str) -> DataFrame:
    return models.cases_forecast_from_mobility(
        covid_prov_frame(spark, folder), movement_prov_totalday(spark, folder), transitions.movement_daily_probabilities
    )


# ---------------------------------------------------------------- whole plans
def load_raw_extracts(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    from mobiflux.plans import refresh

    return refresh.load_raw_extracts(spark, _raw(spark, folder), warehouse_root or scratch_path(spark, "warehouse"))


def load_deduplicated_extracts(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """All five datasets with resent copies of files set aside; one row per read file."""
    from mobiflux.plans import refresh

    return refresh.load_deduplicated_extracts(spark, _raw(spark, folder), warehouse_root or scratch_path(spark, "warehouse"))


def rebuild_warehouse(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    from mobiflux.plans import refresh

    return refresh.rebuild_warehouse(spark, _raw(spark, folder), warehouse_root or scratch_path(spark, "warehouse"))


# ============================================================================
# Reference SQL (DuckDB) over the stored raw tables, composed from the
# operators' SQL. Each constant states what the job of the same name returns.
# ============================================================================
FBID2ID_SQL = crosswalk.FBID2ID_SQL
FBNAME2ID_SQL = crosswalk.FBNAME2ID_SQL
ISSNAME2ID_SQL = crosswalk.ISSNAME2ID_SQL
CROSSWALK_VIOLATIONS_SQL = crosswalk.CROSSWALK_VIOLATIONS_SQL
LOAD_PROVINCE_LOOKUP_SQL = "SELECT fb_province_id, fb_province_name, iss_province_name, province_id FROM province_crosswalk"

INGEST_MOVEMENT_ADM_SQL = cleaning.MOVEMENT_ADM_SQL
INGEST_POPULATION_ADM_SQL = cleaning.POPULATION_ADM_SQL
INGEST_MOVEMENT_TILE_SQL = cleaning.MOVEMENT_TILE_SQL
INGEST_POPULATION_TILE_SQL = cleaning.POPULATION_TILE_SQL
INGEST_COLOCATION_SQL = cleaning.COLOCATION_SQL
INGEST_HEALTH_SERIES_SQL = health.HEALTH_SERIES_SQL

SCAN_DATASET_FILES_SQL = file_sources.SCAN_DATASET_FILES_SQL
SCAN_ZIP_MEMBERS_SQL = file_sources.SCAN_ZIP_MEMBERS_SQL
SCAN_KEYED_FILES_SQL = SCAN_KEYED_FILES_SQL

_SOURCES = {
    "movement_adm": cleaning.MOVEMENT_ADM_SQL,
    "population_adm": cleaning.POPULATION_ADM_SQL,
    "movement_tile": cleaning.MOVEMENT_TILE_SQL,
    "population_tile": cleaning.POPULATION_TILE_SQL,
    "colocation": cleaning.COLOCATION_SQL,
    "health_series": health.HEALTH_SERIES_SQL,
    "fbid2id": crosswalk.FBID2ID_SQL,
    "fbname2id": crosswalk.FBNAME2ID_SQL,
    "issname2id": crosswalk.ISSNAME2ID_SQL,
}
MOVEMENT_PROV_SQL = rollups.MOVEMENT_PROV_SQL.format(**_SOURCES)
COVID_PROV_SQL = rollups.COVID_PROV_SQL.format(**_SOURCES)
HEALTH_PROV_ALL_INDICATORS_SQL = rollups.HEALTH_PROV_ALL_INDICATORS_SQL.format(**_SOURCES)
COLOCATION_PROV_SQL = rollups.COLOCATION_PROV_SQL.format(**_SOURCES)
COLOCATION_WEEKLY_PROBABILITIES_SQL = analytics.COLOCATION_WEEKLY_PROBABILITIES_SQL.format(
    colocation_prov=COLOCATION_PROV_SQL
)
_SOURCES["movement_prov"] = MOVEMENT_PROV_SQL
_SOURCES["covid_prov"] = COVID_PROV_SQL
MOVEMENT_PROV_TOTALFROM_SQL = rollups.MOVEMENT_PROV_TOTALFROM_SQL.format(**_SOURCES)
MOVEMENT_PROV_TOTALTO_SQL = rollups.MOVEMENT_PROV_TOTALTO_SQL.format(**_SOURCES)
MOVEMENT_PROV_TOTALDAY_SQL = rollups.MOVEMENT_PROV_TOTALDAY_SQL.format(**_SOURCES)
MOVEMENT_PAIR_TOTALS_SQL = rollups.MOVEMENT_PAIR_TOTALS_SQL.format(**_SOURCES)
_SOURCES["movement_prov_totalday"] = MOVEMENT_PROV_TOTALDAY_SQL
_SOURCES["movement_pair_totals"] = MOVEMENT_PAIR_TOTALS_SQL
MOVEMENT_PROV_TOTALDAY_TOTALFROM_SQL = rollups.MOVEMENT_PROV_TOTALDAY_TOTALFROM_SQL.format(**_SOURCES)
_SOURCES["movement_prov_totalday_totalfrom"] = MOVEMENT_PROV_TOTALDAY_TOTALFROM_SQL
MOVEMENT_PROV_TOTALWEEK_SQL = rollups.MOVEMENT_PROV_TOTALWEEK_SQL.format(**_SOURCES)
MOVEMENT_PROV_MONTHLY_SUMMARY_SQL = analytics.MOVEMENT_PROV_MONTHLY_SUMMARY_SQL.format(**_SOURCES)
MOVEMENT_DAILY_PROBABILITIES_SQL = transitions.MOVEMENT_DAILY_PROBABILITIES_SQL.format(**_SOURCES)
_SOURCES["movement_daily_probabilities"] = MOVEMENT_DAILY_PROBABILITIES_SQL
MOVEMENT_TOTAL_PROBABILITIES_SQL = transitions.MOVEMENT_TOTAL_PROBABILITIES_SQL.format(**_SOURCES)
MOVEMENT_WEEKRA_PROBABILITIES_SQL = transitions.MOVEMENT_WEEKRA_PROBABILITIES_SQL.format(**_SOURCES)
MOVEMENT_WEEKLY_TRANSITION_MATRIX_SQL = transitions.MOVEMENT_WEEKLY_TRANSITION_MATRIX_SQL.format(**_SOURCES)
TILE_DAILY_PROBABILITIES_SQL = transitions.TILE_DAILY_PROBABILITIES_SQL.format(**_SOURCES)
MOBILITY_K_STEP_REACH_SQL = graph.MOBILITY_K_STEP_REACH_SQL.format(
    movement_total_probabilities=MOVEMENT_TOTAL_PROBABILITIES_SQL
)
OD_CONNECTED_COMPONENTS_DAILY_SQL = graph.OD_CONNECTED_COMPONENTS_DAILY_SQL.format(**_SOURCES)
MOVEMENT_TILE_ROLLUP_SQL = rollups.MOVEMENT_TILE_ROLLUP_SQL.format(**_SOURCES)
POPULATION_TILE_ROLLUP_SQL = rollups.POPULATION_TILE_ROLLUP_SQL.format(**_SOURCES)
DISTINCT_TILES_DAILY_SQL = analytics.DISTINCT_TILES_DAILY_SQL.format(**_SOURCES)
TILE_PAIR_HEAVY_HITTERS_SQL = analytics.TILE_PAIR_HEAVY_HITTERS_SQL.format(**_SOURCES)
MOVEMENT_NET_FLOW_DAILY_SQL = analytics.MOVEMENT_NET_FLOW_DAILY_SQL.format(**_SOURCES)
SELF_LOOP_SHARE_DAILY_SQL = analytics.SELF_LOOP_SHARE_DAILY_SQL.format(**_SOURCES)
TOP_DESTINATIONS_DAILY_SQL = analytics.TOP_DESTINATIONS_DAILY_SQL.format(**_SOURCES)
PROVINCE_DAILY_REACH_SQL = analytics.PROVINCE_DAILY_REACH_SQL.format(**_SOURCES)
OUTFLOW_CHANGE_RATIO_SQL = analytics.OUTFLOW_CHANGE_RATIO_SQL.format(**_SOURCES)
COVID_MOBILITY_PANEL_SQL = analytics.COVID_MOBILITY_PANEL_SQL.format(**_SOURCES)
IMPORTED_CASE_PRESSURE_SQL = analytics.IMPORTED_CASE_PRESSURE_SQL.format(**_SOURCES)
LAGGED_MOBILITY_CASE_CORRELATION_SQL = analytics.LAGGED_MOBILITY_CASE_CORRELATION_SQL.format(**_SOURCES)
OUTFLOW_ANOMALIES_SQL = analytics.OUTFLOW_ANOMALIES_SQL.format(**_SOURCES)
COVID_PROV_WEEKLY_GROWTH_SQL = health.COVID_PROV_WEEKLY_GROWTH_SQL.format(**_SOURCES)
HEALTH_SERIES_GAPS_SQL = health.HEALTH_SERIES_GAPS_SQL.format(**_SOURCES)
INGEST_REJECTS_BY_FILE_SQL = quality.INGEST_REJECTS_BY_FILE_SQL
DUPLICATE_RAW_LINES_SQL = quality.DUPLICATE_RAW_LINES_SQL
DUPLICATE_FILES_SQL = quality.DUPLICATE_FILES_SQL
LOAD_DEDUPLICATED_EXTRACTS_SQL = quality.DELIVERED_FILES_SQL
LATE_ARRIVALS_BY_DAY_SQL = quality.LATE_ARRIVALS_BY_DAY_SQL.format(
    movement_filter=cleaning.read_lines_sql(folder_path(MOVEMENT_ADM))
    + " AND country = 'IT' AND n_crisis IS NOT NULL AND n_crisis <> ''"
)
REF_ADM_SQL = dimensions.REF_ADM_SQL_TEMPLATE.format(read_filter=cleaning.read_lines_sql(folder_path(COLOCATION)))
REF_TILE_SQL = dimensions.REF_TILE_SQL_TEMPLATE.format(
    read_filter=cleaning.read_lines_sql(folder_path(POPULATION_TILE))
)
TILE_MOVEMENT_BY_PROVINCE_SQL = spatial.TILE_MOVEMENT_BY_PROVINCE_SQL.format(
    ref_adm=REF_ADM_SQL, ref_tile=REF_TILE_SQL, fbid2id=FBID2ID_SQL, movement_tile=INGEST_MOVEMENT_TILE_SQL
)
TILE_HOTSPOT_DAYS_SQL = hotspots.TILE_HOTSPOT_DAYS_SQL.format(population_tile=INGEST_POPULATION_TILE_SQL)
EPIDEMIC_LEAD_LAG_SQL = epidemic.EPIDEMIC_LEAD_LAG_SQL.format(covid_prov=COVID_PROV_SQL)
PROVINCE_EXPOSURE_INDEX_SQL = epidemic.PROVINCE_EXPOSURE_INDEX_SQL.format(colocation_prov=COLOCATION_PROV_SQL, covid_prov=COVID_PROV_SQL)
UNMATCHED_POLYGON_REPORT_SQL = f"""
SELECT 'movement_start' AS source, start_polygon_id AS value, COUNT(*) AS n_rows FROM ({cleaning.MOVEMENT_ADM_SQL})
WHERE start_polygon_id NOT IN (SELECT fb_province_id FROM ({crosswalk.FBID2ID_SQL})) GROUP BY 1, 2
UNION ALL
SELECT 'movement_end', end_polygon_id, COUNT(*) FROM ({cleaning.MOVEMENT_ADM_SQL})
WHERE end_polygon_id NOT IN (SELECT fb_province_id FROM ({crosswalk.FBID2ID_SQL})) GROUP BY 1, 2
UNION ALL
SELECT 'population_name', polygon_name, COUNT(*) FROM ({cleaning.POPULATION_ADM_SQL})
WHERE polygon_name NOT IN (SELECT fb_province_name FROM ({crosswalk.FBNAME2ID_SQL})) GROUP BY 1, 2
"""


def _counts_sql(rows: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS name, (SELECT COUNT(*) FROM ({sql})) AS n_rows" for name, sql in rows)


_LOADED = [
    ("movement_adm", cleaning.MOVEMENT_ADM_SQL),
    ("population_adm", cleaning.POPULATION_ADM_SQL),
] + [
    (f"iss_{i}", f"SELECT * FROM ({health.HEALTH_SERIES_SQL}) WHERE indicator = '{i}'")
    for i in ("deceduti", "ricoveri", "positivi", "terapia_intensiva")
] + [("province_lookup", LOAD_PROVINCE_LOOKUP_SQL)]
_VIEWS = [
    ("movement_prov_totalfrom", MOVEMENT_PROV_TOTALFROM_SQL),
    ("movement_prov_totalday", MOVEMENT_PROV_TOTALDAY_SQL),
    ("movement_prov_totalday_totalfrom", MOVEMENT_PROV_TOTALDAY_TOTALFROM_SQL),
    ("movement_daily_probabilities", MOVEMENT_DAILY_PROBABILITIES_SQL),
    ("movement_total_probabilities", MOVEMENT_TOTAL_PROBABILITIES_SQL),
    ("movement_weekra_probabilities", MOVEMENT_WEEKRA_PROBABILITIES_SQL),
]
LOAD_RAW_EXTRACTS_SQL = _counts_sql(_LOADED)
OPEN_WAREHOUSE_SQL = _counts_sql(_VIEWS)
