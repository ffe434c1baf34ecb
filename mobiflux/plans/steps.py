"""Step jobs: each stage of loading and resolving on its own, over the stored tables.

The whole-table jobs in :mod:`mobiflux.plans.jobs` chain these stages; running
one stage alone is useful when auditing what a given filter, parse, join or sink
does to the delivered lines. Every job takes a ``SparkSession`` and the folder of
stored raw tables and returns a DataFrame; the ``*_SQL`` constants state the same
rows in DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.datasets import COLOCATION, MOVEMENT_ADM, folder_path
from mobiflux.functions import file_date, is_present, parse_day, parse_slot
from mobiflux.operators import cleaning, crosswalk, rollups, transitions
from mobiflux.operators.cleaning import read_lines_sql
from mobiflux.plans import jobs
from mobiflux.plans.warehouse import Warehouse
from mobiflux.session import scratch_path, sized_broadcast
from mobiflux.sources.keyed import expected_health_files
from mobiflux.sources.tables import RawTables

_MOVE_FIELDS = ["country", "date_time", "start_polygon_id", "end_polygon_id", "n_baseline", "n_crisis"]


def _movement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.read_lines(RawTables(spark, folder).lines(MOVEMENT_ADM), folder_path(MOVEMENT_ADM))


# ---------------------------------------------------------------- reading
def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of loose CSV files in the movement folder, fields bound by name."""
    lines = _movement_lines(spark, folder).where(F.col("source_member").isNull())
    return lines.select("source_path", "row_no", *_MOVE_FIELDS)


def scan_zip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the readable CSV members of the movement folder's archives."""
    lines = _movement_lines(spark, folder).where(F.col("source_member").isNotNull())
    return lines.select("source_path", "source_member", "row_no", *_MOVE_FIELDS)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Loose and archived lines together, repeats and resent copies kept (a bag)."""
    return _movement_lines(spark, folder).select("source_path", "source_member", "row_no", *_MOVE_FIELDS)


def scan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk as four text columns."""
    return jobs.lookup_table(spark, folder)


# ---------------------------------------------------------------- filters and parses
def filter_country(spark: SparkSession, folder: str, code: str = "IT") -> DataFrame:
    """Read movement lines whose country is exactly ``code``."""
    return union_batches(spark, folder).where(F.col("country") == code)


def filter_non_empty(spark: SparkSession, folder: str, column: str = "n_crisis") -> DataFrame:
    """Read movement lines whose main measure is present (zero stays)."""
    return union_batches(spark, folder).where(is_present(column))


def project_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable movement lines reduced to the typed table's columns, in order, still as text."""
    spec = MOVEMENT_ADM
    return cleaning.loadable(RawTables(spark, folder).lines(spec), spec).select(*[f.raw for f in spec.fields])


def complete_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Slot text of each loadable movement line beside its zone-less timestamp."""
    rows = cleaning.loadable(RawTables(spark, folder).lines(MOVEMENT_ADM), MOVEMENT_ADM)
    return rows.select(F.col("date_time").alias("raw"), parse_slot("date_time").alias("date_time"))


def date_to_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Health date text of each line with a 7-day mean, beside the midnight timestamp."""
    rows = RawTables(spark, folder).health_lines().where(is_present("casi_media7gg"))
    return rows.select(F.col("data").alias("raw"), parse_day("data", "data").alias("date_time"))


def date_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Each read co-location file with the date its name carries (member name for archives)."""
    lines = cleaning.read_lines(RawTables(spark, folder).lines(COLOCATION), folder_path(COLOCATION))
    files = lines.select("source_path", "source_member").distinct()
    return files.select("source_path", "source_member", file_date("source_path", "source_member").alias("date_time"))


def tag_source_key(spark: SparkSession, folder: str) -> DataFrame:
    """Health lines of listed files tagged with the province key and indicator of their file name."""
    raw = RawTables(spark, folder)
    expected = sized_broadcast(expected_health_files(raw.key_list()))
    lines = raw.health_lines()
    return lines.join(expected, lines["source_path"] == expected["path"]).select(
        "source_path", "row_no", F.col("key").alias("province"), "indicator", "data", "casi_media7gg"
    )


def cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable movement lines cast to the typed table's schema."""
    return jobs.movement_adm_table(spark, folder)


# ---------------------------------------------------------------- loaders
def load_population_adm(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.population_adm_table(spark, folder)


def load_movement_adm(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.movement_adm_table(spark, folder)


def load_population_tile(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.population_tile_table(spark, folder)


def load_movement_tile(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.movement_tile_table(spark, folder)


def load_colocation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.colocation_table(spark, folder)


def load_health_series(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.health_series_table(spark, folder)


# ---------------------------------------------------------------- joins
def join_od_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Movement rows with both ends resolved to provinces, before any aggregation."""
    resolved = crosswalk.resolve_od(jobs.movement_adm_table(spark, folder), crosswalk.fbid2id(jobs.lookup_table(spark, folder)))
    return resolved.select("date_time", "start_id", "end_id", "n_crisis", "n_baseline")


def join_region_name(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows resolved to provinces by exact region name."""
    resolved = crosswalk.resolve_names(
        jobs.population_adm_table(spark, folder), crosswalk.fbname2id(jobs.lookup_table(spark, folder))
    )
    return resolved.select(
        "date_time", "province_id", "n_baseline", "n_crisis", "density_baseline", "density_crisis"
    )


def join_health_key(spark: SparkSession, folder: str) -> DataFrame:
    """Positives rows resolved to provinces by exact health key."""
    series = jobs.health_series_table(spark, folder).where(F.col("indicator") == "positivi")
    resolved = crosswalk.resolve_health(series, crosswalk.issname2id(jobs.lookup_table(spark, folder)))
    return resolved.select("province_id", "date_time", "cases")


# ---------------------------------------------------------------- sinks
def sink_typed_load(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Typed movement table written as a full refresh, twice; the stored rows are not doubled."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    typed = jobs.movement_adm_table(spark, folder)
    wh.write_table("movement_adm", typed)
    return wh.write_table("movement_adm", typed)


def sink_replace_table(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """``movement_prov`` replaced by a query result, twice; the stored rows are not doubled."""
    from mobiflux.plans.refresh import write_movement_prov

    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    write_movement_prov(wh, jobs.movement_prov_frame(spark, folder))
    return write_movement_prov(wh, jobs.movement_prov_frame(spark, folder))


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the daily transition matrix as a view (lazily) and read it back by name."""
    daily = rollups.movement_prov_totalday(jobs.movement_prov_frame(spark, folder))
    transitions.movement_daily_probabilities(daily).createOrReplaceTempView("movement_daily_probabilities")
    return spark.table("movement_daily_probabilities")


# ---------------------------------------------------------------- reference SQL
_MOVE_READ = read_lines_sql(folder_path(MOVEMENT_ADM))
_MOVE_COLS = ", ".join(_MOVE_FIELDS)

SCAN_CSV_SQL = f"SELECT source_path, row_no, {_MOVE_COLS} FROM movement_rows WHERE {_MOVE_READ} AND source_member IS NULL"
SCAN_ZIP_CSV_SQL = (
    f"SELECT source_path, source_member, row_no, {_MOVE_COLS} FROM movement_rows "
    f"WHERE {_MOVE_READ} AND source_member IS NOT NULL"
)
UNION_BATCHES_SQL = f"SELECT source_path, source_member, row_no, {_MOVE_COLS} FROM movement_rows WHERE {_MOVE_READ}"
SCAN_LOOKUP_SQL = jobs.LOAD_PROVINCE_LOOKUP_SQL
FILTER_COUNTRY_SQL = f"{UNION_BATCHES_SQL} AND country = 'IT'"
FILTER_NON_EMPTY_SQL = f"{UNION_BATCHES_SQL} AND n_crisis IS NOT NULL AND n_crisis <> ''"
PROJECT_ORDERED_SQL = (
    "SELECT date_time, start_polygon_id, end_polygon_id, n_baseline, n_crisis FROM movement_rows "
    f"WHERE {_MOVE_READ} AND country = 'IT' AND n_crisis IS NOT NULL AND n_crisis <> ''"
)
COMPLETE_TIMESTAMP_SQL = (
    "SELECT date_time AS raw, strptime(date_time, '%Y-%m-%d %H:%M') AS date_time FROM movement_rows "
    f"WHERE {_MOVE_READ} AND country = 'IT' AND n_crisis IS NOT NULL AND n_crisis <> ''"
)
DATE_TO_MIDNIGHT_SQL = (
    "SELECT data AS raw, CAST(strptime(data, '%Y-%m-%d') AS TIMESTAMP) AS date_time FROM health_rows "
    "WHERE casi_media7gg IS NOT NULL AND casi_media7gg <> ''"
)
DATE_FROM_FILENAME_SQL = (
    "SELECT source_path, source_member, CAST(strptime(regexp_extract(regexp_replace(coalesce(source_member, "
    "source_path), '^.*/', ''), '([^_]*)[.]csv$', 1), '%Y-%m-%d') AS TIMESTAMP) AS date_time FROM "
    f"(SELECT DISTINCT source_path, source_member FROM colocation_rows WHERE {read_lines_sql(folder_path(COLOCATION))})"
)
TAG_SOURCE_KEY_SQL = """
WITH keys AS (SELECT DISTINCT unnest(string_split(line, ',')) AS key FROM health_key_list),
ind AS (SELECT unnest(['deceduti', 'ricoveri', 'positivi', 'terapia_intensiva']) AS indicator),
files AS (SELECT key, indicator, 'iss_data/iss_bydate_' || key || '_' || indicator || '.csv' AS path FROM keys, ind)
SELECT h.source_path, h.row_no, f.key AS province, f.indicator, h.data, h.casi_media7gg
FROM health_rows h JOIN files f ON f.path = h.source_path
"""
CAST_TO_SCHEMA_SQL = jobs.INGEST_MOVEMENT_ADM_SQL
LOAD_POPULATION_ADM_SQL = jobs.INGEST_POPULATION_ADM_SQL
LOAD_MOVEMENT_ADM_SQL = jobs.INGEST_MOVEMENT_ADM_SQL
LOAD_POPULATION_TILE_SQL = jobs.INGEST_POPULATION_TILE_SQL
LOAD_MOVEMENT_TILE_SQL = jobs.INGEST_MOVEMENT_TILE_SQL
LOAD_COLOCATION_SQL = jobs.INGEST_COLOCATION_SQL
LOAD_HEALTH_SERIES_SQL = jobs.INGEST_HEALTH_SERIES_SQL
JOIN_HEALTH_KEY_SQL = f"""
SELECT k.province_id, s.date_time, s.cases
FROM ({jobs.INGEST_HEALTH_SERIES_SQL}) s JOIN ({jobs.ISSNAME2ID_SQL}) k ON k.iss_province_name = s.province
WHERE s.indicator = 'positivi'
"""
SINK_TYPED_LOAD_SQL = jobs.INGEST_MOVEMENT_ADM_SQL
SINK_REPLACE_TABLE_SQL = jobs.MOVEMENT_PROV_SQL
PUBLISH_VIEW_SQL = jobs.MOVEMENT_DAILY_PROBABILITIES_SQL
