"""End-to-end refresh plans over a :class:`~mobiflux.plans.warehouse.Warehouse`.

* :func:`load_raw_extracts` - cleaning: every enabled dataset, the health series
  and the crosswalk into typed tables.
* :func:`prepare_province_tables` - crosswalk maps, the three province tables and
  the six published views over the stored ``movement_prov``.
* :func:`load_deduplicated_extracts` - all datasets with resent files counted once.
* :func:`rebuild_warehouse` - both, end to end.
* :func:`open_warehouse` - re-register the views over stored tables.
* :func:`incremental_refresh_movement_prov` - merge files that arrived after a
  cutoff into the stored ``movement_prov`` by rewriting only the touched months.

Each returns a small report DataFrame (relation name, kind, row count).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.datasets import BY_TABLE, DEFAULT_ENABLED, DEFAULT_ROOT, HEALTH_INDICATORS, MOVEMENT_ADM, folder_path
from mobiflux.functions import month_of
from mobiflux.operators import cleaning, crosswalk, quality, rollups, transitions
from mobiflux.operators.health import clean_health_series
from mobiflux.plans.warehouse import Warehouse
from mobiflux.session import sized_broadcast, stored
from mobiflux.sources import files as file_sources
from mobiflux.sources.keyed import scan_keyed_files, warn_missing
from mobiflux.sources.lookup import lookup_text

log = logging.getLogger(__name__)

MONTH = "month"  # partition column of movement_prov: first day of the month
FILE_SUMS = "movement_file_sums"
VIEW_NAMES = (
    "movement_prov_totalfrom",
    "movement_prov_totalday",
    "movement_prov_totalday_totalfrom",
    "movement_daily_probabilities",
    "movement_total_probabilities",
    "movement_weekra_probabilities",
)


def count_each(relations: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several relations from a single job (one aggregate branch each)."""
    if not relations:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in relations.items()]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def _report(spark: SparkSession, rows: list[tuple], with_kind: bool) -> DataFrame:
    if with_kind:
        return spark.createDataFrame(rows, "name string, kind string, n_rows bigint")
    return spark.createDataFrame([(n, c) for n, _, c in rows], "name string, n_rows bigint")


def health_table(wh: Warehouse, indicator: str) -> DataFrame:
    """The stored health table ``iss_<indicator>``."""
    return wh.table(f"iss_{indicator}")


def stored_movement_prov(wh: Warehouse) -> DataFrame:
    return wh.table("movement_prov").select("date_time", "start_id", "end_id", "n_crisis", "n_baseline")


def write_movement_prov(wh: Warehouse, mp: DataFrame) -> DataFrame:
    """Full refresh of ``movement_prov``, stored partitioned by calendar month.

    A month holds at most slots x provinces^2 rows per day whatever the raw
    volume, so rows are hash-partitioned by month first: one file per month, not
    one per task, and an incremental refresh rewrites whole months.
    """
    return write_movement_prov_counted(wh, mp)[0]


def write_movement_prov_counted(wh: Warehouse, mp: DataFrame) -> tuple[DataFrame, int]:
    by_month = mp.withColumn(MONTH, month_of("date_time")).repartition(MONTH)
    _, n = wh.write_counted("movement_prov", by_month, partition_by=[MONTH])
    return stored_movement_prov(wh), n


def ingest_dataset(wh: Warehouse, source, table: str) -> tuple[DataFrame | None, int | None]:
    """Clean one dataset into its typed table; a dataset with no folder keeps its old table.

    Returns the stored table and the rows written (None when nothing was written).
    """
    spec = BY_TABLE[table]
    listing = source.listing()
    scan = file_sources.scan_dataset_files(listing, (spec,), source.root)
    _, missing = file_sources.warn_on_scan(scan, (spec,))
    if missing:
        log.warning("folder %s missing; keeping table %s as it was", folder_path(spec, source.root), table)
        return (wh.table(table) if wh.has_table(table) else None), None
    typed = cleaning.clean(source.lines(spec), spec, source.root)
    return wh.write_counted(table, typed)


def _of_files(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Lines joined to (source_path, source_member) of files; a missing member means a loose file."""
    listed = sized_broadcast(files.withColumnsRenamed({"source_path": "_path", "source_member": "_member"}))
    same = (F.col("source_path") == F.col("_path")) & F.col("source_member").eqNullSafe(F.col("_member"))
    return lines.join(listed, same, how).drop("_path", "_member")


def load_deduplicated_extracts(spark: SparkSession, source, warehouse_root: str, enabled=tuple(BY_TABLE)) -> DataFrame:
    """Load datasets with every delivered file counted once; one report row per read file.

    Providers resend files, and both copies would count. Of files with equal lines
    the first one is loaded into the dataset's typed table. The lines of the others go as
    delivered, with the file that they repeat, into ``quarantine_<table>``. All tables are full
    refreshes. The report has dataset, path, member, n_lines, kept and n_loaded.
    """
    wh = Warehouse(spark, warehouse_root)
    reports = []
    for table in enabled:
        spec = BY_TABLE[table]
        lines = source.lines(spec)
        files = wh.write_table(f"files_{table}", quality.delivered_files(lines, spec, source.root))
        copies = files.where("NOT kept").select("source_path", "source_member", F.col("first").alias("copy_of"))
        wh.write_table(table, cleaning.clean(_of_files(lines, copies.drop("copy_of"), "left_anti"), spec, source.root))
        wh.write_table(f"quarantine_{table}", _of_files(lines, copies, "inner"))
        n_loaded = F.when(F.col("kept"), F.col("n_loadable")).otherwise(0)
        file = (F.col("source_path").alias("path"), F.col("source_member").alias("member"))
        reports.append(files.select("dataset", *file, "n_lines", "kept", n_loaded.alias("n_loaded")))
    return reduce(DataFrame.unionByName, reports)


def ingest_health(wh: Warehouse, source) -> dict[str, int]:
    """Load the series of listed keys into ``iss_<indicator>`` tables; rows of each that is stored.

    Only listed files are read. An indicator of which no file is there keeps its old table.
    """
    scan = scan_keyed_files(source.key_list(), source.listing()).cache()
    warn_missing(scan)
    present = scan.where("present").select("indicator", "path").collect()  # at most one per key and indicator
    scan.unpersist()
    rows = {}
    for ind in HEALTH_INDICATORS:
        paths = [r["path"] for r in present if r["indicator"] == ind]
        if paths:
            series = clean_health_series(source.health_lines(paths), source.key_list(), (ind,))
            rows[ind] = wh.write_counted(f"iss_{ind}", series.drop("indicator"))[1]
        elif wh.has_table(f"iss_{ind}"):
            log.warning("no health file of %s; keeping table iss_%s as it was", ind, ind)
            rows[ind] = health_table(wh, ind).count()
    return rows


def ingest_lookup(wh: Warehouse, source) -> tuple[DataFrame, int]:
    """Validate the crosswalk (no alias may repeat) and store it as text; returns rows written."""
    lookup = lookup_text(source.lookup())
    crosswalk.validate_lookup(lookup)
    return wh.write_counted("province_lookup", lookup)


def load_raw_extracts(spark: SparkSession, source, warehouse_root: str, enabled=DEFAULT_ENABLED) -> DataFrame:
    """Cleaning entry point: enabled datasets, health series and crosswalk; row counts."""
    wh = Warehouse(spark, warehouse_root)
    rows = []
    for table in enabled:
        t, n = ingest_dataset(wh, source, table)
        if t is not None:
            rows.append((table, "table", n if n is not None else t.count()))
    for ind, n in ingest_health(wh, source).items():
        rows.append((f"iss_{ind}", "table", n))
    rows.append(("province_lookup", "table", ingest_lookup(wh, source)[1]))
    return _report(spark, rows, with_kind=False)


def publish_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the six views over the stored ``movement_prov`` (lazy, computing nothing)."""
    mp = stored_movement_prov(wh)
    daily = rollups.movement_prov_totalday(mp)
    defs = {
        "movement_prov_totalfrom": rollups.movement_prov_totalfrom(mp),
        "movement_prov_totalday": daily,
        "movement_prov_totalday_totalfrom": rollups.movement_prov_totalday_totalfrom(daily),
        "movement_daily_probabilities": transitions.movement_daily_probabilities(daily),
        "movement_total_probabilities": transitions.movement_total_probabilities(rollups.movement_pair_totals(mp)),
        "movement_weekra_probabilities": transitions.movement_weekra_probabilities(daily),
    }
    return {name: wh.publish_view(name, df) for name, df in defs.items()}


def prepare_province_tables(spark: SparkSession, warehouse_root: str, report: bool = True) -> DataFrame:
    """Crosswalk maps, province tables and published views from the loaded tables."""
    wh = Warehouse(spark, warehouse_root)
    lookup = wh.table("province_lookup")
    rows = []
    maps = {
        "fbid2id": crosswalk.fbid2id(lookup),
        "fbname2id": crosswalk.fbname2id(lookup),
        "issname2id": crosswalk.issname2id(lookup),
    }
    for name, df in maps.items():
        rows.append((name, "table", wh.write_counted(name, df)[1]))
    positives = health_table(wh, "positivi").withColumn("indicator", F.lit("positivi"))
    _, n = write_movement_prov_counted(wh, rollups.movement_prov(wh.table("movement_adm"), lookup))
    rows.append(("movement_prov", "table", n))
    _, n = wh.write_counted("population_prov", rollups.population_prov(wh.table("population_adm"), lookup))
    rows.append(("population_prov", "table", n))
    _, n = wh.write_counted("covid_prov", rollups.covid_prov(positives, lookup))
    rows.append(("covid_prov", "table", n))
    views = publish_views(wh)
    counts = count_each(views) if report else {}
    for name in views:
        rows.append((name, "view", counts.get(name)))
    return _report(spark, rows, with_kind=True)


def rebuild_warehouse(spark: SparkSession, source, warehouse_root: str, enabled=DEFAULT_ENABLED) -> DataFrame:
    """Whole refresh, raw extracts to published views, with every relation's row count."""
    loaded = load_raw_extracts(spark, source, warehouse_root, enabled).withColumn("kind", F.lit("table"))
    prepared = prepare_province_tables(spark, warehouse_root)
    return loaded.select("name", "kind", "n_rows").unionByName(prepared)


STORED_TABLES = (
    "movement_adm",
    "population_adm",
    "province_lookup",
    "fbid2id",
    "fbname2id",
    "issname2id",
    "population_prov",
    "covid_prov",
    *(f"iss_{ind}" for ind in HEALTH_INDICATORS),
)


def register_tables(wh: Warehouse) -> list[str]:
    """Make every stored table readable by name (``spark.table``), newest version each."""
    names = []
    for name in STORED_TABLES:
        if wh.has_table(name):
            wh.publish_view(name, wh.table(name))
            names.append(name)
    if wh.has_table("movement_prov"):
        wh.publish_view("movement_prov", stored_movement_prov(wh))
        names.append("movement_prov")
    return names


def open_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Re-register the stored tables and the published views; report each view's size."""
    wh = Warehouse(spark, warehouse_root)
    register_tables(wh)
    views = publish_views(wh)
    counts = count_each(views)
    return _report(spark, [(n, "view", counts[n]) for n in views], with_kind=False)


def add_file_sums(wh: Warehouse, lines: DataFrame, listing: DataFrame, root: str | None) -> None:
    """Bring ``movement_file_sums`` up to date: what each file adds to each slot and pair of regions.

    The table itself tells which files it holds, so only lines of other listed files
    are read, and no file is added twice. The first call reads every line.
    """
    lines = cleaning.loadable(lines, MOVEMENT_ADM, root)
    known = wh.table(FILE_SUMS) if wh.has_table(FILE_SUMS) else None
    if known is not None:
        listed = listing.select(F.col("path").alias("source_path"), F.col("member").alias("source_member"))
        listed = cleaning.read_lines(listed, folder_path(MOVEMENT_ADM, root) if root is not None else None)
        new = stored(_of_files(listed, known.select("source_path", "source_member").distinct(), "left_anti"), "new-files")
        first, last = new.agg(F.min("source_path"), F.max("source_path")).first()
        if first is None:
            return
        # the range of paths reaches the scan, which skips what lies outside
        lines = _of_files(lines.where(F.col("source_path").between(first, last)), new, "left_semi")
    typed = lines.select("source_path", "source_member", *cleaning.typed_columns(MOVEMENT_ADM))
    sums = rollups.movement_file_sums(typed).withColumn(MONTH, month_of("date_time"))
    both = sums if known is None else known.unionByName(sums)
    wh.write_table(FILE_SUMS, both.repartition(MONTH), partition_by=[MONTH])


def incremental_refresh_movement_prov(
    spark: SparkSession,
    movement_lines: DataFrame,
    listing: DataFrame,
    warehouse_root: str,
    cutoff: str,
    root: str | None = DEFAULT_ROOT,
) -> DataFrame:
    """Merge files that arrived after ``cutoff`` into the stored ``movement_prov``.

    ``cutoff`` is an ISO-8601 instant; give its offset (for example
    '2020-07-01T00:00:00Z') so the session time zone cannot shift it.

    New files are first added to the stored sums per file (:func:`add_file_sums`). The
    months that files after the cutoff contribute to are then built anew from these
    sums, old and new added before rounding, and take the place of the same months in a new
    version of the stored table; other months are taken over as they are. Rerunning with
    the same cutoff gives the same rows, also after a run that stopped between the two steps.
    """
    wh = Warehouse(spark, warehouse_root)
    add_file_sums(wh, movement_lines, listing, root)
    sums = wh.table(FILE_SUMS)
    late = listing.where(F.col("modified_at") > F.lit(cutoff).cast("timestamp"))
    late = late.select(F.col("path").alias("source_path"), F.col("member").alias("source_member"))
    months = [r[MONTH] for r in _of_files(sums, late, "left_semi").select(MONTH).distinct().collect()]  # bounded by the calendar
    if months:
        rebuilt = rollups.movement_prov(sums.where(F.col(MONTH).isin(months)), wh.table("province_lookup"))
        wh.replace_partitions("movement_prov", rebuilt.withColumn(MONTH, month_of("date_time")).repartition(MONTH), MONTH, months)
    return stored_movement_prov(wh)
