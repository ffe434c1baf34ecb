"""Structured Streaming: typed tables and province roll-ups kept current as files arrive.

Sources produce a stream of raw lines (the same shape the batch cleaning takes):

* :func:`landed_line_stream` - delivered files landed as Parquet files of raw
  lines (one file per delivered file), picked up in arrival order.
* :func:`raw_file_stream` - CSV and ZIP files arriving in a provider folder,
  parsed on the executors exactly like the batch reader.

Sinks:

* appends (typed tables) use Spark's exactly-once file sink;
* maintained roll-ups keep their running sums in the streaming state store (no
  watermark: a late line still updates an earlier total) and upsert the changed
  keys into a month-partitioned warehouse table from ``foreachBatch``. Each batch
  carries absolute values, so replaying a batch after a restart rewrites the
  same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mobiflux.datasets import DEFAULT_ROOT, MOVEMENT_ADM, POPULATION_ADM, DatasetSpec
from mobiflux.functions import month_of
from mobiflux.operators import cleaning, crosswalk, rollups
from mobiflux.operators.health import clean_health_series
from mobiflux.plans.warehouse import Warehouse
from mobiflux.session import cut_lineage

MONTH = "month"  # partition column of the maintained tables
MAX_FILES = 1000  # per micro-batch: a backlog is worked off in few batches that still fit in memory
ANY_AGE = "36500d"  # moved and replicated files keep old times; none is too old to be read
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# ---------------------------------------------------------------- sources
def landed_line_stream(
    spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Raw lines from Parquet files landing in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
        .parquet(landing_dir)
    )


def raw_file_stream(
    spark: SparkSession,
    raw_root: str,
    relative_folder: str,
    columns: tuple[str, ...],
    required: tuple[str, ...] = (),
    max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """Raw lines of CSV and ZIP files arriving directly in ``raw_root/relative_folder``.

    The streaming file source is pointed at the deepest ancestor folder whose name
    holds no glob characters and lists recursively; files are then kept by path.
    (An escaped glob such as '\\[Legacy\\]' as the stream's own path makes every
    task of a micro-batch read every file of it.)
    """
    from mobiflux.sources.archive import make_parser, raw_lines_schema
    from mobiflux.sources.files import GLOB_SPECIALS, escape_glob, qualified

    base = qualified(spark, raw_root).rstrip("/") + "/"
    parts = [p for p in relative_folder.strip("/").split("/") if p]
    plain = []
    for part in parts:
        if any(ch in GLOB_SPECIALS for ch in part):
            break
        plain.append(part)
    listen = "/".join([raw_root.rstrip("/"), *plain])
    folder_prefix = base + "/".join(parts) + "/"
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .option("recursiveFileLookup", "true")
        .load(escape_glob(listen))
        .where(
            F.col("path").startswith(folder_prefix)
            & (F.locate("/", F.col("path"), len(folder_prefix) + 1) == 0)
            & (F.col("path").endswith(".csv") | F.col("path").endswith(".zip"))
        )
        .select("path", "content")
    )
    parser = make_parser(tuple(columns), tuple(required), len(base))
    return files.mapInArrow(parser, raw_lines_schema(tuple(columns)))


# ---------------------------------------------------------------- appends
def stream_ingest(
    lines: DataFrame, spec: DatasetSpec, table_path: str, checkpoint: str, root: str | None = DEFAULT_ROOT
) -> StreamingQuery:
    """Append each arriving file's loadable lines to the typed table at ``table_path``.

    Hidden members, members in sub-folders and non-CSV files yield no lines.
    """
    typed = cleaning.clean(lines, spec, root)
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )


def stream_ingest_health(lines: DataFrame, key_list: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append arriving health lines of listed keys, partitioned by indicator."""
    series = clean_health_series(lines, key_list)
    return (
        series.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("indicator")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )


# ---------------------------------------------------------------- maintained roll-ups
def upsert_months(wh: Warehouse, name: str, updates: DataFrame, keys: list[str]) -> list:
    """Merge ``updates`` (absolute values per key, with a ``month`` column) into a month-partitioned table.

    The result is a new version of the table, so a run that stops part way leaves
    the old one, and the batch, which holds absolute values, can simply be merged
    again. Returns the touched months.
    """
    updates = cut_lineage(updates)
    months = [r[MONTH] for r in updates.select(MONTH).distinct().collect()]
    if not months:
        return []
    if not wh.has_table(name):
        wh.write_table(name, updates.repartition(MONTH), partition_by=[MONTH])
        return months
    current = wh.table(name).where(F.col(MONTH).isin(months))
    kept = current.join(updates.select(*keys), keys, "left_anti")
    wh.replace_partitions(name, kept.unionByName(updates.select(*current.columns)), MONTH, months)
    return months


def _rounded(agg: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return agg.select(*keys, *[F.bround(F.col(m), 0).cast("int").alias(m) for m in measures])


def _running_sums(resolved: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return resolved.groupBy(*keys).agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in measures])


MOVEMENT_KEYS = ["date_time", "start_id", "end_id"]
MOVEMENT_MEASURES = ["n_crisis", "n_baseline"]
POPULATION_KEYS = ["date_time", "province_id"]
POPULATION_MEASURES = ["n_baseline", "n_crisis", "density_baseline", "density_crisis"]


def _maintain(
    sums: DataFrame, checkpoint: str, on_batch
) -> StreamingQuery:
    return (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )


def stream_movement_prov(
    lines: DataFrame, lookup: DataFrame, warehouse_root: str, checkpoint: str, root: str | None = DEFAULT_ROOT
) -> StreamingQuery:
    """Keep ``movement_prov`` current: running pair sums per slot, rounded when written."""
    resolved = crosswalk.resolve_od(cleaning.clean(lines, MOVEMENT_ADM, root), crosswalk.fbid2id(lookup))
    sums = _running_sums(resolved, MOVEMENT_KEYS, MOVEMENT_MEASURES)
    wh = Warehouse(lines.sparkSession, warehouse_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _rounded(batch, MOVEMENT_KEYS, MOVEMENT_MEASURES).withColumn(MONTH, month_of("date_time"))
        upsert_months(wh, "movement_prov", rows, MOVEMENT_KEYS)

    return _maintain(sums, checkpoint, on_batch)


def stream_population_prov(
    lines: DataFrame, lookup: DataFrame, warehouse_root: str, checkpoint: str, root: str | None = DEFAULT_ROOT
) -> StreamingQuery:
    """Keep ``population_prov`` current, with exact name matching and rounding after all sums."""
    resolved = crosswalk.resolve_names(cleaning.clean(lines, POPULATION_ADM, root), crosswalk.fbname2id(lookup))
    sums = _running_sums(resolved, POPULATION_KEYS, POPULATION_MEASURES)
    wh = Warehouse(lines.sparkSession, warehouse_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _rounded(batch, POPULATION_KEYS, POPULATION_MEASURES).withColumn(MONTH, month_of("date_time"))
        upsert_months(wh, "population_prov", rows, POPULATION_KEYS)

    return _maintain(sums, checkpoint, on_batch)


def stream_daily_outflow(
    lines: DataFrame, lookup: DataFrame, warehouse_root: str, checkpoint: str, root: str | None = DEFAULT_ROOT
) -> StreamingQuery:
    """Keep each province's daily outflow current.

    A day's outflow sums the rounded per-slot province flows, so each batch first
    upserts ``movement_prov`` and then recomputes the touched months of
    ``daily_outflow`` from the stored slot values.
    """
    resolved = crosswalk.resolve_od(cleaning.clean(lines, MOVEMENT_ADM, root), crosswalk.fbid2id(lookup))
    sums = _running_sums(resolved, MOVEMENT_KEYS, MOVEMENT_MEASURES)
    wh = Warehouse(lines.sparkSession, warehouse_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _rounded(batch, MOVEMENT_KEYS, MOVEMENT_MEASURES).withColumn(MONTH, month_of("date_time"))
        months = upsert_months(wh, "movement_prov", rows, MOVEMENT_KEYS)
        if not months:
            return
        slots = wh.table("movement_prov").where(F.col(MONTH).isin(months)).drop(MONTH)
        daily = rollups.movement_prov_totalday_totalfrom(rollups.movement_prov_totalday(slots))
        out = daily.withColumn(MONTH, month_of("date")).repartition(MONTH)
        if wh.has_table("daily_outflow"):
            wh.replace_partitions("daily_outflow", out, MONTH, months)
        else:
            wh.write_table("daily_outflow", out, partition_by=[MONTH])

    return _maintain(sums, checkpoint, on_batch)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
