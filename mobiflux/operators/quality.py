"""Data-quality reports over delivered lines and files.

These read raw lines (every line of every delivered file, read or not) and
report what the loaders keep, drop or double count. A file is identified by
(``source_path``, ``source_member``); per-file work is a partial-combine
aggregation, so a large file is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.datasets import ALL_DATASETS, DEFAULT_ROOT, FILE_DATE, DatasetSpec, folder_path
from mobiflux.functions import base_name, epoch_micros_ntz, is_present
from mobiflux.operators.cleaning import SOURCE_COLUMNS, is_loadable, read_lines, read_lines_sql
from mobiflux.session import sized_broadcast

FILE_KEY = ["source_path", "source_member"]


def ingest_rejects_by_file(raw: DataFrame, country: str = "IT", required: str = "n_crisis") -> DataFrame:
    """Per read file: lines read, dropped by country, dropped for an empty measure, loaded."""
    lines = read_lines(raw)
    other = ~F.col("country").eqNullSafe(F.lit(country))
    empty = ~other & ~is_present(required)
    return lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(other, 1)).alias("n_other_country"),
        F.count(F.when(empty, 1)).alias("n_empty_crisis"),
        F.count(F.when(~other & ~empty, 1)).alias("n_loaded"),
    )


def _line_hashes(raw: DataFrame, columns: list[str]) -> tuple:
    """Two independent 64-bit hashes of a line's values (NULL hashed as a marker text cannot hold)."""
    # "\u0000" stands for NULL so that NULL never hashes like a value.
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.xxhash64(*cols), F.xxhash64(*reversed(cols), F.lit("mobiflux"))


def duplicate_raw_lines(raw: DataFrame) -> DataFrame:
    """Per file, lines that exactly repeat another line of the same file (NULL equals NULL).

    Each line is reduced to 128 bits of hash before the shuffle, so distinct
    lines are counted per file without moving their text; the per-file counts
    are partial aggregates as well, so one huge file does not load one task.
    """
    content = [c for c in raw.columns if c not in SOURCE_COLUMNS]
    h1, h2 = _line_hashes(raw, content)
    per_line = raw.groupBy(*FILE_KEY, h1.alias("_h1"), h2.alias("_h2")).agg(F.count(F.lit(1)).alias("_k"))
    per_file = per_line.groupBy(*FILE_KEY).agg(
        F.sum("_k").alias("n_lines"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_file.select(
        *FILE_KEY, "n_lines", (F.col("n_lines") - F.col("_distinct")).alias("n_repeats")
    ).where(F.col("n_repeats") > 0)


def file_fingerprints(raw: DataFrame, dataset: str, *more: Column) -> DataFrame:
    """One row per file: line count and an order-independent fingerprint of its lines, then ``more`` aggregates.

    Each line is hashed with its row number, so equal fingerprints mean equal
    values at every row number (up to a negligible 128-bit collision chance). Halves of the
    hashes are summed, so that lines stored twice still count and no sum overflows.
    """
    content = [c for c in raw.columns if c not in SOURCE_COLUMNS]
    halves = [half for h in _line_hashes(raw, ["row_no", *content]) for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    prints = F.struct(*(F.sum(half).alias(f"_h{k}") for k, half in enumerate(halves))).alias("_print")
    found = raw.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("n_lines"), prints, *more)
    return found.select(F.lit(dataset).alias("dataset"), *found.columns)


def _file_order() -> Column:
    """Files by path, then member, a loose file (NULL member) first."""
    return F.struct(F.col("source_path"), F.col("source_member").isNotNull().alias("_has_member"), F.col("source_member"))


def delivered_files(raw: DataFrame, spec: DatasetSpec, root: str | None = DEFAULT_ROOT) -> DataFrame:
    """Each read file of a dataset, and whether it is kept: of files with equal lines only the first is.

    Columns: dataset, source_path, source_member, n_lines, n_loadable (lines that pass the
    loader's filters), kept, first (the kept file that it equals). Files of a dataset
    whose date is only in their name are copies only if that date is equal too.
    """
    loads = F.count_if(is_loadable(spec, root)).alias("n_loadable")
    files = file_fingerprints(read_lines(raw), spec.table, loads)
    dated = any(f.kind == FILE_DATE for f in spec.fields)
    named = [F.substring_index(base_name(F.coalesce("source_member", "source_path")), "_", -1)] if dated else []
    first = F.min(_file_order()).over(Window.partitionBy("n_lines", "_print", *named))
    found = files.withColumn("_first", first)
    kept = F.col("_first.source_path").eqNullSafe(F.col("source_path")) & F.col("_first.source_member").eqNullSafe(F.col("source_member"))
    first_file = F.struct("_first.source_path", "_first.source_member").alias("first")
    return found.select("dataset", *FILE_KEY, "n_lines", "n_loadable", kept.alias("kept"), first_file)


def duplicate_files(tables: dict[str, DataFrame]) -> DataFrame:
    """Files delivered more than once with identical content, within each dataset.

    ``tables`` maps a dataset name to its raw lines. Files are grouped by
    fingerprint; each reported file names the group's first file by path, then
    member (a loose file, with NULL member, first).
    """
    prints = reduce(DataFrame.unionByName, [file_fingerprints(df, name) for name, df in tables.items()])
    # One row per file from here on; a window over each fingerprint group counts the
    # copies and finds the first file without joining the fingerprints to themselves.
    group = Window.partitionBy("dataset", "n_lines", "_print")
    marked = prints.select(
        "dataset",
        "source_path",
        "source_member",
        F.count(F.lit(1)).over(group).alias("copies"),
        F.min(_file_order()).over(group).alias("_first"),
    )
    return marked.where(F.col("copies") >= 2).select(
        "dataset",
        F.col("source_path").alias("path"),
        F.col("source_member").alias("member"),
        "copies",
        F.col("_first.source_path").alias("first_path"),
        F.col("_first.source_member").alias("first_member"),
    )


def duplicate_contents(digests: DataFrame) -> DataFrame:
    """Non-empty files (or archive members) whose bytes equal another's, by MD5, sorted by hash.

    ``digests`` has (path, member, size_bytes, md5), as produced by
    :func:`mobiflux.sources.archive.file_digests`. Nothing is removed.
    """
    same = Window.partitionBy("md5")
    non_empty = digests.where(F.col("size_bytes") > 0)
    return (
        non_empty.select("md5", "path", "member", F.count(F.lit(1)).over(same).alias("_n"))
        .where(F.col("_n") > 1)
        .select("md5", "path", "member")
        .orderBy("md5", "path", F.col("member").asc_nulls_first())
    )


def late_arrivals_by_day(loaded_lines: DataFrame, listing: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per day of data: loaded lines, lines that arrived over ``late_hours`` late, worst delay.

    ``loaded_lines`` are raw lines that pass the loader's filters with a parsed
    ``date_time``. Lines are first counted per (file, slot) - all lines of a file
    share its arrival time - so only those counts meet the file listing.
    """
    per_slot = loaded_lines.groupBy(*FILE_KEY, "date_time").agg(F.count(F.lit(1)).alias("_k"))
    files = sized_broadcast(
        listing.select(
            F.col("path").alias("_p"), F.col("member").alias("_m"), F.unix_micros("modified_at").alias("_arrived")
        )
    )
    joined = per_slot.join(
        files, (per_slot["source_path"] == files["_p"]) & per_slot["source_member"].eqNullSafe(files["_m"]), "inner"
    )
    delay = F.col("_arrived") - epoch_micros_ntz("date_time")
    hour = F.lit(3_600_000_000)
    return joined.groupBy(F.col("date_time").cast("date").alias("date")).agg(
        F.sum("_k").alias("n_lines"),
        F.coalesce(F.sum(F.when(delay > F.lit(late_hours) * hour, F.col("_k"))), F.lit(0).cast("long")).alias("n_late"),
        F.floor(F.max(delay) / hour).cast("long").alias("max_delay_hours"),
    )


# Reference SQL (DuckDB) over the stored raw tables.
INGEST_REJECTS_BY_FILE_SQL = """
SELECT source_path, source_member, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE country IS DISTINCT FROM 'IT') AS n_other_country,
       COUNT(*) FILTER (WHERE country = 'IT' AND (n_crisis IS NULL OR n_crisis = '')) AS n_empty_crisis,
       COUNT(*) FILTER (WHERE country = 'IT' AND n_crisis <> '') AS n_loaded
FROM movement_rows
WHERE CASE WHEN source_member IS NULL THEN ends_with(source_path, '.csv')
      ELSE ends_with(source_member, '.csv') AND strpos(source_member, '/') = 0 AND NOT starts_with(source_member, '.')
           AND ends_with(source_path, '.zip') END
GROUP BY 1, 2
"""

DUPLICATE_RAW_LINES_SQL = """
WITH d AS (SELECT source_path, source_member, COUNT(*) AS k FROM movement_rows
           GROUP BY source_path, source_member, country, date_time, start_polygon_id, start_polygon_name,
                    end_polygon_id, end_polygon_name, length_km, n_baseline, n_crisis, n_difference, percent_change)
SELECT source_path, source_member, SUM(k) AS n_lines, SUM(k) - COUNT(*) AS n_repeats
FROM d GROUP BY 1, 2 HAVING SUM(k) - COUNT(*) > 0
"""

LATE_ARRIVALS_BY_DAY_SQL = """
WITH l AS (SELECT m.*, f.modified_at FROM movement_rows m JOIN raw_files f
             ON f.path = m.source_path AND f.member IS NOT DISTINCT FROM m.source_member
           WHERE {movement_filter}),
d AS (SELECT CAST(strptime(date_time, '%Y-%m-%d %H:%M') AS DATE) AS date,
             epoch_us(modified_at) - epoch_us(CAST(strptime(date_time, '%Y-%m-%d %H:%M') AS TIMESTAMP)) AS delay FROM l)
SELECT date, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE delay > 48 * 3600000000) AS n_late,
       CAST(floor(MAX(delay) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM d GROUP BY 1
"""


# Content columns of the stored line tables (everything but the file identity).
LINE_TABLE_COLUMNS = {
    "movement_rows": "row_no country date_time start_polygon_id start_polygon_name end_polygon_id end_polygon_name "
    "length_km n_baseline n_crisis n_difference percent_change",
    "population_rows": "row_no country date_time polygon_id polygon_name n_baseline n_crisis density_baseline "
    "density_crisis n_difference percent_change",
    "tile_movement_rows": "row_no country date_time start_quadkey end_quadkey length_km n_crisis n_baseline tile_size",
    "tile_population_rows": "row_no country date_time quadkey lat lon n_baseline n_crisis density_baseline density_crisis",
    "colocation_rows": "row_no country polygon1_id polygon1_name latitude_1 longitude_1 polygon2_id polygon2_name "
    "latitude_2 longitude_2 link_value",
}


def _fingerprint_sql(table: str) -> str:
    cols = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in LINE_TABLE_COLUMNS[table].split())
    return (
        f"SELECT '{table}' AS dataset, source_path, source_member, COUNT(*) AS n_lines, "
        f"md5(string_agg(concat_ws(chr(1), {cols}), chr(2) ORDER BY row_no)) AS h "
        f"FROM {table} GROUP BY source_path, source_member"
    )


DUPLICATE_FILES_SQL = f"""
WITH f AS ({" UNION ALL ".join(_fingerprint_sql(t) for t in LINE_TABLE_COLUMNS)}),
g AS (SELECT dataset, n_lines, h, COUNT(*) AS copies,
             arg_min(source_path, (source_path, source_member IS NOT NULL, source_member)) AS first_path,
             arg_min(source_member, (source_path, source_member IS NOT NULL, source_member)) AS first_member
      FROM f GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT f.dataset, f.source_path AS path, f.source_member AS member, g.copies, g.first_path, g.first_member
FROM f JOIN g USING (dataset, n_lines, h)
"""


def _delivered_sql(spec: DatasetSpec, table: str) -> str:
    cols = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in LINE_TABLE_COLUMNS[table].split())
    date = "regexp_extract(coalesce(source_member, source_path), '[^_/]*$')" if table == "colocation_rows" else "''"
    return f"""
SELECT '{spec.table}' AS dataset, source_path AS path, source_member AS member, COUNT(*) AS n_lines, {date} AS named,
       string_agg(concat_ws(chr(1), {cols}), chr(2) ORDER BY row_no, concat_ws(chr(1), {cols})) AS content,
       COUNT(*) FILTER (WHERE {read_lines_sql(folder_path(spec))} AND country = 'IT' AND {spec.required} <> '') AS n_loadable
FROM {table} WHERE source_member IS NULL
  OR (ends_with(source_member, '.csv') AND strpos(source_member, '/') = 0 AND NOT starts_with(source_member, '.'))
GROUP BY ALL"""


_DELIVERED = zip(ALL_DATASETS, ("population_rows", "tile_population_rows", "movement_rows", "tile_movement_rows", "colocation_rows"), strict=True)
DELIVERED_FILES_SQL = f"""
WITH files AS ({" UNION ALL ".join(_delivered_sql(*d) for d in _DELIVERED)}),
marked AS (SELECT *, row_number() OVER (PARTITION BY dataset, named, content ORDER BY path, member NULLS FIRST) = 1 AS kept FROM files)
SELECT dataset, path, member, n_lines, kept, CASE WHEN kept THEN n_loadable ELSE 0 END AS n_loaded FROM marked
"""
