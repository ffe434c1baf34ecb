"""File discovery and routing for the raw extracts folder.

A *listing* is a DataFrame with one row per delivered file or archive member:
``path`` (relative to the raw root), ``member`` (NULL for a loose file),
``size_bytes`` and ``modified_at``. :func:`list_raw_folder` builds one from a
real folder with Spark's ``binaryFile`` source (content not read, listing done
in parallel by Spark's file index); stored listings in the same shape work too.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.datasets import ALL_DATASETS, DEFAULT_ROOT, DatasetSpec, folder_path
from mobiflux.operators.cleaning import lies_directly_in

log = logging.getLogger(__name__)

GLOB_SPECIALS = "\\[]{}*?"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so folder names such as '[Legacy] ...' are literal."""
    return "".join("\\" + ch if ch in GLOB_SPECIALS else ch for ch in path)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark's file sources report it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def list_raw_folder(spark: SparkSession, raw_root: str, relative: str) -> DataFrame:
    """Files under ``raw_root/relative`` (recursively) as a listing of loose files.

    ``path`` is relative to ``raw_root``. Spark's file index skips names starting
    with '_' or '.', which the provider does not use for data files.
    """
    base = qualified(spark, raw_root).rstrip("/") + "/"
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(f"{raw_root.rstrip('/')}/{relative}"))
        .select("path", "length", "modificationTime")
    )
    return found.select(
        F.expr(f"substring(path, {len(base) + 1})").alias("path"),
        F.lit(None).cast("string").alias("member"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def route_kind(path: str = "path"):
    p = F.col(path)
    return F.when(p.endswith(".zip"), F.lit("zip")).when(p.endswith(".csv"), F.lit("csv")).otherwise(F.lit("other"))


def scan_dataset_files(
    listing: DataFrame, datasets: tuple[DatasetSpec, ...] = ALL_DATASETS, root: str = DEFAULT_ROOT
) -> DataFrame:
    """(dataset, path, kind) for every file lying directly in a dataset's type folder.

    An archive appears once however many members it has; ``kind`` is 'zip',
    'csv' or 'other' (skipped by the loaders).
    """
    dataset = F.lit(None).cast("string")
    for spec in reversed(datasets):
        dataset = F.when(lies_directly_in("path", folder_path(spec, root)), F.lit(spec.table)).otherwise(dataset)
    tagged = listing.select(dataset.alias("dataset"), "path").where(F.col("dataset").isNotNull())
    return tagged.distinct().select("dataset", "path", route_kind("path").alias("kind"))


def warn_on_scan(
    scan: DataFrame, datasets: tuple[DatasetSpec, ...] = ALL_DATASETS
) -> tuple[list[str], list[str]]:
    """Log one warning per skipped file and per configured dataset with no files.

    Returns (skipped paths, missing dataset tables). One job; only the skipped
    paths and the dataset names reach the driver.
    """
    per_dataset = scan.groupBy("dataset").agg(
        F.collect_list(F.when(F.col("kind") == "other", F.col("path"))).alias("skipped")
    ).collect()
    present = {r["dataset"] for r in per_dataset}
    skipped = sorted(p for r in per_dataset for p in r["skipped"])
    for p in skipped:
        log.warning("not a .zip or .csv file, skipped: %s", p)
    missing = [d.table for d in datasets if d.table not in present]
    for t in missing:
        log.warning("dataset folder missing or empty, table left as is: %s", t)
    return skipped, missing


def scan_zip_members(listing: DataFrame) -> DataFrame:
    """Members of every archive and whether the loaders read them."""
    m = F.col("member")
    readable = m.endswith(".csv") & ~m.contains("/") & ~m.startswith(".")
    return listing.where(m.isNotNull() & F.col("path").endswith(".zip")).select(
        "path", "member", readable.alias("read"), "size_bytes"
    )


def _folder_sql(spec: DatasetSpec, root: str = DEFAULT_ROOT) -> str:
    prefix = folder_path(spec, root) + "/"
    return (
        f"SELECT DISTINCT '{spec.table}' AS dataset, path FROM raw_files "
        f"WHERE starts_with(path, '{prefix}') AND strpos(substr(path, {len(prefix) + 1}), '/') = 0"
    )


SCAN_DATASET_FILES_SQL = (
    "SELECT dataset, path, CASE WHEN ends_with(path, '.zip') THEN 'zip' WHEN ends_with(path, '.csv') THEN 'csv' "
    "ELSE 'other' END AS kind FROM ("
    + " UNION ".join(_folder_sql(s) for s in ALL_DATASETS)
    + ")"
)

SCAN_ZIP_MEMBERS_SQL = """
SELECT path, member,
       ends_with(member, '.csv') AND strpos(member, '/') = 0 AND NOT starts_with(member, '.') AS read,
       size_bytes
FROM raw_files WHERE member IS NOT NULL AND ends_with(path, '.zip')
"""
