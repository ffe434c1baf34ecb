"""Raw inputs, either as stored tables of delivered lines or as a real raw folder.

Both expose the same methods, so ingestion plans do not care where lines come
from:

* :class:`RawTables` reads Parquet tables holding one row per delivered line
  (``movement_rows``, ``population_rows``, ...), a file listing (``raw_files``),
  the crosswalk (``province_crosswalk``) and the key list (``health_key_list``).
* :class:`RawFolder` reads the provider's folder layout directly: CSV and ZIP
  files per dataset type folder, ``iss_data`` health files, a crosswalk CSV and a
  key-list text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflux.datasets import DEFAULT_ROOT, HEALTH_FOLDER, DatasetSpec, folder_path

# Stored line table of each dataset.
LINE_TABLES = {
    "movement_adm": "movement_rows",
    "population_adm": "population_rows",
    "movement_tile": "tile_movement_rows",
    "population_tile": "tile_population_rows",
    "colocation": "colocation_rows",
}


class RawTables:
    """Stored tables of delivered lines under one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str, root: str = DEFAULT_ROOT):
        self.spark = spark
        self.root = root
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def lines(self, spec: DatasetSpec) -> DataFrame:
        return self.read(LINE_TABLES[spec.table])

    def health_lines(self, paths: list[str] | None = None) -> DataFrame:
        """Health lines; with ``paths``, those of the given files."""
        lines = self.read("health_rows")
        return lines if paths is None else lines.where(F.col("source_path").isin(paths))

    def listing(self) -> DataFrame:
        return self.read("raw_files")

    def lookup(self) -> DataFrame:
        return self.read("province_crosswalk")

    def key_list(self) -> DataFrame:
        return self.read("health_key_list")


class RawFolder:
    """The provider's folder layout on any Hadoop-compatible file system."""

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        lookup_path: str,
        key_list_path: str,
        root: str = DEFAULT_ROOT,
        health_folder: str = HEALTH_FOLDER,
    ):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")
        self.lookup_path = lookup_path
        self.key_list_path = key_list_path
        self.root = root
        self.health_folder = health_folder

    def lines(self, spec: DatasetSpec) -> DataFrame:
        from mobiflux.sources.archive import read_raw_lines

        cols = tuple(spec.raw_fields)
        return read_raw_lines(self.spark, self.raw_root, folder_path(spec, self.root), cols, (spec.required,))

    def health_lines(self, paths: list[str] | None = None) -> DataFrame:
        """Health lines of the given relative paths (default: all files present in the folder)."""
        from mobiflux.sources.archive import read_health_lines

        if paths is None:
            paths = [r["path"] for r in self.listing_of(self.health_folder).select("path").collect()]
        return read_health_lines(self.spark, self.raw_root, paths)

    def listing_of(self, relative: str) -> DataFrame:
        from mobiflux.sources.files import exists, list_raw_folder

        if not exists(self.spark, f"{self.raw_root}/{relative}"):
            return self.spark.createDataFrame(
                [], "path string, member string, size_bytes bigint, modified_at timestamp"
            )
        return list_raw_folder(self.spark, self.raw_root, relative)

    def listing(self) -> DataFrame:
        from mobiflux.sources.archive import list_archive_members

        loose = self.listing_of(self.root).unionByName(self.listing_of(self.health_folder))
        loose = loose.where(~F.col("path").endswith(".zip"))
        members = list_archive_members(self.spark, self.raw_root, self.root)
        return loose.unionByName(members)

    def lookup(self) -> DataFrame:
        from mobiflux.sources.lookup import read_lookup_csv

        return read_lookup_csv(self.spark, self.lookup_path)

    def key_list(self) -> DataFrame:
        from mobiflux.sources.lookup import read_key_list

        return read_key_list(self.spark, self.key_list_path)

