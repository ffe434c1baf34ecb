"""Warehouse: stored tables with whole-table versions, plus published views.

Every table write is a full refresh into a new version folder
``<root>/<table>/v=<sortable id>``; Spark's committer writes ``_SUCCESS`` only
when the job commits, and readers always take the newest version holding
``_SUCCESS``. A write that stops part way therefore leaves the previous version
readable, a rerun simply commits a newer one, and rows are never doubled.

Views are lazy DataFrames registered as temporary views; they compute nothing
until read and are re-registered by :meth:`Warehouse.open`-style plans.

Tables may be partitioned (``movement_prov`` by month). An incremental refresh
takes the untouched partitions over into a new version, so files that open
readers and views use are never changed, and a run that stops part way changes
nothing. Each version keeps its schema beside its data, so empty tables read back.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers (Hadoop FS through Spark's JVM, so any cluster store works)
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _committed_versions(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            nm = child.getName()
            if st.isDirectory() and nm.startswith("v=") and fs.exists(child.suffix("/_SUCCESS")):
                out.append(nm)
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        versions = self._committed_versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def has_table(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- tables
    def write_counted(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
        """Full refresh that also returns the number of rows written.

        The count is observed while the rows are written, so it costs no extra job.
        """
        from pyspark.sql import Observation

        seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        stored = self.write_table(name, df.observe(seen, F.count(F.lit(1)).alias("rows")), partition_by)
        return stored, int(seen.get["rows"])

    def write_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh: commit ``df`` as a new version and return the stored table."""
        version = f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.root}/{name}/{version}"
        writer.parquet(path)
        fs, p = self._fs_path(f"{path}/{SCHEMA_FILE}")
        out = fs.create(p)
        out.write(bytearray(df.schema.json(), "utf-8"))
        out.close()
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table '{name}' under {self.root}")
        fs, p = self._fs_path(f"{path}/{SCHEMA_FILE}")
        if not fs.exists(p):  # stopped between the data and its schema
            return self.spark.read.parquet(path)
        stream = fs.open(p)
        schema = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: list) -> DataFrame:
        """Commit a version in which ``df`` stands in place of the partitions where ``column`` has one of ``values``."""
        kept = self.table(name).where(~F.col(column).isin(values))
        return self.write_table(name, kept.unionByName(df.select(*kept.columns)), partition_by=[column])

    # -- views
    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a named view; nothing is computed at registration."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
