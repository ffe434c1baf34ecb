"""Session settings and shared-folder helpers.

The library never picks a machine-local folder on its own: anything it must
materialise goes under the folder the cluster names in ``spark.checkpoint.dir``
(or under a path the caller passes).
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (partition coalescing and
# skew-join splitting at run time) and ANSI casts, so malformed text fails loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Largest planner size estimate (bytes) for which a join side is broadcast up front.
BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediates."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (no job is run)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint only for a side whose planner size estimate is small.

    Dimension-like inputs (the crosswalk maps, expected file lists) are estimated
    from their file sizes and get the hint. Anything else is returned unhinted:
    adaptive execution then measures the side at run time and broadcasts it only
    if it is actually small, and otherwise plans a shuffle join whose skewed
    partitions it splits.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise to the shared checkpoint folder so lost executors do not replay the plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write a result to the shared checkpoint folder and continue from the stored rows.

    Unlike a checkpoint, this computes the result once, and later joins know its size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[id(found)] = path
    weakref.finalize(found, _made.pop, id(found), None)
    return found


# Folders written by `stored` in this run, by the DataFrame that reads them.
_made: dict[int, str] = {}


def discard(*tables: DataFrame) -> None:
    """Free the storage of results of :func:`stored` that nothing reads any more; other DataFrames are left alone."""
    for df in tables:
        path = _made.pop(id(df), None)
        if path:
            place = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(place, True)
