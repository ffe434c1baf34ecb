"""Helpers shared by the text operators: reading, per-batch Python stages, salted joins."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Copies of a small join side; a key with a third of all rows is spread over as many tasks.
SALTS = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Run ``fn`` over each partition's Arrow batches; it yields dicts of equally long columns."""
    types = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(types)

    def column(values, kind):
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)

    def run(batches):
        for columns in fn(batches):
            yield pa.RecordBatch.from_arrays([column(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, types)


def salted_join(left: DataFrame, right: DataFrame, key: str, spread_by: Column, how: str = "left") -> DataFrame:
    """Join a large side to one row per key, dealing the rows of a hot key out to many tasks.

    NULL keys match each other.
    """
    salted = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnRenamed(key, "_key")
    left = left.withColumn("_at", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    on = (left["_at"] == salted["_salt"]) & left[key].eqNullSafe(salted["_key"])
    return left.join(salted, on, how).drop("_at", "_salt", "_key")
