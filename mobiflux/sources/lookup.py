"""Crosswalk and key-list sources.

The crosswalk is read as four text columns and never inferred: ids keep their
leading zeros and the province code 'NA' stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflux.datasets import LOOKUP_COLUMNS
from mobiflux.sources.files import escape_glob

LOOKUP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOOKUP_COLUMNS])


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Crosswalk CSV with a header, bound by name, all fields as text."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(LOOKUP_SCHEMA)
        .csv(escape_glob(path))
    )


def lookup_text(table: DataFrame) -> DataFrame:
    """The four crosswalk columns of a stored table, as text, in order."""
    return table.select(*[F.col(c).cast("string").alias(c) for c in LOOKUP_COLUMNS])


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated health key list as a single ``line`` column."""
    return spark.read.text(escape_glob(path)).select(F.col("value").alias("line"))
