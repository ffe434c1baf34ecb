"""Keyed files: one health file per listed province key and indicator.

The key list is a single comma-separated line (read with ``spark.read.text`` it
arrives as a ``line`` column). Expected file paths are generated from it; files of
keys not in the list are never read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.datasets import HEALTH_FILE_PREFIX, HEALTH_FOLDER, HEALTH_INDICATORS
from mobiflux.session import sized_broadcast

log = logging.getLogger(__name__)


def listed_keys(key_list: DataFrame) -> DataFrame:
    """One row per distinct key of the comma-separated key list (column ``key``)."""
    return key_list.select(F.explode(F.split(F.col("line"), ",", -1)).alias("key")).distinct()


def expected_health_files(
    key_list: DataFrame, indicators: tuple[str, ...] = HEALTH_INDICATORS, folder: str = HEALTH_FOLDER
) -> DataFrame:
    """(key, indicator, path) for every listed key and indicator."""
    ind = F.array(*[F.lit(i) for i in indicators])
    return listed_keys(key_list).select(
        "key",
        F.explode(ind).alias("indicator"),
    ).select(
        "key",
        "indicator",
        F.concat(F.lit(f"{folder}/{HEALTH_FILE_PREFIX}"), F.col("key"), F.lit("_"), F.col("indicator"), F.lit(".csv")).alias(
            "path"
        ),
    )


def scan_keyed_files(
    key_list: DataFrame,
    listing: DataFrame,
    indicators: tuple[str, ...] = HEALTH_INDICATORS,
    folder: str = HEALTH_FOLDER,
) -> DataFrame:
    """Which expected health files exist in a file listing (column ``path``).

    The listing is semi-joined against the bounded expected set first, so only
    expected paths ever meet the outer join.
    """
    expected = expected_health_files(key_list, indicators, folder)
    found = (
        listing.select("path")
        .join(sized_broadcast(expected.select("path")), "path", "left_semi")
        .distinct()
        .withColumn("present", F.lit(True))
    )
    return expected.join(found, "path", "left").select(
        "key", "indicator", "path", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def warn_missing(scan: DataFrame) -> list[str]:
    """Log one warning per expected file that is absent; returns their paths."""
    missing = [r["path"] for r in scan.where(~F.col("present")).select("path").orderBy("path").collect()]
    for p in missing:
        log.warning("health file missing, skipped: %s", p)
    return missing


SCAN_KEYED_FILES_SQL = """
WITH keys AS (SELECT DISTINCT unnest(string_split(line, ',')) AS key FROM health_key_list),
ind AS (SELECT unnest(['deceduti', 'ricoveri', 'positivi', 'terapia_intensiva']) AS indicator),
files AS (SELECT key, indicator, 'iss_data/iss_bydate_' || key || '_' || indicator || '.csv' AS path FROM keys, ind)
SELECT key, indicator, path, path IN (SELECT path FROM raw_files) AS present FROM files
"""
