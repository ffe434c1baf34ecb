"""Cleaning: delivered raw lines to typed tables.

Input is a *raw-lines* DataFrame: one row per line of one delivered CSV file,
every field as text, plus ``source_path`` (folder-relative path of the loose file
or archive), ``source_member`` (member inside the archive, NULL for a loose file)
and ``row_no`` (1-based data line). The file readers in :mod:`mobiflux.sources`
produce exactly this shape, and stored extracts in this shape can be loaded as is.

Cleaning keeps the lines a loader reads (loose ``.csv`` files and top-level,
non-hidden ``.csv`` members of ``.zip`` archives), keeps Italian lines whose main
measure is present, then projects and casts to the dataset's declared types. The
filters are plain column predicates, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflux.datasets import (
    COLOCATION,
    DEFAULT_ROOT,
    FILE_DATE,
    FLOAT,
    MOVEMENT_ADM,
    MOVEMENT_TILE,
    POPULATION_ADM,
    POPULATION_TILE,
    SLOT,
    TEXT,
    DatasetSpec,
    folder_path,
)
from mobiflux.functions import file_date, is_present, is_read_member, parse_float, parse_slot

SOURCE_COLUMNS = ("source_path", "source_member", "row_no")


def lies_directly_in(path: str | Column, folder: str) -> Column:
    """True for paths directly inside ``folder`` (no further sub-folder)."""
    p = F.col(path) if isinstance(path, str) else path
    prefix = folder.rstrip("/") + "/"
    return p.startswith(prefix) & (F.locate("/", p, len(prefix) + 1) == 0)


def read_lines(raw: DataFrame, folder: str | None = None) -> DataFrame:
    """Lines a loader reads: loose CSVs and readable archive members, optionally of one folder."""
    cond = is_read_member("source_path", "source_member")
    if folder is not None:
        cond = lies_directly_in("source_path", folder) & cond
    return raw.where(cond)


def typed_columns(spec: DatasetSpec) -> list[Column]:
    out = []
    for f in spec.fields:
        if f.kind == SLOT:
            c = parse_slot(F.col(f.raw), f.raw)
        elif f.kind == FLOAT:
            c = parse_float(F.col(f.raw), f.raw)
        elif f.kind == FILE_DATE:
            c = file_date("source_path", "source_member")
        elif f.kind == TEXT:
            c = F.col(f.raw).cast("string")
        else:
            raise ValueError(f"unknown field kind {f.kind}")
        out.append(c.alias(f.name))
    return out


def is_loadable(spec: DatasetSpec, root: str | None = DEFAULT_ROOT) -> Column:
    """True for read lines of the dataset's folder that pass the country and measure filters."""
    passes = is_read_member("source_path", "source_member") & (F.col("country") == F.lit(spec.country)) & is_present(spec.required)
    return passes if root is None else lies_directly_in("source_path", folder_path(spec, root)) & passes


def loadable(raw: DataFrame, spec: DatasetSpec, root: str | None = DEFAULT_ROOT) -> DataFrame:
    """The lines for which :func:`is_loadable` holds."""
    return raw.where(is_loadable(spec, root))


def clean(raw: DataFrame, spec: DatasetSpec, root: str | None = DEFAULT_ROOT) -> DataFrame:
    """Typed table of one dataset: a bag, one row per loaded line, in the spec's column order.

    ``root`` is the extracts' root folder; pass ``None`` when the raw lines are already
    restricted to the dataset (for instance when they come from a single-dataset reader).
    """
    return loadable(raw, spec, root).select(*typed_columns(spec))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored raw-line tables, used by tests.
# ---------------------------------------------------------------------------


def read_lines_sql(folder: str) -> str:
    prefix = folder.rstrip("/") + "/"
    n = len(prefix)
    return (
        f"starts_with(source_path, '{prefix}') AND strpos(substr(source_path, {n + 1}), '/') = 0 AND "
        "CASE WHEN source_member IS NULL THEN ends_with(source_path, '.csv') "
        "ELSE ends_with(source_member, '.csv') AND strpos(source_member, '/') = 0 "
        "AND NOT starts_with(source_member, '.') AND ends_with(source_path, '.zip') END"
    )


def _typed_sql(spec: DatasetSpec) -> str:
    cols = []
    for f in spec.fields:
        if f.kind == SLOT:
            cols.append(f"strptime({f.raw}, '%Y-%m-%d %H:%M') AS {f.name}")
        elif f.kind == FLOAT:
            cols.append(f"CAST(NULLIF({f.raw}, '') AS FLOAT) AS {f.name}")
        elif f.kind == FILE_DATE:
            cols.append(
                "CAST(strptime(regexp_extract(regexp_replace(coalesce(source_member, source_path), '^.*/', ''), "
                f"'([^_]*)[.]csv$', 1), '%Y-%m-%d') AS TIMESTAMP) AS {f.name}"
            )
        else:
            cols.append(f"{f.raw} AS {f.name}")
    return ", ".join(cols)


def dataset_sql(spec: DatasetSpec, raw_table: str, root: str = DEFAULT_ROOT) -> str:
    return (
        f"SELECT {_typed_sql(spec)} FROM {raw_table} WHERE {read_lines_sql(folder_path(spec, root))} "
        f"AND country = '{spec.country}' AND {spec.required} IS NOT NULL AND {spec.required} <> ''"
    )


MOVEMENT_ADM_SQL = dataset_sql(MOVEMENT_ADM, "movement_rows")
POPULATION_ADM_SQL = dataset_sql(POPULATION_ADM, "population_rows")
MOVEMENT_TILE_SQL = dataset_sql(MOVEMENT_TILE, "tile_movement_rows")
POPULATION_TILE_SQL = dataset_sql(POPULATION_TILE, "tile_population_rows")
COLOCATION_SQL = dataset_sql(COLOCATION, "colocation_rows")
