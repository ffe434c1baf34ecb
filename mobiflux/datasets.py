"""Dataset specifications: where each extract lives and what its typed table holds.

A specification is the single place that says, for one kind of delivered
extract, which type folder it arrives in, which raw fields the typed table keeps
(in order, with their types), and which measure must be present for a line to be
loaded. Adding a dataset means adding one entry here; the loaders are generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Root folder name of the mobility extracts and the type folder of each dataset.
DEFAULT_ROOT = "Country Mobility Map Mar 02 2020 Id"

# The kinds a typed field can have: the slot time parsed from 'date_time', text kept
# as delivered, a 32-bit float, or midnight of the date written in the file name.
SLOT, TEXT, FLOAT, FILE_DATE = "slot", "text", "float", "file_date"

_SPARK_TYPES = {
    SLOT: T.TimestampNTZType(),
    TEXT: T.StringType(),
    FLOAT: T.FloatType(),
    FILE_DATE: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    source: str | None = None  # raw field name when it differs from ``name``

    @property
    def raw(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class DatasetSpec:
    table: str
    folder: str
    fields: tuple[Field, ...]
    required: str  # raw field that must be non-empty for a line to load
    country: str = "IT"
    extra_raw: tuple[str, ...] = field(default_factory=tuple)  # raw fields read for dimensions

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind], True) for f in self.fields])

    @property
    def raw_fields(self) -> tuple[str, ...]:
        """Raw CSV fields a reader must bind by name for this dataset."""
        names = ["country", self.required]
        names += [f.raw for f in self.fields if f.kind != FILE_DATE]
        names += list(self.extra_raw)
        out: list[str] = []
        for n in names:
            if n not in out:
                out.append(n)
        return tuple(out)


POPULATION_ADM = DatasetSpec(
    table="population_adm",
    folder="[Legacy] Population (Administrative Regions) v1",
    fields=(
        Field("date_time", SLOT),
        Field("polygon_name", TEXT),
        Field("n_baseline", FLOAT),
        Field("n_crisis", FLOAT),
        Field("density_baseline", FLOAT),
        Field("density_crisis", FLOAT),
    ),
    required="n_crisis",
)

POPULATION_TILE = DatasetSpec(
    table="population_tile",
    folder="[Legacy] Population (Tile Level) v1",
    fields=(
        Field("date_time", SLOT),
        Field("quadkey", TEXT),
        Field("n_baseline", FLOAT),
        Field("n_crisis", FLOAT),
        Field("density_baseline", FLOAT),
        Field("density_crisis", FLOAT),
    ),
    required="n_crisis",
    extra_raw=("lat", "lon"),
)

MOVEMENT_ADM = DatasetSpec(
    table="movement_adm",
    folder="[Legacy] Movement Between Administrative Regions v1",
    fields=(
        Field("date_time", SLOT),
        Field("start_polygon_id", TEXT),
        Field("end_polygon_id", TEXT),
        Field("n_baseline", FLOAT),
        Field("n_crisis", FLOAT),
    ),
    required="n_crisis",
)

# Tile movement keeps the provider's column order: crisis before baseline.
MOVEMENT_TILE = DatasetSpec(
    table="movement_tile",
    folder="[Legacy] Movement Between Tiles v1",
    fields=(
        Field("date_time", SLOT),
        Field("start_quadkey", TEXT),
        Field("end_quadkey", TEXT),
        Field("n_crisis", FLOAT),
        Field("n_baseline", FLOAT),
    ),
    required="n_crisis",
)

COLOCATION = DatasetSpec(
    table="colocation",
    folder="[Legacy] Colocation",
    fields=(
        Field("date_time", FILE_DATE),
        Field("polygon1_id", TEXT),
        Field("polygon2_id", TEXT),
        Field("link_value", FLOAT),
    ),
    required="link_value",
    extra_raw=("polygon1_name", "latitude_1", "longitude_1"),
)

ALL_DATASETS = (POPULATION_ADM, POPULATION_TILE, MOVEMENT_ADM, MOVEMENT_TILE, COLOCATION)
BY_TABLE = {d.table: d for d in ALL_DATASETS}

# Datasets loaded by a default refresh; the tile and co-location ones are opt-in.
DEFAULT_ENABLED = ("population_adm", "movement_adm")

# Health indicators, each delivered as one file per province key.
HEALTH_INDICATORS = ("deceduti", "ricoveri", "positivi", "terapia_intensiva")
HEALTH_FOLDER = "iss_data"
HEALTH_FILE_PREFIX = "iss_bydate_"

HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("date_time", T.TimestampNTZType(), True),
        T.StructField("cases", T.FloatType(), True),
    ]
)

LOOKUP_COLUMNS = ("fb_province_id", "fb_province_name", "iss_province_name", "province_id")
LOOKUP_ALIAS_COLUMNS = LOOKUP_COLUMNS[:3]


def folder_path(spec: DatasetSpec, root: str = DEFAULT_ROOT) -> str:
    return f"{root}/{spec.folder}"


def health_path(key: str, indicator: str, folder: str = HEALTH_FOLDER) -> str:
    return f"{folder}/{HEALTH_FILE_PREFIX}{key}_{indicator}.csv"
