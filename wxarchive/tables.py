"""Table specifications: one spec drives the DDL, the conform step and the key audits."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A published table: its declared columns, keys and NOT NULL columns."""

    name: str
    ddl: str
    comment: str
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class FixedField:
    """A field of a fixed-width line: 1-based start, length and how the text is read."""

    name: str
    start: int
    length: int
    kind: str = "text"  # text | double | int


@dataclass(frozen=True)
class FixedLayout:
    fields: tuple[FixedField, ...] = field(default_factory=tuple)


COUNTRIES = TableSpec(
    name="countries",
    ddl="country_code STRING, country STRING",
    comment="Country dimension: two-character FIPS country codes and country names.",
    key=("country_code",),
    not_null=("country_code",),
)

STATES = TableSpec(
    name="states",
    ddl="state_code STRING, state STRING",
    comment="State and province dimension: postal codes of U.S. states, territories and Canadian provinces.",
    key=("state_code",),
    not_null=("state_code",),
)

STATIONS = TableSpec(
    name="stations",
    ddl=(
        "station_id STRING, country_code STRING, latitude DOUBLE, longitude DOUBLE, "
        "elevation DOUBLE, state_code STRING, station_name STRING, gsn_flag STRING, "
        "hcn_crn_flag STRING, wmo_id INT"
    ),
    comment="Station dimension: location, elevation in metres and network membership of each station.",
    key=("station_id",),
    not_null=("station_id",),
)

WEATHER = TableSpec(
    name="weather",
    ddl=(
        "station_id STRING, date DATE, data_value BIGINT, m_flag STRING, q_flag STRING, "
        "s_flag STRING, obs_time STRING, element STRING, source_file_path STRING, "
        "source_file_modification_time TIMESTAMP, ingested_at TIMESTAMP"
    ),
    comment="Daily observations, one row per station, date and element as delivered, with file lineage.",
    key=("station_id", "date", "element"),
)

REJECTED_FILES = TableSpec(
    name="rejected_files",
    ddl="file_path STRING, header STRING, missing_columns ARRAY<STRING>",
    comment="Landed observation files that could not be loaded, with the header names they lack.",
    key=("file_path",),
)

PUBLISHED = (COUNTRIES, STATES, STATIONS, WEATHER)
SPECS = {spec.name: spec for spec in PUBLISHED}

COUNTRY_LAYOUT = FixedLayout((
    FixedField("country_code", 1, 2),
    FixedField("country", 3, 63),
))

STATE_LAYOUT = FixedLayout((
    FixedField("state_code", 1, 2),
    FixedField("state", 3, 63),
))

STATION_LAYOUT = FixedLayout((
    FixedField("station_id", 1, 11),
    FixedField("country_code", 1, 2),
    FixedField("latitude", 13, 8, "double"),
    FixedField("longitude", 22, 9, "double"),
    FixedField("elevation", 32, 6, "double"),
    FixedField("state_code", 39, 2),
    FixedField("station_name", 42, 30),
    FixedField("gsn_flag", 73, 3),
    FixedField("hcn_crn_flag", 77, 3),
    FixedField("wmo_id", 81, 5, "int"),
))

# Column names an observation file must carry, in the order a report lists missing ones.
REQUIRED_OBSERVATION_COLUMNS: tuple[str, ...] = (
    "ID", "DATE", "ELEMENT", "DATA_VALUE", "M_FLAG", "Q_FLAG", "S_FLAG", "OBS_TIME",
)
