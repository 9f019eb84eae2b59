"""The archive's raw inputs in a folder of Parquet tables, and the tables derived from them.

A folder holds ``country_lines``, ``state_lines`` and ``station_lines`` (one row per
line of the fixed-width files), ``observation_rows`` (the data lines of the landed CSV
files, fields bound by header name) with ``landed_files`` (the file listing and
headers), and ``table_docs`` (documentation text). Every derived DataFrame is lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import climate, dimensions, slices
from wxarchive.sinks import tables as store
from wxarchive.sources import fixed_width, observations

def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class ArchiveInputs:
    """Lazy accessors for the raw inputs of one folder and the standard derived tables."""

    def __init__(self, spark: SparkSession, folder: str, weather_table: str | None = None):
        self.spark = spark
        self.folder = folder
        self.weather_table = weather_table

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    # Dimensions ---------------------------------------------------------------------

    def country_rows(self, keep_line: bool = False) -> DataFrame:
        return fixed_width.countries_from_lines(self.raw("country_lines"), keep_line=keep_line)

    def state_rows(self, keep_line: bool = False) -> DataFrame:
        return fixed_width.states_from_lines(self.raw("state_lines"), keep_line=keep_line)

    def station_rows(self, strict: bool = False, keep_line: bool = False) -> DataFrame:
        """Every station line, parsed (lenient by default)."""
        return fixed_width.stations_from_lines(self.raw("station_lines"), strict=strict, keep_line=keep_line)

    @cached_property
    def stations(self) -> DataFrame:
        """One lenient row per station_id: its first-sorting line."""
        return dimensions.station_rows(self.station_rows(keep_line=True))

    @cached_property
    def countries(self) -> DataFrame:
        """``country_code, country``: one name per code."""
        return dimensions.country_names(self.country_rows(keep_line=True))

    @cached_property
    def states(self) -> DataFrame:
        """``state_code, state``: one name per non-empty code."""
        return dimensions.state_names(self.state_rows(keep_line=True))

    # Observations -------------------------------------------------------------------

    def weather(self, strict: bool = False) -> DataFrame:
        """Weather rows of every loadable landed file (lenient parsing by default).

        With a published clustered table, its typed rows (with the ``year``
        partition column) are read instead of parsing the raw rows again.
        """
        if self.weather_table is not None:
            return store.read_clustered(self.spark, self.weather_table)
        return observations.parse_observations(self.raw("observation_rows"), self.raw("landed_files"), strict=strict)

    @cached_property
    def valid(self) -> DataFrame:
        """Rows with a date and a value that passed every quality check."""
        return slices.valid_observations(self.weather())

    @cached_property
    def daily(self) -> DataFrame:
        """One wide metric row per station and day."""
        return climate.daily_station_summary(self.valid)
