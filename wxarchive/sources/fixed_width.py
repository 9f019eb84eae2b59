"""Fixed-width dimension files: countries, states and stations.

Each file is read as text lines (``spark.read.text``) and sliced into typed columns by
1-based character positions, in one ``select``. Fields may overlap (a station id
starts with its country code). Nothing is filtered or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.functions import parsing


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file (or folder of files), in column ``value``."""
    return spark.read.text(path)


def _field_expr(line: Column, fld: tables.FixedField, strict: bool) -> Column:
    raw = parsing.fixed_field(line, fld.start, fld.length)
    if fld.kind == "text":
        return F.trim(raw)
    if fld.kind == "double":
        parsed = parsing.lenient_double(raw)
        if strict:
            # Blank text is not a number either: strict parsing fails on it.
            text = F.when(F.trim(raw) == "", F.lit("")).otherwise(raw)
            return parsing.strict(parsed, text, fld.name)
        return parsed
    if fld.kind == "int":
        # Only the WMO number is an int, and it is always read leniently.
        return parsing.lenient_int(raw)
    raise ValueError(f"unknown field kind {fld.kind!r}")


def read_fixed_width(
    lines: DataFrame,
    layout: tables.FixedLayout,
    strict: bool = True,
    keep_line: bool = False,
) -> DataFrame:
    """Slice each line of ``lines.value`` into the layout's columns.

    ``strict`` makes an unparsable number raise when the rows are computed;
    otherwise it becomes NULL. ``keep_line`` keeps the raw line as ``line`` so that
    callers can pick one line per key deterministically.
    """
    line = F.col("value")
    cols = [_field_expr(line, f, strict).alias(f.name) for f in layout.fields]
    if keep_line:
        cols.append(line.alias("line"))
    return lines.select(*cols)


def countries_from_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    return read_fixed_width(lines, tables.COUNTRY_LAYOUT, strict=False, keep_line=keep_line)


def states_from_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    return read_fixed_width(lines, tables.STATE_LAYOUT, strict=False, keep_line=keep_line)


def stations_from_lines(lines: DataFrame, strict: bool = True, keep_line: bool = False) -> DataFrame:
    return read_fixed_width(lines, tables.STATION_LAYOUT, strict=strict, keep_line=keep_line)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """The country dimension from a fixed-width country file (or folder of files)."""
    return countries_from_lines(read_lines(spark, path))


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """The state and province dimension from a fixed-width state file."""
    return states_from_lines(read_lines(spark, path))


def read_stations(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """The station dimension from a fixed-width station file; ``strict`` fails on bad numbers."""
    return stations_from_lines(read_lines(spark, path), strict=strict)


def first_bad_station_line(lines: DataFrame) -> str | None:
    """The first line whose latitude, longitude or elevation text is not a number, if any.

    Used to fail a strict load before anything is written, so the published table
    keeps its previous contents. Only one line comes back to the driver.
    """
    line = F.col("value")
    bad = None
    for fld in tables.STATION_LAYOUT.fields:
        if fld.kind != "double":
            continue
        cond = parsing.lenient_double(parsing.fixed_field(line, fld.start, fld.length)).isNull()
        bad = cond if bad is None else (bad | cond)
    found = lines.where(bad).select("value").limit(1).collect()
    return found[0][0] if found else None
