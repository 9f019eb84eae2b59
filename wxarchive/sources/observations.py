"""Observation files: headered CSV files of daily values, loaded into the weather table.

Loading has two halves:

* ``read_observation_files`` turns CSV files on any Hadoop path into *raw rows*:
  one row per data line, with the fields bound to the file's own header by name
  (columns ``id, date, element, data_value, m_flag, q_flag, s_flag, obs_time``, the
  text exactly as written, an empty field as NULL) plus ``file_path``; and a *file
  listing* with ``file_path, header, file_modification_time``.
* ``parse_observations`` turns raw rows and a file listing into weather rows: it
  checks each file's header, drops the rows of files that cannot be loaded, parses
  dates and values (leniently, or failing on bad text) and adds file lineage.

Headers differ between files (reordered, lower case, an extra column, a missing
one), so the fields are bound per file by name rather than by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.functions import parsing
from wxarchive.operators.sizing import broadcast_if_bounded

RAW_COLUMNS = ("id", "date", "element", "data_value", "m_flag", "q_flag", "s_flag", "obs_time")

# A file's rows must be seen by the stream however old the file is.
NO_FILE_AGE_LIMIT = "36500d"


def header_names(header: Column) -> Column:
    """A header line as an array of upper-case names, surrounding spaces (and a leading BOM) removed."""
    line = F.regexp_replace(header, "^\ufeff", "")
    return F.transform(F.split(line, ","), lambda x: F.upper(F.trim(x)))


def missing_columns(header: Column) -> Column:
    """Required names absent from a header, in the required order."""
    names = header_names(header)
    required = F.array(*[F.lit(c) for c in tables.REQUIRED_OBSERVATION_COLUMNS])
    return F.filter(required, lambda c: ~F.array_contains(names, c))


def with_header_check(files: DataFrame) -> DataFrame:
    """Add ``missing_columns`` and ``loadable`` to a file listing."""
    return files.withColumn("missing_columns", missing_columns(F.col("header"))).withColumn(
        "loadable", F.size("missing_columns") == 0
    )


def parse_observations(
    rows: DataFrame,
    files: DataFrame,
    strict: bool = False,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Weather rows from raw rows of loadable files, with lineage.

    One output row per raw row of a loadable file, repeats included. Dates must be
    ``yyyyMMdd`` naming a real day and values integer text that fits 64 bits; in
    lenient mode anything else becomes NULL, in strict mode it raises.
    The file listing is small (one row per file) and is broadcast after a size check.
    """
    listing = (
        with_header_check(files)
        .where("loadable")
        .select(
            F.col("file_path").alias("_file"),
            F.col("file_modification_time").alias("source_file_modification_time"),
        )
    )
    joined = rows.join(broadcast_if_bounded(listing), rows["file_path"] == F.col("_file"), "inner")
    date = parsing.lenient_compact_date(F.col("date"))
    value = parsing.lenient_long(F.col("data_value"))
    if strict:
        date = parsing.strict(date, F.col("date"), "date")
        value = parsing.strict(value, F.col("data_value"), "data_value")
    return joined.select(
        F.col("id").alias("station_id"),
        date.alias("date"),
        value.alias("data_value"),
        F.col("m_flag"),
        F.col("q_flag"),
        F.col("s_flag"),
        F.col("obs_time"),
        F.col("element"),
        F.col("file_path").alias("source_file_path"),
        F.col("source_file_modification_time").cast("timestamp"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def first_bad_text(rows: DataFrame, files: DataFrame) -> str | None:
    """What a strict load would fail on: a date or value of a loadable file that doesn't parse, if any."""
    loadable = with_header_check(files).where("loadable").select("file_path")
    date, value = F.col("date"), F.col("data_value")
    bad_date = date.isNotNull() & parsing.lenient_compact_date(date).isNull()
    bad_value = value.isNotNull() & parsing.lenient_long(value).isNull()
    found = rows.where(bad_date | bad_value).join(loadable, "file_path", "left_semi").select(
        F.when(bad_date, F.concat(F.lit("unparsable date: '"), date, F.lit("'"))).otherwise(
            F.concat(F.lit("unparsable data_value: '"), value, F.lit("'"))
        )
    ).first()
    return found[0] if found else None


class UnparsableObservations(ValueError):
    """A strict load found a date or value it cannot parse; nothing was written."""


# ---------------------------------------------------------------------------------------
# Reading real CSV files
# ---------------------------------------------------------------------------------------


def observation_lines(
    spark: SparkSession,
    path: str | list[str],
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Text lines of observation files with their file path, modification time and split start.

    ``path`` may be a folder, a glob such as ``root/csv/by_year/*/*.csv``, or a list of them. As a
    stream, only files not yet recorded in the checkpoint are read, whatever their
    modification time.
    """
    if streaming:
        reader = spark.readStream.format("text").option("maxFileAge", NO_FILE_AGE_LIMIT)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.format("text")
    return reader.load(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )


def bind_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split static text lines of CSV files into (raw rows, file listing).

    A file's header is its first line: the first line read from the split that
    starts at byte 0. Only split-start lines take part in finding it, and the
    listing (one row per file) is broadcast back to bind every data line's fields
    by name.
    """
    tagged = lines.withColumn("_pos", F.monotonically_increasing_id())
    first = (
        tagged.where(F.col("_block_start") == 0)
        .groupBy("file_path")
        .agg(
            F.min_by(F.struct("value", "file_modification_time", "_pos"), F.col("_pos")).alias("h")
        )
        .select(
            "file_path",
            F.col("h.value").alias("header"),
            F.col("h.file_modification_time").alias("file_modification_time"),
            F.col("h._pos").alias("_header_pos"),
        )
    )
    listing = first.select("file_path", "header", "file_modification_time")
    names = header_names(F.col("header"))
    # Each file's field positions are resolved once, in the small broadcast side.
    positions = [F.array_position(names, c.upper()).cast("int").alias(f"_p_{c}") for c in RAW_COLUMNS]
    binder = first.select(F.col("file_path").alias("_file"), "_header_pos", *positions)
    data = (
        tagged.join(broadcast_if_bounded(binder), tagged["file_path"] == F.col("_file"), "inner")
        .where(F.col("_pos") != F.col("_header_pos"))
        # Split each line once; the fields below only index into it.
        .select(F.split(F.col("value"), ",", -1).alias("_f"), "file_path", *[f"_p_{c}" for c in RAW_COLUMNS])
    )

    def bound(name: str) -> Column:
        idx = F.col(f"_p_{name}")
        text = F.when(idx > 0, F.try_element_at(F.col("_f"), F.greatest(idx, F.lit(1))))
        return F.when(text != "", text).alias(name)

    rows = data.select(*[bound(c) for c in RAW_COLUMNS], F.col("file_path"))
    return rows, listing


def read_observation_files(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Raw rows and file listing of the CSV files under ``path`` (batch)."""
    return bind_lines(observation_lines(spark, path))
