"""Load jobs: publish the dimensions and the fact table, document and tag them.

Each job takes ``(spark, folder)`` (the folder of raw inputs) and an optional
``Warehouse``; the default is a database named after the input folder, under the
session's warehouse directory. Jobs return the rows they published, read back from
storage.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.operators import recheck
from wxarchive.operators.analytics import current_state
from wxarchive.plans.inputs import ArchiveInputs
from wxarchive.sinks import compaction
from wxarchive.sinks import docs as docs_sink
from wxarchive.sinks import tables as store
from wxarchive.sinks.current import merge_observations
from wxarchive.sinks.scratch import kept
from wxarchive.sources import fixed_width, observations

DEFAULT_TAGS = {"managed_by": "weather-archive", "area": "sources", "dir_name": "weather_daily"}


class UnparsableStationLine(ValueError):
    """A strict station load found a coordinate or elevation that is not a number."""


def default_warehouse(spark: SparkSession, folder: str) -> store.Warehouse:
    """The warehouse used when a job gets only an input folder: a database named after the folder.

    Two archives loaded in one session or warehouse directory never share tables or
    a file ledger (their landed files can have the same relative paths).
    """
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return store.Warehouse(spark, database=f"weather_archive_{tag}")


def _wh(spark: SparkSession, wh: store.Warehouse | None, folder: str) -> store.Warehouse:
    return wh or default_warehouse(spark, folder)


# Dimensions ------------------------------------------------------------------------------


def load_countries(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Replace the countries table with every line of the country file."""
    return store.refresh_table(_wh(spark, wh, folder), tables.COUNTRIES, ArchiveInputs(spark, folder).country_rows())


def load_states(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Replace the states table with every line of the state file."""
    return store.refresh_table(_wh(spark, wh, folder), tables.STATES, ArchiveInputs(spark, folder).state_rows())


def load_stations(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Replace the stations table, failing (and leaving the table as it was) on a bad number."""
    lines = ArchiveInputs(spark, folder).raw("station_lines")
    bad = fixed_width.first_bad_station_line(lines)
    if bad is not None:
        raise UnparsableStationLine(f"station line with a non-numeric coordinate or elevation: {bad!r}")
    return store.refresh_table(_wh(spark, wh, folder), tables.STATIONS, fixed_width.stations_from_lines(lines, strict=True))


def load_stations_lenient(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Replace the stations table; numbers that do not parse become NULL."""
    rows = ArchiveInputs(spark, folder).station_rows(strict=False)
    return store.refresh_table(_wh(spark, wh, folder), tables.STATIONS, rows)


# The fact table ----------------------------------------------------------------------------


def ingest_observations(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Append every landed file not loaded yet to the weather table (lenient parsing); return the table.

    Each file is loaded once, however often this runs. Files that lack a required column
    are listed in ``rejected_files``.
    """
    return _ingest(_wh(spark, wh, folder), folder, strict=False)


def ingest_observations_strict(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """As ``ingest_observations``, but any bad date or value fails the load and leaves the table as it was.

    The rows of all loadable files are checked, also of those loaded before.
    """
    return _ingest(_wh(spark, wh, folder), folder, strict=True)


def _ingest(wh: store.Warehouse, folder: str, strict: bool) -> DataFrame:
    i = ArchiveInputs(wh.spark, folder)
    append_new_files(wh, i.raw("observation_rows"), i.raw("landed_files"), strict)
    return wh.table(tables.WEATHER)


def append_new_files(wh: store.Warehouse, rows: DataFrame, files: DataFrame, strict: bool = False) -> int:
    """Append the loadable files not in the ledger yet; return how many files were taken.

    Several loads may run at the same time: one that finds its files taken in the meantime starts
    again with the rest. A run that was cut short can simply be repeated. ``strict`` first checks the
    rows of all loadable files and raises on a bad date or value.
    """
    if strict and (bad := observations.first_bad_text(rows, files)) is not None:
        raise observations.UnparsableObservations(bad)
    wh.ensure(tables.REJECTED_FILES, partition_by=(store.LOAD_ID,))
    while True:
        load_id = store.next_load(wh)
        store.settle_loads(wh)
        new = observations.with_header_check(files).join(store.loaded_file_paths(wh), "file_path", "left_anti")
        loadable, rejected = new.agg(F.count_if("loadable"), F.count_if(~F.col("loadable"))).first()
        if not loadable + rejected:
            return 0
        refused = f"rejected-{uuid4().hex}"
        if rejected:
            store.log_rejected(wh, new, refused)
        if store.write_load(wh, observations.parse_observations(rows, new), load_id, files=new, claim=True):
            return loadable
        if rejected:
            wh.drop_loads(tables.REJECTED_FILES.name, {refused})


def upsert_observations(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Merge every landed file into the table with one row per station, date and element; return it."""
    return merge_observations(_wh(spark, wh, folder), ArchiveInputs(spark, folder).weather())


TEMPERATURES_CLEAN = tables.TableSpec(
    name="temperatures_clean",
    ddl=tables.WEATHER.ddl,
    comment="Current daily highs and lows that passed the archive's checks and the repeated ones.",
)
TEMPERATURES_SUSPECT = tables.TableSpec(
    name="temperatures_suspect",
    ddl="station_id STRING, date DATE, element STRING, data_value BIGINT, new_flag STRING",
    comment="Daily highs and lows kept out of temperatures_clean, with the letter of the check that found them.",
)


def recheck_temperatures(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Check the current highs and lows again; replace the clean table and the suspect one, and return the latter."""
    wh = _wh(spark, wh, folder)
    checked = kept(recheck.recheck_temperatures(current_state(ArchiveInputs(spark, folder).weather())))
    store.refresh_table(wh, TEMPERATURES_CLEAN, checked.where("new_flag IS NULL"))
    return store.refresh_table(wh, TEMPERATURES_SUSPECT, checked.where("new_flag IS NOT NULL"))


def ingest_files(spark: SparkSession, landing: str, wh: store.Warehouse) -> int:
    """Append the CSV files under ``landing`` (a folder or glob) that the ledger has not seen.

    A batch counterpart of the stream for a folder of real files: headers are bound
    per file, rejected files contribute nothing, and rerunning adds nothing.
    Returns how many files were taken.
    """
    rows, files = observations.read_observation_files(spark, landing)
    return append_new_files(wh, rows, files)


def compact_weather_table(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Load the landed files month by month, compact the weather table, and report its files per year.

    Without a warehouse, the table lives in a database of its own beside the folder's others.
    """
    usual = default_warehouse(spark, folder)
    wh = wh or store.Warehouse(spark, database=f"{usual.database}_monthly")
    i = ArchiveInputs(spark, folder)
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz")), "yyyy-MM")
    files = i.raw("landed_files").withColumn("month", month)
    for found in files.select("month").distinct().orderBy("month").collect():
        append_new_files(wh, i.raw("observation_rows"), files.where(F.col("month") == found["month"]).drop("month"))
    compaction.compact(wh)
    return compaction.files_by_year(wh)


def write_clustered_weather(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Write the weather rows partitioned by year and sorted by station and date; return them read back."""
    wh = _wh(spark, wh, folder)
    path = wh.location("weather_by_year")
    store.write_clustered(ArchiveInputs(spark, folder).weather(), path)
    return store.read_clustered(spark, path)


# The whole load ----------------------------------------------------------------------------


def refresh_dimensions(spark: SparkSession, folder: str, wh: store.Warehouse) -> None:
    load_countries(spark, folder, wh)
    load_states(spark, folder, wh)
    load_stations_lenient(spark, folder, wh)


def publish(spark: SparkSession, folder: str, wh: store.Warehouse) -> None:
    """Refresh the three dimensions and append observation files not loaded yet."""
    refresh_dimensions(spark, folder, wh)
    i = ArchiveInputs(spark, folder)
    append_new_files(wh, i.raw("observation_rows"), i.raw("landed_files"))


def table_counts(wh: store.Warehouse) -> DataFrame:
    counts = [(spec.name, wh.table(spec).count()) for spec in tables.PUBLISHED]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_ingest(
    spark: SparkSession,
    folder: str,
    wh: store.Warehouse | None = None,
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Refresh the dimensions, append new observation files, then document and tag the four tables.

    Returns each published table's row count after the run. A second run with no new
    files changes no count, and comments survive the dimension refresh.
    """
    wh = _wh(spark, wh, folder)
    publish(spark, folder, wh)
    i = ArchiveInputs(spark, folder)
    docs_sink.document_tables(wh, i.raw("table_docs"))
    t = {**DEFAULT_TAGS, **(tags or {})}
    docs_sink.tag_tables(wh, tuple(s.name for s in tables.PUBLISHED), t["managed_by"], t["dir_name"], t["area"])
    return table_counts(wh)


def document_tables(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Publish the tables if needed, then apply the documentation table; one status per doc row."""
    wh = _wh(spark, wh, folder)
    publish(spark, folder, wh)
    return docs_sink.document_tables(wh, ArchiveInputs(spark, folder).raw("table_docs"))


def tag_tables(
    spark: SparkSession, folder: str, wh: store.Warehouse | None = None, tags: dict[str, str] | None = None
) -> DataFrame:
    """Publish the tables if needed, then set the three tags on each; one status per table."""
    wh = _wh(spark, wh, folder)
    publish(spark, folder, wh)
    t = {**DEFAULT_TAGS, **(tags or {})}
    return docs_sink.tag_tables(wh, tuple(s.name for s in tables.PUBLISHED), t["managed_by"], t["dir_name"], t["area"])


def data_dictionary(spark: SparkSession, folder: str, wh: store.Warehouse | None = None) -> DataFrame:
    """Run the whole load, then list every declared column with its type, comment and status."""
    wh = _wh(spark, wh, folder)
    run_ingest(spark, folder, wh)
    return docs_sink.data_dictionary(wh)
