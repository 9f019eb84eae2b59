"""The whole load from the archive's real files: three fixed-width text files and a folder of CSV files.

A run replaces the three dimensions, appends the CSV files that no run has taken yet, and then
documents and tags the tables. Files are listed without being read, and known ones never are, so a
run with nothing new reads no observation. A run that was cut short is simply repeated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.plans.loading import DEFAULT_TAGS, append_new_files
from wxarchive.sinks import docs as docs_sink
from wxarchive.sinks import tables as store
from wxarchive.sources import fixed_width, observations

#: Files of one load; more new ones make several loads.
FILES_PER_LOAD = 10_000


@dataclass(frozen=True)
class ArchiveFiles:
    """Where an archive's files are: paths under ``root``, which may be on any Hadoop file system."""

    root: str
    countries: str = "countries.txt"
    states: str = "states.txt"
    stations: str = "stations.txt"
    observations: str = "csv"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def relative(self, path: str) -> Column:
        """A path column of Spark's file metadata as a name under ``root``."""
        tail = re.sub(r"^\w+:/*", "", self.root).strip("/") + "/"
        name = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
        return F.substring(name, F.locate(tail, name) + F.lit(len(tail)), F.length(name))


def listing(wh: store.Warehouse, files: ArchiveFiles) -> DataFrame:
    """The CSV files of the archive: ``file_path`` under its root, and ``uri``. No file is opened."""
    reader = wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    found = reader.load(files.path(files.observations)).select(F.col("_metadata.file_path").alias("uri"), "path")
    return found.select(files.relative("uri").alias("file_path"), F.col("path").alias("uri"))


def append_files(wh: store.Warehouse, files: ArchiveFiles) -> int:
    """Append the CSV files that the ledger doesn't list; return how many were loaded."""
    loaded = 0
    while True:
        store.settle_loads(wh)
        new = listing(wh, files).join(store.loaded_file_paths(wh), "file_path", "left_anti")
        paths = [r["uri"] for r in new.orderBy("file_path").limit(FILES_PER_LOAD).collect()]
        if not paths:
            return loaded
        rows, headers = observations.read_observation_files(wh.spark, paths)
        name = files.relative("file_path")
        loaded += append_new_files(wh, rows.withColumn("file_path", name), headers.withColumn("file_path", name))


def ingest(wh: store.Warehouse, files: ArchiveFiles, docs: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Run the whole load and return its report (``load_report``)."""
    spark = wh.spark
    store.refresh_table(wh, tables.COUNTRIES, fixed_width.read_countries(spark, files.path(files.countries)))
    store.refresh_table(wh, tables.STATES, fixed_width.read_states(spark, files.path(files.states)))
    store.refresh_table(wh, tables.STATIONS, fixed_width.read_stations(spark, files.path(files.stations), strict=False))
    append_files(wh, files)
    docs_sink.document_tables(wh, docs)
    t = {**DEFAULT_TAGS, **(tags or {})}
    docs_sink.tag_tables(wh, tuple(s.name for s in tables.PUBLISHED), t["managed_by"], t["dir_name"], t["area"])
    return load_report(wh, files)


def load_report(wh: store.Warehouse, files: ArchiveFiles) -> DataFrame:
    """One row per file ever taken: ``source_file, table_name, status`` and the rows its table holds from it."""
    named = [(files.countries, tables.COUNTRIES), (files.states, tables.STATES), (files.stations, tables.STATIONS)]
    texts = [(name, spec.name, "loaded", wh.table(spec).count()) for name, spec in named]
    dimensions = wh.spark.createDataFrame(texts, "source_file string, table_name string, status string, row_count long")
    rejected = wh.table(tables.REJECTED_FILES).select("file_path", F.lit("rejected").alias("status")).distinct()
    taken = wh.table(store.ledger_spec(tables.WEATHER)).groupBy("file_path").agg(F.sum("row_count").alias("row_count"))
    status = F.coalesce("status", F.lit("loaded")).alias("status")
    return dimensions.union(
        taken.join(rejected, "file_path", "left").select("file_path", F.lit(tables.WEATHER.name), status, "row_count")
    )
