"""Incremental loading of newly landed observation files with Structured Streaming.

The file source discovers files under a landing path and records them in the
checkpoint, so each file is read once however many runs there are. There is no
file-age cutoff: a file with an old modification time that lands late is still read.
Runs use ``trigger(availableNow=True)``: process every file present, then stop.

Each micro-batch goes through ``foreachBatch``. Headers differ between files, so the
batch's lines are bound to their own file's header (``bind_lines``), parsed into
weather rows, and written by one or more sinks. Every sink is idempotent per batch
id, so a batch replayed after a failure (Spark replays the same files under the
same id) leaves no duplicates:

* ``WeatherAppend``: appends to the weather table as load ``<name>-<batch id>``,
  replaced if the batch runs again. It can keep only valid rows.
* ``CountsByElementYear``: per-batch partial counts in a table partitioned by batch
  id; the running totals are their sum.
* ``CurrentStateMerge``: merges the batch into a keyed current-state table,
  rewriting only the year partitions the batch touches; newest file wins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxarchive import tables
from wxarchive.operators.slices import valid_observations
from wxarchive.sinks import tables as store
from wxarchive.sinks.current import merge_observations
from wxarchive.sinks.scratch import checkpoint_root
from wxarchive.sources import observations


def weather_rows_of_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weather rows, file listing with header check) of one micro-batch of lines."""
    return parsed(*observations.bind_lines(lines))


def parsed(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weather rows, file listing with header check) of raw rows and their files."""
    return observations.parse_observations(rows, files), observations.with_header_check(files)


class WeatherAppend:
    """Append a batch's weather rows to a weather-shaped table as its own load id."""

    def __init__(self, wh: store.Warehouse, name: str, spec: tables.TableSpec = tables.WEATHER, only_valid: bool = False):
        self.wh, self.name, self.spec, self.only_valid = wh, name, spec, only_valid

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id:012d}"

    def __call__(self, weather: DataFrame, files: DataFrame, batch_id: int) -> None:
        rows = valid_observations(weather, require_date=False) if self.only_valid else weather
        store.write_load(self.wh, rows, self.load_id(batch_id), spec=self.spec)


class RejectedFilesLog:
    """Record the files of a batch whose header lacks a required column, each file once."""

    def __init__(self, wh: store.Warehouse, name: str):
        self.wh, self.name = wh, name

    def __call__(self, weather: DataFrame, files: DataFrame, batch_id: int) -> None:
        store.log_rejected(self.wh, files, f"{self.name}-{batch_id:012d}")


class CountsByElementYear:
    """Running row counts per element and year, kept as per-batch partial counts."""

    SPEC = tables.TableSpec(
        name="observation_counts",
        ddl="element STRING, year INT, row_count BIGINT",
        comment="Per-batch counts of loaded observations by element and year; totals are their sum.",
    )

    def __init__(self, wh: store.Warehouse, name: str):
        self.wh, self.name = wh, name

    def __call__(self, weather: DataFrame, files: DataFrame, batch_id: int) -> None:
        partial = weather.groupBy("element", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("row_count"))
        store.write_partition(self.wh, self.SPEC, partial, f"{self.name}-{batch_id:012d}")

    def totals(self) -> DataFrame:
        parts = self.wh.table(self.SPEC)
        return parts.groupBy("element", "year").agg(F.sum("row_count").cast("bigint").alias("row_count"))


class CurrentStateMerge:
    """Merge a batch into the table keyed by (station_id, date, element); the newest file wins."""

    def __init__(self, wh: store.Warehouse):
        self.wh = wh

    def __call__(self, weather: DataFrame, files: DataFrame, batch_id: int) -> None:
        merge_observations(self.wh, weather)


# Files per micro-batch. A run still takes every new file (in several batches), but a
# first run over a whole archive never becomes one batch that must be kept at once.
DEFAULT_FILES_PER_TRIGGER = 200


def run_observation_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sinks: Sequence,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    query_name: str | None = None,
) -> StreamingQuery:
    """Process every observation file under ``landing`` not yet in ``checkpoint``, then stop.

    ``landing`` is a folder or glob of CSV files; ``sinks`` are called per batch with
    (weather rows, file listing, batch id). Batches hold at most
    ``max_files_per_trigger`` files (``None`` for no limit).
    """
    lines = observations.observation_lines(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return run_batches(lines, weather_rows_of_batch, checkpoint, sinks, query_name)


def run_batches(
    source: DataFrame,
    read: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    checkpoint: str,
    sinks: Sequence,
    query_name: str | None = None,
) -> StreamingQuery:
    """Give what ``source`` has beyond ``checkpoint`` to the sinks, batch by batch, then stop.

    ``read`` turns a batch into (weather rows, file listing with header check).
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Several actions read the batch (headers, size checks, each sink): keep its
        # rows once, memory first and spilling to disk, instead of rereading the files.
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weather, files = read(kept)
            files = files.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for sink in sinks:
                    sink(weather, files, batch_id)
            finally:
                files.unpersist()
        finally:
            kept.unpersist()

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    return q
