"""Stream jobs over an archive whose landed files are kept as tables.

``stage`` copies the rows of the files that landed in a period, with each file's header and
modification time, to a staging folder on shared storage; the stream picks up what is new there.
Every job replays the archive's landings in order: it stages and streams those before a date, then
the later ones, then runs once more with nothing new, all on one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.operators.sizing import broadcast_if_bounded
from wxarchive.plans.inputs import read_input
from wxarchive.sinks import tables as store
from wxarchive.sinks.current import WEATHER_CURRENT
from wxarchive.sources.observations import NO_FILE_AGE_LIMIT, RAW_COLUMNS
from wxarchive.streaming import ingest

#: The first files of an archive land within days; all others follow later.
BACKFILL_END = "2025-01-08"
#: Where the restarted stream stops for the first time.
STOP = "2025-06-01"

STAGED = ", ".join(
    [*(f"{c} STRING" for c in RAW_COLUMNS), "file_path STRING", "header STRING", "file_modification_time TIMESTAMP", "has_row BOOLEAN"]
)
WEATHER_VALID = tables.TableSpec(
    name="weather_valid",
    ddl=tables.WEATHER.ddl,
    comment="Observations with a value that passed every quality check, loaded once per file.",
)


def stage(spark: SparkSession, folder: str, staging: str, since: str | None = None, until: str | None = None) -> None:
    """Add the rows of the files landed from ``since`` on and before ``until`` to the staging folder.

    One more row without values (``has_row`` false) stands for each file, so that files
    without rows are seen, too. The file listing is broadcast after a size check: joined by
    a shuffle, all rows of a file would be sorted in one task.
    """
    files = read_input(spark, folder, "landed_files")
    if since is not None:
        files = files.where(F.col("landed_at") >= F.lit(since).cast("timestamp"))
    if until is not None:
        files = files.where(F.col("landed_at") < F.lit(until).cast("timestamp"))
    files = files.select("file_path", "header", "file_modification_time")
    rows = read_input(spark, folder, "observation_rows").join(broadcast_if_bounded(files), "file_path").withColumn("has_row", F.lit(True))
    both = rows.unionByName(files.withColumn("has_row", F.lit(False)), allowMissingColumns=True)
    both.select(*RAW_COLUMNS, "file_path", "header", "file_modification_time", "has_row").write.mode("append").parquet(staging)


def staged_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weather rows, file listing with header check) of a batch of staged rows."""
    files = batch.select("file_path", "header", "file_modification_time").distinct()
    return ingest.parsed(batch.where("has_row").select(*RAW_COLUMNS, "file_path"), files)


def stream_staged(spark: SparkSession, staging: str, checkpoint: str, sinks: Sequence) -> None:
    """Process everything staged that is not yet in ``checkpoint``, then stop."""
    reader = spark.readStream.schema(STAGED).option("maxFileAge", NO_FILE_AGE_LIMIT)
    source = reader.option("maxFilesPerTrigger", str(ingest.DEFAULT_FILES_PER_TRIGGER)).parquet(staging)
    ingest.run_batches(source, staged_batch, checkpoint, sinks)


def replay(
    spark: SparkSession, folder: str, name: str, make_sinks: Callable[[store.Warehouse], Sequence], cut: str = BACKFILL_END
) -> tuple[store.Warehouse, Sequence]:
    """Stream the files landed before ``cut``, then the others, then nothing new, in a new folder."""
    run = uuid4().hex
    root = f"{ingest.checkpoint_root(spark)}/streams/{name}-{run}"
    wh = store.Warehouse(spark, database=f"{name}_{run}", root=f"{root}/warehouse")
    sinks = make_sinks(wh)
    for period in ({"until": cut}, {"since": cut}, None):
        if period:
            stage(spark, folder, f"{root}/staging", **period)
        stream_staged(spark, f"{root}/staging", f"{root}/checkpoint", sinks)
    return wh, sinks


def stream_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table after streaming every landed file (backfill, later files, a rerun)."""
    wh, _ = replay(
        spark, folder, "stream_observations", lambda wh: [ingest.WeatherAppend(wh, "stream"), ingest.RejectedFilesLog(wh, "stream")]
    )
    return wh.table(tables.WEATHER)


def restart_stream_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table after a run stopped part way through the landings, a restart and a rerun."""
    wh, _ = replay(spark, folder, "restart_stream", lambda wh: [ingest.WeatherAppend(wh, "stream")], cut=STOP)
    return wh.table(tables.WEATHER)


def streaming_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running row counts per element and year, kept across stream runs."""
    _, sinks = replay(spark, folder, "stream_counts", lambda wh: [ingest.CountsByElementYear(wh, "stream")])
    return sinks[0].totals()


def streaming_valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table: streamed rows with a value and a blank quality flag, each file once."""
    wh, _ = replay(
        spark, folder, "stream_valid", lambda wh: [ingest.WeatherAppend(wh, "stream", spec=WEATHER_VALID, only_valid=True)]
    )
    return wh.table(WEATHER_VALID)


def streaming_upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed current-state table after merging every streamed batch; newest file wins."""
    wh, _ = replay(spark, folder, "stream_upsert", lambda wh: [ingest.CurrentStateMerge(wh)])
    return wh.table(WEATHER_CURRENT)
