"""The current-state table: one row per station, date and element, from the newest file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.operators.analytics import current_state
from wxarchive.operators.sizing import tasks_for
from wxarchive.sinks.tables import Warehouse

WEATHER_CURRENT = tables.TableSpec(
    name="weather_current",
    ddl=tables.WEATHER.ddl,
    comment="Current state of each station, date and element: the row of the newest file.",
    key=("station_id", "date", "element"),
)


def merge_observations(wh: Warehouse, weather: DataFrame) -> DataFrame:
    """Merge weather rows into the current-state table and return it.

    The table is partitioned by year of date. Only the years that the rows touch are read,
    merged and written to a new folder, to which those partitions are then pointed. Which row
    wins depends neither on the order of merges nor on repetition, so a merge that was cut short
    can simply run again.
    """
    name = wh.ensure(WEATHER_CURRENT, partition_by=("year",), partition_types={"year": "INT"})
    incoming = weather.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    years = [r[0] for r in incoming.select(F.year("date")).distinct().collect()]
    if years:
        existing = wh.spark.table(name).where(F.col("year").isin(years)).drop("year")
        rows = existing.unionByName(incoming)
        merged = current_state(rows).withColumn("year", F.year("date"))
        folder = wh.new_folder(WEATHER_CURRENT.name)
        # Range partitioning splits a year, and a station holding many of its rows, across tasks.
        keys = ["year", "station_id", "date"]
        merged = merged.repartitionByRange(tasks_for(rows), *keys).sortWithinPartitions(*keys)
        merged.write.partitionBy("year").parquet(folder)
        wh.switch(WEATHER_CURRENT.name, {f"year = {y}": f"{folder}/year={y}" for y in years})
    return wh.table(WEATHER_CURRENT)
