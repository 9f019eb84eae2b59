"""What the archive held for an observation, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.analytics import NEWEST_FIRST
from wxarchive.operators.sizing import broadcast_if_bounded, tasks_for


def observation_history(weather: DataFrame, files: DataFrame) -> DataFrame:
    """Periods in which the current row's value and quality flag of a station, date and element stay the same.

    A file's rows are known from its ``landed_at`` on. The current row is always that of the newest
    file known by then (``current_state``), so a late file with an older modification time changes
    nothing. ``valid_to`` is NULL for what holds now.
    """
    key = ["station_id", "date", "element"]
    landed = files.select(F.col("file_path").alias("source_file_path"), F.col("landed_at").cast("timestamp").alias("landed_at"))
    known = weather.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).join(broadcast_if_bounded(landed), "source_file_path")
    # Files that landed together count together; most keys have a single row left after this.
    known = known.repartition(tasks_for(known), *key).groupBy(*key, "landed_at").agg(F.max(F.struct(*NEWEST_FIRST)).alias("newest"))
    of_key = Window.partitionBy(*key).orderBy("landed_at")
    current = F.max("newest").over(of_key)
    states = known.select(*key, "landed_at", F.struct(current["data_value"].alias("data_value"), current["q_flag"].alias("q_flag")).alias("now"))
    states = states.withColumn("before", F.lag("now").over(of_key))
    starts = states.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        *key, "now.data_value", "now.q_flag", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(of_key).alias("valid_to")
    )
