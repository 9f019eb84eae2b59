"""Distribution reports: approximate distinct counts and quantiles, and exact percentiles.

The approximate ones use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``), which aggregate map-side
and cost one small shuffle whatever the data size.

Exact percentiles count each (station, month, value) first. A station-month then
holds at most one row per distinct raw value (a few thousand tenths of a degree),
so the running count over its values is a bounded window however many times rows
were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.slices import slice_observations


def approx_stations_per_element_year(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per element and year; 1% relative standard deviation by default."""
    return valid.groupBy("element", F.year("date").alias("year")).agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_station_count")
    )


def approx_tmax_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily highs per country code and calendar month."""
    rows = slice_observations(valid, element="TMAX")
    q = F.percentile_approx("data_value", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.substring("station_id", 1, 2).alias("country_code"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "country_code",
            "month",
            "n_values",
            (F.col("_q")[0] / F.lit(10.0)).alias("p50_tmax_c"),
            (F.col("_q")[1] / F.lit(10.0)).alias("p90_tmax_c"),
        )
    )


def nearest_rank_percentiles(
    rows: DataFrame, group: list[str], value: str, quantiles: dict[str, tuple[int, int]]
) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    ``quantiles`` maps an output name to a fraction ``num / den``; the percentile is the
    smallest value v with at least ``num / den`` of the group's values <= v, compared
    in integers as ``den * cumulative >= num * n``.
    """
    counted = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group)
    running = counted.select(
        *group, value, F.sum("_c").over(w_run).alias("_cum"), F.sum("_c").over(w_all).alias("_n")
    )
    aggs = [F.first("_n").alias("n_values")]
    for name, (num, den) in quantiles.items():
        aggs.append(F.min(F.when(F.col("_cum") * den >= F.col("_n") * num, F.col(value))).alias(name))
    return running.groupBy(*group).agg(*aggs)


def tmax_percentiles(valid: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles (nearest rank) of daily highs per station and month."""
    rows = slice_observations(valid, element="TMAX").select(
        "station_id", F.month("date").alias("month"), "data_value"
    )
    p = nearest_rank_percentiles(
        rows, ["station_id", "month"], "data_value", {"_p10": (1, 10), "_p50": (1, 2), "_p90": (9, 10)}
    )
    return p.select(
        "station_id",
        "month",
        F.col("n_values").cast("bigint").alias("n_values"),
        (F.col("_p10") / F.lit(10.0)).alias("p10_tmax_c"),
        (F.col("_p50") / F.lit(10.0)).alias("p50_tmax_c"),
        (F.col("_p90") / F.lit(10.0)).alias("p90_tmax_c"),
    )
