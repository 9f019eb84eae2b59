"""Answers to the archive's questions and related station and trend reports.

Means are computed from exact integer sums: a station's mean is its sum of raw
values over its row count, and thresholds on means are compared as integer
inequalities. Counting distinct days and summing values is done in two plain
aggregation levels, (station, date) then station, which avoids the row expansion of
several DISTINCT aggregates and keeps partial aggregation on every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import days_in_month, days_in_year, month_days_column
from wxarchive.functions.numbers import exact_sum
from wxarchive.functions.units import fahrenheit_to_tenths_c_bounds
from wxarchive.operators.enrich import with_country, with_state
from wxarchive.operators.sizing import broadcast_if_bounded, tasks_for
from wxarchive.operators.slices import select_stations, slice_observations, us_states_only

# ---------------------------------------------------------------------------------------
# Station counts
# ---------------------------------------------------------------------------------------


def stations_by_country(station_lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Question 1: distinct stations per country code found on any station line, with its name."""
    counts = station_lines.groupBy("country_code").agg(F.count_distinct("station_id").alias("station_count"))
    return with_country(counts, countries).select("country_code", "country", "station_count")


def stations_by_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct stations in each of the 50 U.S. states, with the state's name."""
    counts = us_states_only(stations).groupBy("state_code").agg(F.count_distinct("station_id").alias("station_count"))
    return with_state(counts, states).select("state_code", "state", "station_count")


def stations_by_network(station_lines: DataFrame) -> DataFrame:
    """Distinct stations per network code (third character of the id), and how many are U.S. ones."""
    ids = station_lines.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return ids.groupBy(F.substring("station_id", 3, 1).alias("network_code")).agg(
        F.count(F.lit(1)).alias("station_count"),
        F.count_if(F.col("station_id").startswith("US")).alias("us_station_count"),
    )


def country_station_summary(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per country: stations, elevation range, span of observation years and observation count."""
    per_station = (
        weather.where(F.col("date").isNotNull())
        .groupBy("station_id")
        .agg(
            F.min(F.year("date")).alias("_first"),
            F.max(F.year("date")).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    elev = F.when(F.col("elevation") != -999.9, F.col("elevation"))
    return (
        stations.join(per_station, "station_id", "left")
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("station_count"),
            F.min(elev).alias("min_elevation"),
            F.max(elev).alias("max_elevation"),
            F.min("_first").alias("first_year"),
            F.max("_last").alias("last_year"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("observation_count"),
        )
    )


# ---------------------------------------------------------------------------------------
# Per-station, per-period building block
# ---------------------------------------------------------------------------------------


def station_period_stats(rows: DataFrame, period: list[Column], band: tuple[int, int] | None = None) -> DataFrame:
    """Per station and period: distinct days, value sum and row count (and days in a value band).

    Two plain aggregation levels: (station, period, date), then (station, period).
    """
    day_aggs = [exact_sum("data_value").alias("_s"), F.count(F.lit(1)).alias("_n")]
    if band is not None:
        in_band = F.col("data_value").between(band[0], band[1])
        day_aggs.append(F.max(in_band.cast("int")).alias("_b"))
    per_day = rows.groupBy("station_id", *period, "date").agg(*day_aggs)
    period_cols = [c for c in per_day.columns if c not in ("station_id", "date", "_s", "_n", "_b")]
    aggs = [F.count(F.lit(1)).alias("days"), F.sum("_s").cast("double").alias("value_sum"), F.sum("_n").alias("value_count")]
    if band is not None:
        aggs.append(F.sum("_b").alias("days_in_band"))
    return per_day.groupBy("station_id", *period_cols).agg(*aggs)


def _mean_of_station_means(per_station: DataFrame, group: list[str], value: Column, out: str) -> DataFrame:
    return per_station.groupBy(*group).agg(F.avg(value).alias(out), F.count(F.lit(1)).alias("station_count"))


# ---------------------------------------------------------------------------------------
# Question 2 and trends
# ---------------------------------------------------------------------------------------


def snowpack_trend(
    valid: DataFrame,
    stations: DataFrame,
    state: str | None = "CO",
    above_m: float | None = 3048.0,
    month: int = 1,
    min_pct: float = 80,
    by_state: bool = False,
) -> DataFrame:
    """Question 2: mean snow depth (SNWD) of one month by year, each qualifying station weighted equally.

    A station and year qualify when its distinct valid days reach ``min_pct`` percent
    of the month's days. With ``by_state`` the stations are those of the 50 U.S.
    states at any elevation, grouped by state.
    """
    if by_state:
        chosen = us_states_only(stations).select("station_id", "state_code")
    else:
        chosen = select_stations(stations, state=state, above_m=above_m).select("station_id", "state_code")
    rows = slice_observations(valid, element="SNWD", months=(month,)).join(
        broadcast_if_bounded(chosen), "station_id", "inner"
    )
    group = ["state_code"] if by_state else []
    per = station_period_stats(rows, [*[F.col(g) for g in group], F.year("date").alias("year")])
    per = per.where(F.col("days") * 100 >= F.lit(min_pct) * days_in_month(F.col("year"), F.lit(month)))
    mean = F.col("value_sum") / F.col("value_count").cast("double")
    out = _mean_of_station_means(per, [*group, "year"], mean, "mean_depth_mm")
    return out.select(*group, F.col("year").cast("int").alias("year"), "mean_depth_mm", "station_count")


def temperature_trend(
    valid: DataFrame,
    stations: DataFrame | None = None,
    by: str | None = None,
    element: str = "TMAX",
    min_pct: float = 80,
) -> DataFrame:
    """Yearly mean of station means (degrees C) over well-covered stations, with its least-squares slope.

    ``by`` is None (all stations, unknown ids included), ``"country_code"`` or
    ``"state_code"`` (the 50 U.S. states only). The slope window holds one row per
    year of a group, a bounded number.
    """
    rows = slice_observations(valid, element=element)
    per = station_period_stats(rows, [F.year("date").alias("year")])
    per = per.where(F.col("days") * 100 >= F.lit(min_pct) * days_in_year(F.col("year")))
    group: list[str] = []
    if by is not None:
        if stations is None:
            raise ValueError("grouping a trend needs the stations")
        side = stations.select("station_id", "country_code", "state_code")
        if by == "state_code":
            side = us_states_only(side)
        per = per.join(broadcast_if_bounded(side.select("station_id", by)), "station_id", "inner")
        group = [by]
    mean = F.col("value_sum") / F.col("value_count").cast("double") / F.lit(10.0)
    yearly = _mean_of_station_means(per, [*group, "year"], mean, "mean_temp_c")
    w = Window.partitionBy(*[F.col(g) for g in group]) if group else Window.partitionBy()
    return yearly.select(
        *group,
        F.col("year").cast("int").alias("year"),
        "mean_temp_c",
        "station_count",
        F.regr_slope(F.col("mean_temp_c"), F.col("year").cast("double")).over(w).alias("slope_c_per_year"),
    )


# ---------------------------------------------------------------------------------------
# Question 3: destinations
# ---------------------------------------------------------------------------------------


def _destination_stats(
    valid: DataFrame,
    years: tuple[int, int],
    months: tuple[int, ...],
    low_f: float,
    high_f: float,
    min_pct: float,
) -> DataFrame:
    band = fahrenheit_to_tenths_c_bounds(low_f, high_f)
    rows = slice_observations(valid, element="TMAX", years=years, months=months)
    per = station_period_stats(rows, [F.month("date").alias("month")], band=band)
    expected = month_days_column(F.col("month"), years[0], years[1])
    s, n = F.col("value_sum"), F.col("value_count")
    f100 = s * 18 + n * 3200  # n times the mean in hundredths of a degree F, exact
    return per.where(
        (F.col("days") * 100 >= F.lit(min_pct) * expected)
        & (f100 >= n * int(round(low_f * 100)))
        & (f100 <= n * int(round(high_f * 100)))
    ).select(
        F.col("month").cast("int").alias("month"),
        "station_id",
        (f100 / (n * 100).cast("double")).alias("mean_high_f"),
        F.col("days").alias("days_observed"),
        F.col("days_in_band").cast("bigint").alias("days_in_band"),
        (F.col("days_in_band") / F.col("days").cast("double")).alias("_share"),
    )


def _rank_order() -> list[Column]:
    """Share of days in the band, then days observed (both descending), then station id."""
    return [F.col("_share").desc(), F.col("days_observed").desc(), F.col("station_id").asc()]


def recommend_destinations(
    valid: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    states: DataFrame,
    years: tuple[int, int] = (1991, 2020),
    month: int = 2,
    low_f: float = 65.0,
    high_f: float = 80.0,
    min_pct: float = 80,
    k: int = 20,
) -> DataFrame:
    """Question 3: the k stations whose mean daily high of the month fits the band best.

    Rank by the share of observed days inside the band, then days observed, then id.
    Names are joined only to the k chosen rows.
    """
    stats = _destination_stats(valid, years, (month,), low_f, high_f, min_pct)
    top = stats.orderBy(*_rank_order()).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*_rank_order())).alias("rank"))
    attrs = stations.select("station_id", "station_name", "country_code", "state_code", "latitude", "longitude")
    out = ranked.join(attrs, "station_id", "left")
    out = with_state(with_country(out, countries), states)
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "station_id",
        "station_name",
        "country",
        "state",
        "latitude",
        "longitude",
        "mean_high_f",
        "days_observed",
        "days_in_band",
    )


def destinations_all_months(
    valid: DataFrame,
    years: tuple[int, int] = (1991, 2020),
    low_f: float = 65.0,
    high_f: float = 80.0,
    min_pct: float = 80,
    k: int = 20,
) -> DataFrame:
    """The destination ranking for every calendar month at once: top k per month."""
    stats = _destination_stats(valid, years, tuple(range(1, 13)), low_f, high_f, min_pct)
    w = Window.partitionBy("month").orderBy(*_rank_order())
    return (
        stats.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select(
            "month", F.col("rank").cast("int").alias("rank"), "station_id", "mean_high_f", "days_observed", "days_in_band"
        )
    )



# ---------------------------------------------------------------------------------------
# Coverage by place and activity
# ---------------------------------------------------------------------------------------


def coverage_by_country(coverage: DataFrame, stations: DataFrame, countries: DataFrame, min_pct: float = 80) -> DataFrame:
    """Per country: stations, stations meeting ``min_pct`` coverage, and their share."""
    rows = coverage.join(broadcast_if_bounded(stations.select("station_id", "country_code")), "station_id", "inner")
    complete = F.col("observed_days") * 100 >= F.lit(min_pct) * F.col("expected_days")
    counts = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("station_count"), F.count_if(complete).alias("complete_count")
    )
    counts = counts.withColumn("complete_share", F.col("complete_count") / F.col("station_count").cast("double"))
    return with_country(counts, countries).select(
        "country_code", "country", "station_count", "complete_count", "complete_share"
    )


def stations_active_per_year(valid: DataFrame) -> DataFrame:
    """Distinct reporting stations and valid rows per element and year (two aggregation levels)."""
    per_station = valid.groupBy("element", F.year("date").alias("year"), "station_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_station.groupBy("element", "year").agg(
        F.count("station_id").alias("station_count"), F.sum("_n").alias("row_count")
    )


def station_inventory_by_decade(valid: DataFrame, stations: DataFrame, elements: tuple[str, ...]) -> DataFrame:
    """Stations reporting each element per country and decade, to follow how the network grew.

    Country is the station's country code; ids missing from the stations use the
    first two characters of the id. Rows are reduced to one per station, element and
    decade before they meet the station list.
    """
    per = (
        valid.where(F.col("element").isin(list(elements)) & F.col("station_id").isNotNull())
        .groupBy("station_id", "element", (F.floor(F.year("date") / 10) * 10).cast("int").alias("decade"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    side = broadcast_if_bounded(stations.select("station_id", F.col("country_code").alias("_cc")))
    placed = per.join(side, "station_id", "left").withColumn(
        "country_code", F.coalesce(F.col("_cc"), F.substring("station_id", 1, 2))
    )
    return placed.groupBy("country_code", "decade", "element").agg(
        F.count(F.lit(1)).alias("station_count"), F.sum("_n").alias("row_count")
    )


def source_flag_mix(weather: DataFrame) -> DataFrame:
    """Rows and distinct stations per country code (from the id) and source flag, as stored."""
    per_station = (
        weather.where(F.col("station_id").isNotNull())
        .groupBy(F.substring("station_id", 1, 2).alias("country_code"), "s_flag", "station_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_station.groupBy("country_code", "s_flag").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("station_count")
    )


# ---------------------------------------------------------------------------------------
# Current state of revised observations
# ---------------------------------------------------------------------------------------

WEATHER_COLUMNS = (
    "station_id", "date", "data_value", "m_flag", "q_flag", "s_flag", "obs_time", "element",
    "source_file_path", "source_file_modification_time", "ingested_at",
)

# Newest file wins; ties by path, then value and flags, NULL lowest.
NEWEST_FIRST = (
    "source_file_modification_time", "source_file_path", "data_value", "q_flag", "m_flag", "s_flag", "obs_time",
)


def current_state(weather: DataFrame) -> DataFrame:
    """One row per (station_id, date, element): the row of the newest file, whatever the load order.

    Rows are dealt out by key before they are grouped: hardly any repeat within one input split, so
    reducing them there would only sort whole splits in memory.
    """
    key = ["station_id", "date", "element"]
    rest = [c for c in WEATHER_COLUMNS if c not in key]
    known = weather.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    picked = (
        known.repartition(tasks_for(known), *key)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.struct(*NEWEST_FIRST)).alias("_r"))
    )
    return picked.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in WEATHER_COLUMNS])
