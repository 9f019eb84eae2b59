"""Climate summaries built on one wide row per station and day.

``daily_station_summary`` pivots the five core elements of valid observations into
one row per (station_id, date) with metric values. Every other summary here reads
those daily rows. A station's daily series has at most one row per calendar day, so
even the windows over it (heat-wave runs) hold a bounded number of rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import days_in_month, days_in_year, month_days_column, year_range_filter
from wxarchive.functions.numbers import exact_sum
from wxarchive.operators.sizing import broadcast_if_bounded

# element -> (output column, divisor to metric units)
DAILY_ELEMENTS = {
    "TMAX": ("tmax_c", 10.0),
    "TMIN": ("tmin_c", 10.0),
    "PRCP": ("prcp_mm", 10.0),
    "SNOW": ("snow_mm", None),
    "SNWD": ("snwd_mm", None),
}


def daily_station_summary(valid: DataFrame) -> DataFrame:
    """One row per station and day with the mean valid value of each core element, in metric units."""
    rows = valid.where(F.col("element").isin(list(DAILY_ELEMENTS)) & F.col("date").isNotNull())
    aggs = []
    for element, (name, divisor) in DAILY_ELEMENTS.items():
        mean = F.avg(F.when(F.col("element") == element, F.col("data_value")))
        aggs.append((mean / F.lit(divisor) if divisor else mean).alias(name))
    return rows.groupBy("station_id", "date").agg(*aggs)


def monthly_climate_summary(daily: DataFrame) -> DataFrame:
    """Monthly mean high and low, total precipitation and observed days per station."""
    return daily.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("tmax_c").alias("mean_tmax_c"),
        F.avg("tmin_c").alias("mean_tmin_c"),
        F.sum("prcp_mm").alias("total_prcp_mm"),
        F.count("tmax_c").alias("tmax_days"),
        F.count("tmin_c").alias("tmin_days"),
        F.count("prcp_mm").alias("prcp_days"),
    )


def climate_normals(daily: DataFrame, years: tuple[int, int] = (1991, 2020), min_pct: float = 80) -> DataFrame:
    """Monthly normals of daily high and low per station over a period, where coverage allows."""
    month = F.month("date")
    per = (
        daily.where(year_range_filter(F.col("date"), years[0], years[1]))
        .groupBy("station_id", month.alias("month"))
        .agg(
            F.avg("tmax_c").alias("_tmax"),
            F.count("tmax_c").alias("_ntmax"),
            F.avg("tmin_c").alias("_tmin"),
            F.count("tmin_c").alias("_ntmin"),
        )
    )
    n = month_days_column(F.col("month"), years[0], years[1])
    out = per.select(
        "station_id",
        "month",
        F.when(F.col("_ntmax") * 100 >= F.lit(min_pct) * n, F.col("_tmax")).alias("normal_tmax_c"),
        F.when(F.col("_ntmin") * 100 >= F.lit(min_pct) * n, F.col("_tmin")).alias("normal_tmin_c"),
    )
    return out.where(F.col("normal_tmax_c").isNotNull() | F.col("normal_tmin_c").isNotNull())


def temperature_anomalies(
    daily: DataFrame, years: tuple[int, int] = (1991, 2020), min_pct: float = 80
) -> DataFrame:
    """Monthly mean daily high minus the station's normal for that month, for well-covered months."""
    monthly = (
        daily.where(F.col("tmax_c").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("tmax_c").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    # The normals come from the same monthly sums: one row per year of a station and month.
    same_month = Window.partitionBy("station_id", "month")
    in_period = F.col("year").between(*years)
    total = F.sum(F.when(in_period, F.col("_sum"))).over(same_month)
    days = F.sum(F.when(in_period, F.col("_n"))).over(same_month)
    covered = days * 100 >= F.lit(min_pct) * month_days_column(F.col("month"), *years)
    mean, normal = F.col("_sum") / F.col("_n"), F.col("normal_tmax_c")
    return (
        monthly.withColumn("normal_tmax_c", F.when(covered, total / days))
        .where(normal.isNotNull() & (F.col("_n") * 100 >= F.lit(min_pct) * days_in_month(F.col("year"), F.col("month"))))
        .select("station_id", "year", "month", mean.alias("mean_tmax_c"), normal, (mean - normal).alias("anomaly_c"))
    )


def annual_extremes(valid: DataFrame) -> DataFrame:
    """Yearly highest daily high and lowest daily low per station, each with its earliest date."""
    rows = valid.where(F.col("element").isin("TMAX", "TMIN") & F.col("date").isNotNull())
    # Each value's earliest date first: a hash aggregation that leaves few rows to sort.
    rows = rows.groupBy("station_id", F.year("date").alias("year"), "element", "data_value").agg(F.min("date").alias("date"))
    v, d = F.col("data_value"), F.col("date")
    is_max, is_min = F.col("element") == "TMAX", F.col("element") == "TMIN"
    return rows.groupBy("station_id", "year").agg(
        (F.max(F.when(is_max, v)) / F.lit(10.0)).alias("max_tmax_c"),
        F.min_by(d, F.when(is_max, F.struct(-v, d))).alias("max_tmax_date"),
        (F.min(F.when(is_min, v)) / F.lit(10.0)).alias("min_tmin_c"),
        F.min_by(d, F.when(is_min, F.struct(v, d))).alias("min_tmin_date"),
    )


def precipitation_totals(daily: DataFrame, min_pct: float = 80) -> DataFrame:
    """Yearly precipitation totals per station for years observed on enough days."""
    return (
        daily.where(F.col("prcp_mm").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.sum("prcp_mm").alias("total_prcp_mm"), F.count(F.lit(1)).alias("days_observed"))
        .where(F.col("days_observed") * 100 >= F.lit(min_pct) * days_in_year(F.col("year")))
    )


def snow_season(daily: DataFrame) -> DataFrame:
    """First and last snowfall day, snowy days and total snowfall per station and winter season.

    A season runs from 1 July of year Y to 30 June of Y+1 and is labelled Y.
    """
    season = F.year("date") - F.when(F.month("date") < 7, 1).otherwise(0)
    snowy = F.col("snow_mm") > 0
    return (
        daily.where(F.col("snow_mm").isNotNull())
        .groupBy("station_id", season.alias("season"))
        .agg(
            F.min(F.when(snowy, F.col("date"))).alias("first_snow_date"),
            F.max(F.when(snowy, F.col("date"))).alias("last_snow_date"),
            F.count_if(snowy).alias("snow_days"),
            F.sum("snow_mm").alias("total_snow_mm"),
        )
        .where(F.col("snow_days") > 0)
    )


def frost_dates(daily: DataFrame) -> DataFrame:
    """Last frost before 1 July and first frost from 1 July, and frost days, per station and year."""
    frost = F.col("tmin_c") <= 0
    spring = F.month("date") < 7
    return (
        daily.where(F.col("tmin_c").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.max(F.when(frost & spring, F.col("date"))).alias("last_spring_frost"),
            F.min(F.when(frost & ~spring, F.col("date"))).alias("first_autumn_frost"),
            F.count_if(frost).alias("frost_days"),
        )
    )


def heat_wave_runs(daily: DataFrame, threshold_c: float = 35.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive hot days (daily high at or above the threshold), at least min_days long.

    Consecutive dates minus their position in the station's hot-day sequence share
    one anchor date, which labels the run (gaps and islands).
    """
    hot = daily.where(F.col("tmax_c") >= threshold_c).select("station_id", "date", "tmax_c")
    w = Window.partitionBy("station_id").orderBy("date")
    anchored = hot.withColumn("_anchor", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (
        anchored.groupBy("station_id", "_anchor")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("tmax_c").alias("peak_tmax_c"),
        )
        .where(F.col("days") >= min_days)
        .select("station_id", "start_date", "end_date", "days", "peak_tmax_c")
    )


def degree_days(daily: DataFrame, base_f: float = 65.0) -> DataFrame:
    """Monthly heating and cooling degree days (degrees C) from the daily mean of high and low."""
    base = (base_f - 32) * 5 / 9
    t = (F.col("tmax_c") + F.col("tmin_c")) / 2
    return (
        daily.where(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.sum(F.greatest(F.lit(0.0), F.lit(base) - t)).alias("hdd"),
            F.sum(F.greatest(F.lit(0.0), t - F.lit(base))).alias("cdd"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def diurnal_range(daily: DataFrame) -> DataFrame:
    """Mean daily temperature range per station and calendar month over all years."""
    return (
        daily.where(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.avg(F.col("tmax_c") - F.col("tmin_c")).alias("mean_range_c"), F.count(F.lit(1)).alias("days"))
    )


def precipitation_extremes(daily: DataFrame) -> DataFrame:
    """Wettest day and longest dry spell per station and year.

    The wettest day is the greatest daily precipitation, with its earliest date. A dry
    spell is a maximal run of consecutive calendar days with 0 mm; a missing day or a
    wet day ends it, and a spell counts in the year it starts.
    """
    rain = daily.where(F.col("prcp_mm").isNotNull()).select("station_id", "date", "prcp_mm")
    # Each amount's earliest date first: a hash aggregation that leaves few rows to sort.
    amounts = rain.groupBy("station_id", F.year("date").alias("year"), "prcp_mm").agg(F.min("date").alias("date"))
    wettest = amounts.groupBy("station_id", "year").agg(
        F.max("prcp_mm").alias("max_prcp_mm"),
        F.min_by(F.col("date"), F.struct(-F.col("prcp_mm"), F.col("date"))).alias("max_prcp_date"),
    )
    dry = rain.where(F.col("prcp_mm") == 0)
    w = Window.partitionBy("station_id").orderBy("date")
    spells = (
        dry.withColumn("_anchor", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
        .groupBy("station_id", "_anchor")
        .agg(F.min("date").alias("_start"), F.count(F.lit(1)).alias("_days"))
        .groupBy("station_id", F.year("_start").alias("year"))
        .agg(F.max("_days").cast("int").alias("longest_dry_spell_days"))
    )
    w_, s_ = wettest.alias("w"), spells.alias("s")
    same = F.col("w.station_id").eqNullSafe(F.col("s.station_id")) & (F.col("w.year") == F.col("s.year"))
    return w_.join(s_, same, "left").select(
        F.col("w.station_id").alias("station_id"),
        F.col("w.year").cast("int").alias("year"),
        "max_prcp_mm",
        "max_prcp_date",
        F.coalesce(F.col("longest_dry_spell_days"), F.lit(0)).alias("longest_dry_spell_days"),
    )


def snow_depth_anomalies(valid: DataFrame, month: int = 1, min_pct: float = 80, min_years: int = 3) -> DataFrame:
    """Mean snow depth of a month per station and year against the station's long-term mean for it.

    A station-year counts when its distinct valid days reach ``min_pct`` percent of
    the month. The long-term mean is the mean of the station's counted years (each
    year weighted equally), defined when it has at least ``min_years`` of them.
    """
    rows = valid.where((F.col("element") == "SNWD") & (F.month("date") == month))
    per_day = rows.groupBy("station_id", "date").agg(exact_sum("data_value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    yearly = (
        per_day.groupBy("station_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_days"), F.sum("_s").cast("double").alias("_s"), F.sum("_n").alias("_n"))
        .where(F.col("_days") * 100 >= F.lit(min_pct) * days_in_month(F.col("year"), F.lit(month)))
        .select(
            "station_id",
            F.col("year").cast("int").alias("year"),
            (F.col("_s") / F.col("_n").cast("double")).alias("mean_depth_mm"),
        )
    )
    normals = (
        yearly.groupBy("station_id")
        .agg(F.avg("mean_depth_mm").alias("normal_depth_mm"), F.count(F.lit(1)).alias("_years"))
        .where(F.col("_years") >= min_years)
        .select("station_id", "normal_depth_mm")
    )
    return yearly.join(normals, "station_id").select(
        "station_id",
        "year",
        "mean_depth_mm",
        "normal_depth_mm",
        (F.col("mean_depth_mm") - F.col("normal_depth_mm")).alias("anomaly_mm"),
    )


def wet_day_frequency(daily: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """Share of observed days with at least ``wet_mm`` of precipitation per station and calendar month.

    ``coverage`` is the share of observed days among all days of that month from the station's first
    to its last year with precipitation data.
    """
    rain = daily.where(F.col("prcp_mm").isNotNull() & F.col("station_id").isNotNull())
    months = rain.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
    months = months.agg(F.count_if(F.col("prcp_mm") >= wet_mm).alias("wet"), F.count(F.lit(1)).alias("days"))
    station = Window.partitionBy("station_id")
    months = months.withColumn("first", F.min("year").over(station)).withColumn("last", F.max("year").over(station))
    found = months.groupBy("station_id", "month", "first", "last").agg(F.sum("wet").alias("wet_days"), F.sum("days").alias("days_observed"))
    years = F.sequence("first", "last")
    expected = F.aggregate(years, F.lit(0).cast("bigint"), lambda n, y: n + days_in_month(y, F.col("month")))
    found = found.withColumn("expected_days", expected)
    return found.select(
        "station_id", "month", "wet_days", "days_observed", "expected_days",
        (F.col("wet_days") / F.col("days_observed")).alias("wet_share"), (F.col("days_observed") / F.col("expected_days")).alias("coverage"),
    )


def first_last_freeze_by_state(daily: DataFrame, us_stations: DataFrame, min_pct: float = 80) -> DataFrame:
    """Median last spring and first autumn frost per state and decade, as days of the year.

    ``us_stations`` (``station_id, state_code``) are the stations that count. Each of their years
    with enough observed days weighs the same; years without such a frost are left out of its median.
    """
    observed = daily.where(F.col("tmin_c").isNotNull()).groupBy("station_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("days"))
    years = frost_dates(daily).join(observed, ["station_id", "year"])
    years = years.where(F.col("days") * 100 >= F.lit(min_pct) * days_in_year(F.col("year"))).join(broadcast_if_bounded(us_stations), "station_id")
    spring, autumn = F.dayofyear("last_spring_frost"), F.dayofyear("first_autumn_frost")
    return years.groupBy("state_code", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.median(spring).alias("median_last_spring_day"), F.median(autumn).alias("median_first_autumn_day"),
        F.count(F.lit(1)).alias("station_years"), F.count(spring).alias("spring_frosts"), F.count(autumn).alias("autumn_frosts"),
    )
