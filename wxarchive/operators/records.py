"""Long records: broken daily extremes, return levels of rain, and trends that odd years don't distort.

All read the daily station summary. Windows and arrays hold one value per year of a station at most.
"""

from __future__ import annotations

from math import log, pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import days_in_year

#: Daily temperatures outside these degrees Celsius count as missing.
PLAUSIBLE_C = (-90, 60)
#: The Euler-Mascheroni constant, by which the mean of a Gumbel distribution exceeds its mode.
EULER_GAMMA = 0.5772156649


def plausible(name: str) -> Column:
    """A temperature column with impossible values as NULL."""
    return F.when(F.col(name).between(*PLAUSIBLE_C), F.col(name)).alias(name)


def temperature_records(daily: DataFrame, min_years: int = 30) -> DataFrame:
    """Days whose high or low broke the station's own record for that calendar day.

    A day is compared with the same month and day of all earlier years that have a value, of which
    there must be ``min_years``. ``previous_date`` is the latest date with the broken record.
    """
    both = F.array(
        F.struct(F.lit("high").alias("kind"), F.lit(1).alias("sign"), plausible("tmax_c").alias("value")),
        F.struct(F.lit("low").alias("kind"), F.lit(-1).alias("sign"), plausible("tmin_c").alias("value")),
    )
    days = daily.where(F.col("station_id").isNotNull()).select("station_id", "date", F.explode(both).alias("v")).select("station_id", "date", "v.*")
    days = days.where(F.col("value").isNotNull())
    earlier = Window.partitionBy("station_id", F.month("date"), F.dayofmonth("date"), "kind").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    extreme = F.col("sign") * F.col("value")
    days = days.withColumn("last", F.max(F.struct(extreme.alias("extreme"), F.col("date"), F.col("value"))).over(earlier))
    days = days.withColumn("earlier_years", F.count(F.lit(1)).over(earlier).cast("int"))
    return days.where((F.col("earlier_years") >= min_years) & (extreme > F.col("last.extreme"))).select(
        "station_id", "date", "kind", F.col("value").alias("value_c"), F.col("last.value").alias("previous_c"),
        F.col("last.date").alias("previous_date"), "earlier_years",
    )


def rain_return_levels(
    daily: DataFrame, return_years: tuple[int, ...] = (10, 50, 100), min_years: int = 20, min_pct: float = 80
) -> DataFrame:
    """Daily precipitation that a year reaches with probability 1 / ``return_years``, per station.

    A Gumbel distribution is fitted to the yearly maxima by moments. Years observed on less than
    ``min_pct`` percent of their days don't count, and stations need ``min_years`` that do.
    """
    yearly = (
        daily.where(F.col("station_id").isNotNull() & F.col("prcp_mm").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.max("prcp_mm").alias("most"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") * 100 >= F.lit(min_pct) * days_in_year(F.col("year")))
    )
    fits = yearly.groupBy("station_id").agg(
        F.avg("most").alias("mean"), F.stddev_samp("most").alias("spread"), F.count(F.lit(1)).cast("int").alias("year_count"), F.max("most").alias("highest_mm")
    )
    factors = [F.struct(F.lit(t).alias("return_years"), F.lit(-sqrt(6) / pi * (EULER_GAMMA + log(-log(1 - 1 / t)))).alias("factor")) for t in return_years]
    levels = fits.where(F.col("year_count") >= min_years).withColumn("level", F.explode(F.array(*factors)))
    return levels.select(
        "station_id", "level.return_years", (F.col("mean") + F.col("spread") * F.col("level.factor")).alias("level_mm"), "year_count", "highest_mm"
    )


def yearly_highs(daily: DataFrame, min_pct: float = 80) -> DataFrame:
    """Mean daily high per station and year (``station_id, year, mean``), for years observed on enough days."""
    return (
        daily.select("station_id", "date", plausible("tmax_c"))
        .where(F.col("station_id").isNotNull() & F.col("tmax_c").isNotNull())
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.avg("tmax_c").alias("mean"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") * 100 >= F.lit(min_pct) * days_in_year(F.col("year")))
        .drop("days")
    )


def robust_temperature_trend(daily: DataFrame, min_years: int = 10, min_pct: float = 80, equal_below: float = 1e-9) -> DataFrame:
    """Median slope between all pairs of years per station (Theil-Sen), and the Mann-Kendall test of it.

    ``z_score`` tells how far the balance of rises and falls lies from chance, in standard
    deviations. Means less than ``equal_below`` apart count as equal.
    """
    series = yearly_highs(daily, min_pct).groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("s"))
    series = series.where(F.size("s") >= min_years)
    n, s = F.size("s"), F.col("s")
    later = lambda i: F.slice(s, i + 2, n)
    slopes = F.flatten(F.transform(s, lambda a, i: F.transform(later(i), lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"]))))
    sign = lambda a, b: F.when(F.abs(b["mean"] - a["mean"]) < equal_below, 0).when(b["mean"] > a["mean"], 1).otherwise(-1)
    signs = F.flatten(F.transform(s, lambda a, i: F.transform(later(i), lambda b: sign(a, b))))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x + y)
    # A group of t equal means adds t(t-1)(2t+5), so each of its members (t-1)(2t+5).
    alike = F.transform(s, lambda a: F.size(F.filter(s, lambda b: F.abs(b["mean"] - a["mean"]) < equal_below)))
    ties = total(F.transform(alike, lambda t: (t - 1) * (2 * t + 5)))
    found = series.select(
        "station_id", n.alias("year_count"), s[0]["year"].alias("first_year"), F.element_at("s", -1)["year"].alias("last_year"),
        F.array_sort(slopes).alias("slopes"), total(signs).alias("balance"), ((n * (n - 1) * (2 * n + 5) - ties) / F.lit(18.0)).alias("variance"),
    )
    count, balance = F.size("slopes"), F.col("balance")
    middle = lambda i: F.element_at("slopes", i.cast("int"))
    return found.select(
        "station_id", "year_count", "first_year", "last_year",
        ((middle(F.floor((count + 1) / 2)) + middle(F.floor(count / 2) + 1)) / 2).alias("slope_c_per_year"),
        F.when(balance == 0, 0.0).otherwise((balance - F.signum(balance)) / F.sqrt("variance")).alias("z_score"),
    )
