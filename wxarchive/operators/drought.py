"""How unusually dry or wet the last months were, by the standardized precipitation index."""

from __future__ import annotations

from math import lgamma
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: The index is held within so many standard deviations.
FARTHEST = 3.0
#: Means of precipitation less than this apart, in mm a day, count as equal.
EQUAL_BELOW_MM = 1e-9


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution with scale 1 that lies below `x`, which is over 0."""
    # For high shapes the cube root of x is normally distributed, to within about 1 / shape.
    high = shape > 1e5
    out = np.zeros(len(x))
    cubes = ((x[high] / shape[high]) ** (1 / 3) - (1 - 1 / (9 * shape[high]))) * 3 * np.sqrt(shape[high])
    out[high] = [NormalDist().cdf(z) for z in cubes]
    s, y = shape[~high], x[~high]
    term = np.exp(s * np.log(y) - y - np.array([lgamma(v + 1) for v in s]))
    total, k = np.where((term == 0) & (y > s), 1.0, term), 0
    while (term > 1e-17 * total).any():
        k += 1
        term = term * y / (s + k)
        total = total + term
    out[~high] = np.minimum(total, 1)
    return out


@F.pandas_udf(DoubleType())
def index_of(mean: pd.Series, zeros: pd.Series, shape: pd.Series, scale: pd.Series) -> pd.Series:
    """The normal quantile of each mean's rank in its distribution; NULL where none was fitted."""
    out, fitted = np.full(len(mean), np.nan), shape.notna().to_numpy()
    mean, zeros, shape, scale = (c.to_numpy(float)[fitted] for c in (mean, zeros, shape, scale))
    share, wet = np.zeros(len(mean)), mean > 0
    share[wet] = gamma_share(shape[wet], mean[wet] / scale[wet])
    normal = NormalDist()
    rank = np.clip(zeros + (1 - zeros) * share, normal.cdf(-FARTHEST), normal.cdf(FARTHEST))
    out[fitted] = np.clip([normal.inv_cdf(p) for p in rank], -FARTHEST, FARTHEST)
    return pd.Series(out)


def drought_index(daily: DataFrame, months: int = 3, min_years: int = 20, min_pct: float = 80) -> DataFrame:
    """Standardized precipitation index per station and month, over the ``months`` that end with it.

    A period counts if ``min_pct`` percent of its days have an amount. Its mean is ranked among the
    station's periods that end in the same calendar month, of which there must be ``min_years``, by a
    gamma distribution fitted to the wet ones. ``spi`` is NULL where these don't differ. Negative
    amounts, and rows without a station, don't count. Windows hold a station's months, never its days.
    """
    amounts = daily.where(F.col("station_id").isNotNull() & (F.col("prcp_mm") >= 0))
    monthly = amounts.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("prcp_mm").alias("sum"), F.count(F.lit(1)).alias("days")
    )
    last = Window.partitionBy("station_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(1 - months, 0)
    first_day = F.make_date("year", "month", F.lit(1))
    length = F.datediff(F.add_months(first_day, 1), F.add_months(first_day, 1 - months))
    periods = monthly.select("station_id", "year", "month", F.sum("sum").over(last).alias("sum"), F.sum("days").over(last).alias("days"), length.alias("length"))
    periods = periods.where(F.col("days") * 100 >= F.lit(min_pct) * F.col("length")).withColumn("mean_mm", F.col("sum") / F.col("days"))

    alike = Window.partitionBy("station_id", "month")
    wet = F.when(F.col("mean_mm") > 0, F.col("mean_mm"))
    periods = periods.select(
        "station_id", "year", "month", "mean_mm", F.count(F.lit(1)).over(alike).cast("int").alias("year_count"),
        F.count(wet).over(alike).alias("wet"), F.avg(wet).over(alike).alias("wet_mean"), F.avg(F.log(wet)).over(alike).alias("wet_log"),
        (F.max(wet).over(alike) - F.min(wet).over(alike)).alias("spread"),
    )
    a = F.greatest(F.log("wet_mean") - F.col("wet_log"), F.lit(1e-15))  # rounding may leave it at 0
    shape = F.when(F.col("spread") > EQUAL_BELOW_MM, (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a))
    spi = index_of("mean_mm", 1 - F.col("wet") / F.col("year_count"), shape, F.col("wet_mean") / shape)
    return periods.where(F.col("year_count") >= min_years).select("station_id", "year", "month", "mean_mm", "year_count", spi.alias("spi"))
