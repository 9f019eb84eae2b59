"""Reports that depend on where stations are: nearest neighbours and area weights on a sphere."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.climate import climate_normals, temperature_anomalies
from wxarchive.operators.records import plausible, yearly_highs
from wxarchive.operators.sizing import broadcast_if_bounded
from wxarchive.sinks.scratch import kept

EARTH_RADIUS_KM = 6371.0
#: Distances within which neighbours are sought, one after the other; the last spans the globe.
SEARCH_KM = (60.0, 250.0, 1_000.0, 4_000.0, 21_000.0)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def neighbours(stations: DataFrame, others: DataFrame, beyond: float, within: float) -> DataFrame:
    """Pairs of different stations (station_id, latitude, longitude) more than ``beyond`` and up to ``within`` km apart.

    Stations are put into cubes as wide as the distance, so that only those in adjoining cubes meet.
    """
    edge = within / EARTH_RADIUS_KM
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.floor(x / edge).cast("long") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    around = [F.explode(F.sequence(x - 1, x + 1)).alias(name) for x, name in zip(place, "xyz")]
    asked = stations
    for cube in around:
        asked = asked.select("*", cube)
    there = others.select(
        F.col("station_id").alias("other_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        *(x.alias(name) for x, name in zip(place, "xyz")),
    )
    pairs = asked.join(there, ["x", "y", "z"]).where("station_id != other_id")
    pairs = pairs.withColumn("km", distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
    return pairs.where((F.col("km") > beyond) & (F.col("km") <= within)).select("station_id", "other_id", "km")


def on_the_globe(stations: DataFrame) -> DataFrame:
    """Stations with a possible latitude and longitude."""
    return stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def global_temperature_anomaly(daily: DataFrame, stations: DataFrame, years: tuple[int, int], min_pct: float = 80, degrees: int = 5) -> DataFrame:
    """Worldwide monthly anomaly of daily highs, each box of ``degrees`` weighted by its area.

    A box's anomaly is the mean over its stations. A station on an edge belongs to the box north or
    east of it, at the north pole to the last one.
    """
    rows = temperature_anomalies(daily.select("station_id", "date", plausible("tmax_c")), years, min_pct)
    box = on_the_globe(stations).select(
        "station_id",
        F.least(F.floor(F.col("latitude") / degrees), F.lit(90 // degrees - 1)).alias("north"),
        F.floor(F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude")) / degrees).alias("east"),
    )
    boxes = rows.join(broadcast_if_bounded(box), "station_id").groupBy("year", "month", "north", "east")
    boxes = boxes.agg(F.avg("anomaly_c").alias("anomaly"), F.count(F.lit(1)).alias("stations"))
    area = F.sin(F.radians((F.col("north") + 1) * degrees)) - F.sin(F.radians(F.col("north") * degrees))
    return boxes.groupBy("year", "month").agg(
        (F.sum(area * F.col("anomaly")) / F.sum(area)).alias("anomaly_c"),
        F.count(F.lit(1)).alias("box_count"),
        F.sum("stations").alias("station_count"),
    )


def complete_daily_highs(daily: DataFrame, stations: DataFrame, years: tuple[int, int] = (1991, 2020), min_pct: float = 80) -> DataFrame:
    """Every day's high at stations with normals for all months, missing ones estimated from a neighbour.

    The donor is the nearest other such station with a high on that day. It gives its departure from
    its own normal of the month. Neighbours are sought in growing circles, and only for the days that
    closer ones left open.
    """
    first, last = date(years[0], 1, 1), date(years[1], 12, 31)
    highs = daily.select("station_id", "date", plausible("tmax_c"), F.lit(None).cast("double").alias("tmin_c"))
    highs = kept(highs.where(F.col("tmax_c").isNotNull() & F.col("station_id").isNotNull() & F.col("date").between(first, last)).drop("tmin_c"))
    normals = climate_normals(highs.withColumn("tmin_c", F.lit(None).cast("double")), years, min_pct).drop("normal_tmin_c")
    full = normals.groupBy("station_id").count().where("count = 12").select("station_id")
    places = stations.select("station_id", "latitude", "longitude").dropna()
    places = kept(places.join(full, "station_id"))
    normals = kept(normals.join(places.select("station_id"), "station_id").withColumnRenamed("normal_tmax_c", "normal"))
    departures = highs.withColumn("month", F.month("date")).join(broadcast_if_bounded(normals), ["station_id", "month"])
    departures = kept(departures.select("station_id", "date", "tmax_c", (F.col("tmax_c") - F.col("normal")).alias("departure")))
    days = places.select("station_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    none, text = F.lit(None), F.lit(None).cast("string")
    result = departures.select("station_id", "date", "tmax_c", F.lit("observed").alias("source"), text.alias("donor_id"), none.cast("double").alias("distance_km"))
    open_, beyond = kept(days.join(departures, ["station_id", "date"], "left_anti")), -1.0
    donors = departures.select(F.col("station_id").alias("other_id"), "date", "departure")
    for within in SEARCH_KM:
        asking = places.join(open_.select("station_id").distinct(), "station_id")
        found = open_.join(neighbours(asking, places, beyond, within), "station_id").join(donors, ["other_id", "date"])
        found = kept(found.groupBy("station_id", "date").agg(F.min(F.struct("km", "other_id", "departure")).alias("d")))
        normal = found.withColumn("month", F.month("date")).join(broadcast_if_bounded(normals), ["station_id", "month"])
        result = result.union(
            normal.select("station_id", "date", F.col("normal") + F.col("d.departure"), F.lit("estimated"), "d.other_id", "d.km")
        )
        open_, beyond = kept(open_.join(found, ["station_id", "date"], "left_anti")), within
        if open_.isEmpty():
            break
    return result.union(open_.select("station_id", "date", none.cast("double"), F.lit("missing"), text, none.cast("double")))


def periods(series: pd.DataFrame, least: int = 5, limit: float = 8.0) -> pd.DataFrame:
    """Cut a station's yearly differences (year, d) wherever their mean jumps; one row per period."""
    series = series.sort_values("year")
    years, d, out = series["year"].to_numpy(), series["d"].to_numpy(), []

    def cut(a: int, b: int) -> None:
        part, best = d[a:b], (limit, 0)
        spread = part.var(ddof=1) if b - a >= 2 * least else 0.0
        for i in range(least, b - a - least + 1) if spread > 0 else ():
            low, high, mean = part[:i].mean(), part[i:].mean(), part.mean()
            jump = (i * (low - mean) ** 2 + (b - a - i) * (high - mean) ** 2) / spread
            if jump > best[0] + (1e-9 if best[1] else 0):
                best = (jump, i)
        if best[1]:
            cut(a, a + best[1])
            cut(a + best[1], b)
        else:
            out.append((series["station_id"].iloc[0], int(years[a]), int(years[b - 1]), b - a, float(part.mean())))

    cut(0, len(d))
    found = pd.DataFrame(out, columns=["station_id", "first_year", "last_year", "year_count", "mean"])
    return found.assign(shift_c=found["mean"].diff()).drop(columns="mean")


def station_breakpoints(daily: DataFrame, stations: DataFrame, count: int = 5, shared_years: int = 10, min_pct: float = 80) -> DataFrame:
    """Periods of a station's yearly highs between jumps against its ``count`` nearest neighbours.

    Neighbours share at least ``shared_years`` years with the station and are sought in growing
    circles. A period's ``shift_c`` is its mean difference from them minus that of the one before.
    """
    places = on_the_globe(stations).select("station_id", "latitude", "longitude")
    means = kept(yearly_highs(daily, min_pct).join(broadcast_if_bounded(places.select("station_id")), "station_id"))
    places = kept(places.join(means.groupBy("station_id").count().where(F.col("count") >= shared_years), "station_id").drop("count"))
    others = means.select(F.col("station_id").alias("other_id"), "year", F.col("mean").alias("other"))
    asking, beyond, pairs = places, -1.0, None
    for within in SEARCH_KM:
        near = neighbours(asking, places, beyond, within).join(means, "station_id").join(others, ["other_id", "year"])
        near = near.groupBy("station_id", "other_id", "km").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("mean") - F.col("other")).alias("usual"))
        near = near.where(F.col("n") >= shared_years)
        pairs = kept(near if pairs is None else pairs.union(near))
        enough = pairs.groupBy("station_id").count().where(F.col("count") >= count)
        asking, beyond = kept(asking.join(enough, "station_id", "left_anti")), within
        if asking.isEmpty():
            break
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("km", "other_id"))
    pairs = pairs.withColumn("place", place).where(F.col("place") <= count)
    series = pairs.join(means, "station_id").join(others, ["other_id", "year"]).groupBy("station_id", "year")
    series = series.agg(F.avg(F.col("mean") - F.col("other") - F.col("usual")).alias("d"))
    return series.groupBy("station_id").applyInPandas(lambda own: periods(own), "station_id string, first_year int, last_year int, year_count int, shift_c double")
