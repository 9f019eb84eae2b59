"""Data-quality jobs: key audits, orphans, coverage, gaps and load reports.

Every report aggregates before it joins: fact rows are first reduced with partial
(map-side) aggregation to one row per key, and only those small results meet the
dimensions. A station that holds a large share of all rows therefore never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions import parsing
from wxarchive.functions.calendar import period_days
from wxarchive.operators.sizing import broadcast_if_bounded, tasks_for
from wxarchive.operators.slices import slice_observations, us_states_only
from wxarchive.sources.observations import with_header_check

# ---------------------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------------------


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values found on more than one row: ``table_name, key_value, row_count, distinct_rows``."""
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows")
    )


def primary_key_violations(countries: DataFrame, states: DataFrame, stations: DataFrame) -> DataFrame:
    """Violations of the three dimension keys, one row per table and repeated key value."""
    return (
        duplicate_keys(countries, "country_code", "countries")
        .unionByName(duplicate_keys(states, "state_code", "states"))
        .unionByName(duplicate_keys(stations, "station_id", "stations"))
    )


def grain_violations(weather: DataFrame) -> DataFrame:
    """(station_id, date, element) combinations on more than one row, NULL equal to NULL.

    Rows are dealt out by key and counted there. Only repeated keys get the two distinct counts,
    whose row expansion would be costly for all.
    """
    key = ["station_id", "date", "element"]
    dealt = weather.select(*key, "data_value", "source_file_path").repartition(tasks_for(weather), *key)
    repeated = dealt.withColumn("row_count", F.count(F.lit(1)).over(Window.partitionBy(*key))).where(F.col("row_count") > 1)
    return repeated.groupBy(*key, "row_count").agg(
        F.count_distinct("data_value").alias("value_count"),
        F.count_distinct("source_file_path").alias("file_count"),
    ).select(*key, "row_count", "value_count", "file_count")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Non-NULL, non-empty ``key`` values of ``child`` matching no parent key, with row counts.

    The child is aggregated to one row per key first; only those keys are anti-joined.
    """
    counts = (
        child.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return counts.join(broadcast_if_bounded(keys), key, "left_anti")


# ---------------------------------------------------------------------------------------
# Coverage
# ---------------------------------------------------------------------------------------


def station_coverage(
    valid: DataFrame,
    station_ids: DataFrame,
    elements: tuple[str, ...],
    years: tuple[int, int],
) -> DataFrame:
    """Observed against expected days per station and element, stations without data included.

    ``expected_days`` counts every calendar day of the years, leap days included;
    ``observed_days`` counts distinct valid dates.
    """
    expected = period_days(years[0], years[1])
    observed = (
        slice_observations(valid, element=elements, years=years)
        .groupBy("station_id", "element")
        .agg(
            F.count_distinct("date").alias("observed_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    base = station_ids.select("station_id").where(F.col("station_id").isNotNull()).distinct().select(
        "station_id", F.explode(F.array(*[F.lit(e) for e in elements])).alias("element")
    )
    return base.join(observed, ["station_id", "element"], "left").select(
        "station_id",
        "element",
        F.coalesce(F.col("observed_days"), F.lit(0)).cast("bigint").alias("observed_days"),
        F.lit(expected).cast("bigint").alias("expected_days"),
        (F.coalesce(F.col("observed_days"), F.lit(0)) / F.lit(float(expected))).alias("coverage"),
        "first_date",
        "last_date",
    )


def keep_complete_stations(
    valid: DataFrame,
    element: str,
    years: tuple[int, int],
    month: int,
    expected_days: int,
    min_pct: float = 80,
) -> DataFrame:
    """Valid slice rows of stations that observed at least ``min_pct`` percent of the slice's days.

    Each station's distinct dates are counted beside its rows, so the observations are read once.
    """
    rows = slice_observations(valid, element=element, years=years, months=(month,)).where(F.col("station_id").isNotNull())
    station = Window.partitionBy("station_id")
    counted = rows.withColumn("_day", F.dense_rank().over(station.orderBy("date"))).withColumn("_days", F.max("_day").over(station))
    return counted.where(F.col("_days") * 100 >= F.lit(min_pct) * expected_days).drop("_day", "_days")


def date_gaps(valid: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive distinct valid dates of each station and element.

    The window runs over distinct dates, so a series holds at most one row per
    calendar day however many times its rows were delivered.
    """
    days = valid.select("station_id", "element", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("station_id", "element").orderBy("date")
    prev = F.lag("date").over(w)
    return (
        days.select("station_id", "element", "date", prev.alias("_prev"))
        .where(F.datediff("date", "_prev") > 1)
        .select(
            "station_id",
            "element",
            F.date_add("_prev", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "_prev") - 1).cast("int").alias("missing_days"),
        )
    )


def most_complete_stations(coverage: DataFrame, k: int = 20) -> DataFrame:
    """The k stations with the most observed days; ties by station id. A global top-k."""
    top = coverage.orderBy(F.col("observed_days").desc(), F.col("station_id").asc()).limit(k)
    w = Window.orderBy(F.col("observed_days").desc(), F.col("station_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "observed_days", "coverage")


def most_complete_by_group(coverage: DataFrame, group: str, k: int) -> DataFrame:
    """The k best-covered stations within each group; ties by station id."""
    w = Window.partitionBy(group).orderBy(F.col("observed_days").desc(), F.col("station_id").asc())
    return (
        coverage.select(group, "station_id", "observed_days", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select(group, "rank", "station_id", "observed_days")
    )


def most_complete_stations_by_state(coverage: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The k best-covered stations in each of the 50 U.S. states."""
    us = us_states_only(stations.select("station_id", "country_code", "state_code")).select("station_id", "state_code")
    rows = coverage.join(broadcast_if_bounded(us), "station_id", "inner")
    return most_complete_by_group(rows, "state_code", k)


# ---------------------------------------------------------------------------------------
# Consistency of values
# ---------------------------------------------------------------------------------------


def tmax_below_tmin(daily: DataFrame) -> DataFrame:
    """Station days whose daily high is below the daily low."""
    return daily.where(F.col("tmax_c") < F.col("tmin_c")).select("station_id", "date", "tmax_c", "tmin_c")


def quality_flag_summary(weather: DataFrame) -> DataFrame:
    """Rows and NULL values by element, year and quality flag (blank flags as NULL)."""
    flag = F.when(~parsing.is_blank(F.col("q_flag")), F.col("q_flag"))
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("element", F.year("date").alias("year"), flag.alias("q_flag"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("data_value").isNull()).alias("null_values"),
        )
    )


def element_inventory(weather: DataFrame) -> DataFrame:
    """First and last year, distinct days and rows per station and element."""
    return (
        weather.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "element")
        .agg(
            F.min(F.year("date")).alias("first_year"),
            F.max(F.year("date")).alias("last_year"),
            F.count_distinct("date").alias("day_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


# ---------------------------------------------------------------------------------------
# Load reports on the landed files
# ---------------------------------------------------------------------------------------


def _rows_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Landed files whose header lacks a required column, with the missing names and row counts."""
    bad = with_header_check(files).where(~F.col("loadable")).select("file_path", "header", "missing_columns")
    return bad.join(_rows_per_file(rows), "file_path", "left").select(
        "file_path", "header", "missing_columns", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def ingest_audit(files: DataFrame, rows: DataFrame, station_ids: DataFrame) -> DataFrame:
    """One load report row per landed file: loadability and counts of bad dates, values and stations."""
    d, v = F.col("date"), F.col("data_value")
    per_station = rows.groupBy("file_path", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.count_if(d.isNotNull() & parsing.lenient_compact_date(d).isNull()).alias("bad_dates"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v.isNotNull() & parsing.lenient_long(v).isNull()).alias("bad_values"),
    )
    known = station_ids.select(F.col("station_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    flagged = per_station.join(broadcast_if_bounded(known), "id", "left")
    per_file = flagged.groupBy("file_path").agg(
        F.sum("n").alias("row_count"),
        F.sum("null_dates").alias("null_dates"),
        F.sum("bad_dates").alias("bad_dates"),
        F.sum("null_values").alias("null_values"),
        F.sum("bad_values").alias("bad_values"),
        F.sum(F.when(F.col("id").isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"),
    )
    listing = with_header_check(files).select("file_path", "loadable")
    counts = ["row_count", "null_dates", "bad_dates", "null_values", "bad_values", "orphan_rows"]
    return listing.join(per_file, "file_path", "left").select(
        "file_path", "loadable", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def late_arrivals(files: DataFrame, rows: DataFrame, cutoff_days: int = 7) -> DataFrame:
    """Files that landed after a file modified more than ``cutoff_days`` later.

    ``newest_seen`` is the running maximum modification time over files landed
    strictly earlier (landing order, ties by path). It is computed in two levels so
    no single task sees the whole listing: a running maximum within each landing day,
    combined with the maximum of all earlier days.
    """
    f = files.select("file_path", "landed_at", "file_modification_time").withColumn(
        "_day", F.to_date(F.col("landed_at"))
    )
    order = [F.col("landed_at"), F.col("file_path")]
    within = Window.partitionBy("_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("_prev_in_day", F.max("file_modification_time").over(within))
    day_max = f.groupBy("_day").agg(F.max("file_modification_time").alias("_day_max"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prefix = day_max.select("_day", F.max("_day_max").over(earlier).alias("_prev_days"))
    f = f.join(broadcast_if_bounded(prefix), "_day", "left")
    newest = F.greatest(F.col("_prev_in_day"), F.col("_prev_days"))
    micros = F.unix_micros(newest) - F.unix_micros(F.col("file_modification_time"))
    day_us = 86_400_000_000
    late = (
        f.withColumn("newest_seen", newest)
        .where(F.col("newest_seen").isNotNull() & (micros > F.lit(cutoff_days * day_us)))
        .withColumn("lag_days", F.floor(micros / F.lit(day_us)).cast("int"))
    )
    return late.join(_rows_per_file(rows), "file_path", "left").select(
        "file_path",
        "landed_at",
        "file_modification_time",
        "newest_seen",
        "lag_days",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )

