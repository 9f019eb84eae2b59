"""Filters on observations and stations. All are plain predicates that Catalyst can push down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive import codes
from wxarchive.functions.calendar import year_range_filter
from wxarchive.functions.parsing import is_blank


def valid_observations(weather: DataFrame, require_quality: bool = True, require_date: bool = True) -> DataFrame:
    """Rows with a value (and a date), and, by default, a blank quality flag (passed every check)."""
    cond = F.col("data_value").isNotNull()
    if require_date:
        cond = cond & F.col("date").isNotNull()
    if require_quality:
        cond = cond & is_blank(F.col("q_flag"))
    return weather.where(cond)


def slice_observations(
    weather: DataFrame,
    element: str | tuple[str, ...] | None = "TMAX",
    years: tuple[int, int] | None = None,
    months: tuple[int, ...] | None = None,
) -> DataFrame:
    """Rows of an element (TMAX when a question says only 'temperature'), years and months.

    Years become a date range, which Parquet statistics can prune; months are an
    extra predicate on top of it.
    """
    cond = F.col("date").isNotNull()
    if element is not None:
        if isinstance(element, str):
            cond = cond & (F.col("element") == element)
        else:
            cond = cond & F.col("element").isin(list(element))
    if years is not None:
        cond = cond & year_range_filter(F.col("date"), years[0], years[1])
        if "year" in weather.columns:
            # A year-partitioned table: the same range on the partition column prunes folders.
            cond = cond & F.col("year").between(years[0], years[1])
    if months is not None:
        cond = cond & F.month("date").isin(list(months))
    return weather.where(cond)


def select_stations(
    stations: DataFrame,
    country: str | None = None,
    state: str | None = None,
    above_m: float | None = None,
    network: str | None = None,
) -> DataFrame:
    """Stations by country code, state code, elevation (metres, strictly above) or network flag."""
    cond = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country_code") == country)
    if state is not None:
        cond = cond & (F.col("state_code") == state)
    if above_m is not None:
        # A -999.9 placeholder or NULL never passes a positive threshold.
        cond = cond & (F.col("elevation") > F.lit(float(above_m))) & (F.col("elevation") != -999.9)
    if network is not None:
        cond = cond & ((F.col("gsn_flag") == network) | (F.col("hcn_crn_flag") == network))
    return stations.where(cond)


def us_states_only(stations: DataFrame) -> DataFrame:
    """Stations in one of the 50 U.S. states: no DC, territories, provinces, blank or unknown codes."""
    cond = F.col("state_code").isin(list(codes.FIFTY_STATES))
    if "country_code" in stations.columns:
        cond = cond & (F.col("country_code") == "US")
    return stations.where(cond)


def network_memberships(stations: DataFrame) -> DataFrame:
    """One row per station and network it belongs to (GSN, HCN, CRN), in one pass over stations."""
    candidates = F.array(*[F.when(F.col(col) == value, F.lit(value)) for col, value in codes.NETWORK_FLAGS])
    return (
        stations.select("station_id", F.explode(candidates).alias("network"), "country_code", "state_code")
        .where(F.col("network").isNotNull())
    )
