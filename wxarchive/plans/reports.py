"""Report jobs over a folder of raw inputs: each takes ``(spark, folder)`` and returns a DataFrame.

``weather_table`` optionally names a folder written by
``sinks.tables.write_clustered`` (typed, partitioned by year, sorted by station and
date); reports then read it instead of parsing the raw observation rows, and their
date ranges prune year folders and reach the Parquet scan.

Parameters are the archive's standard questions: the 1991-2020 climate period,
an 80% coverage rule, TMAX for an unqualified "temperature", 65-80 degrees F for a
comfortable destination and 10,000 feet for high elevation. The operator functions
they call take these as arguments for other questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive import codes, tables
from wxarchive.functions.calendar import month_days_over_years
from wxarchive.functions.units import feet_to_metres
from wxarchive.operators import analytics, climate, distribution, drought, enrich, history, places, quality, records, slices
from wxarchive.plans.inputs import ArchiveInputs

CLIMATE_PERIOD = (1991, 2020)
MIN_PCT = 80
HIGH_ELEVATION_M = feet_to_metres(10_000)  # 3048.0


def _in(spark: SparkSession, folder: str, weather_table: str | None = None) -> ArchiveInputs:
    return ArchiveInputs(spark, folder, weather_table)


# Station dimension reports -------------------------------------------------------------


def stations_by_country(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Question 1: distinct stations per country code on the station lines, with the country name."""
    i = _in(spark, folder, weather_table)
    return analytics.stations_by_country(i.station_rows(), i.countries)


def stations_by_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Distinct stations in each of the 50 U.S. states, with the state name."""
    i = _in(spark, folder, weather_table)
    return analytics.stations_by_state(i.stations, i.states)


def stations_by_network(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Distinct stations per network code (third id character), and how many are U.S. stations."""
    return analytics.stations_by_network(_in(spark, folder, weather_table).station_rows())


def select_high_stations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Colorado stations above 10,000 feet (3048 m), placeholders never qualifying."""
    s = _in(spark, folder, weather_table).stations
    return slices.select_stations(s, state="CO", above_m=HIGH_ELEVATION_M).select("station_id", "station_name", "elevation")


def select_network_stations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """One row per station and GSN, HCN or CRN network it belongs to."""
    return slices.network_memberships(_in(spark, folder, weather_table).stations)


def us_states_only(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Stations in one of the 50 U.S. states (no DC, territories or provinces)."""
    return slices.us_states_only(_in(spark, folder, weather_table).stations).select("station_id", "state_code", "station_name")


def stations_with_country(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Every station with its country name, NULL for unknown codes."""
    i = _in(spark, folder, weather_table)
    return enrich.with_country(i.stations.select("station_id", "country_code"), i.countries).select(
        "station_id", "country_code", "country"
    )


def stations_with_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Every station with its state or province name, NULL when blank or unknown."""
    i = _in(spark, folder, weather_table)
    return enrich.with_state(i.stations.select("station_id", "state_code"), i.states).select(
        "station_id", "state_code", "state"
    )


def decode_station_id(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Country, network code and name, local id and network number of each station id."""
    return enrich.decode_station_id(_in(spark, folder, weather_table).station_rows())


def orphan_station_countries(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Station country codes missing from the country file, with line counts."""
    i = _in(spark, folder, weather_table)
    return quality.orphan_keys(i.station_rows(), i.country_rows(), "country_code")


def orphan_station_states(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Non-blank station state codes missing from the state file, with line counts."""
    i = _in(spark, folder, weather_table)
    return quality.orphan_keys(i.station_rows(), i.state_rows(), "state_code")


def primary_key_violations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Codes and ids repeated in the three dimensions, with row and distinct-row counts."""
    i = _in(spark, folder, weather_table)
    return quality.primary_key_violations(i.country_rows(), i.state_rows(), i.station_rows())


# Observation views -----------------------------------------------------------------------


def observations_metric(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Each observation with its value in metric units and the unit name."""
    w = enrich.with_units(_in(spark, folder, weather_table).weather(), "metric")
    return w.select("station_id", "date", "element", "data_value", "q_flag", "source_file_path", "value", "unit")


def observations_imperial(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Each observation with its value in imperial units and the unit name."""
    w = enrich.with_units(_in(spark, folder, weather_table).weather(), "imperial")
    return w.select("station_id", "date", "element", "data_value", "q_flag", "source_file_path", "value", "unit")


def decode_flags(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Each observation with readable labels for its element and its three flags."""
    w = _in(spark, folder, weather_table).weather().select(
        "station_id", "date", "element", "m_flag", "q_flag", "s_flag", "source_file_path"
    )
    return enrich.decode_flags(w)


def parse_obs_time(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Each observation with the hour and minute of its HHMM time, NULL when malformed."""
    w = _in(spark, folder, weather_table).weather().select("station_id", "date", "element", "obs_time", "source_file_path")
    return enrich.parse_obs_time(w)


def valid_observations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Rows with a value and a blank quality flag; rows with a NULL date are kept."""
    rows = slices.valid_observations(_in(spark, folder, weather_table).weather(), require_date=False)
    return rows.select(*tables.WEATHER.columns)


def slice_observations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Summer (June-August) daily highs of the 1991-2020 climate period."""
    rows = slices.slice_observations(
        _in(spark, folder, weather_table).weather(), element="TMAX", years=CLIMATE_PERIOD, months=(6, 7, 8)
    )
    return rows.select(*tables.WEATHER.columns)


def observations_with_station(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Every observation with its station's attributes, NULL for unknown stations."""
    i = _in(spark, folder, weather_table)
    w = i.weather().select("station_id", "date", "element", "data_value", "q_flag")
    cols = ["country_code", "latitude", "longitude", "elevation", "state_code", "station_name"]
    return enrich.with_station(w, i.stations, cols).select(
        "station_id", "date", "element", "data_value", "q_flag", *cols
    )


def orphan_observation_stations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Observation station ids matching no station, with row counts."""
    i = _in(spark, folder, weather_table)
    return quality.orphan_keys(i.weather().select("station_id"), i.station_rows(), "station_id")


def grain_violations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Station, date and element combinations delivered more than once, with value and file counts."""
    return quality.grain_violations(_in(spark, folder, weather_table).weather())


def current_observations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Current state: one row per station, date and element, from the newest file."""
    return analytics.current_state(_in(spark, folder, weather_table).weather())


def element_inventory(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """First and last year, distinct days and rows per station and element."""
    return quality.element_inventory(_in(spark, folder, weather_table).weather())


def quality_flag_summary(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Rows and NULL values per element, year and quality flag."""
    return quality.quality_flag_summary(_in(spark, folder, weather_table).weather())


def source_flag_mix(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Rows and distinct stations per country code and source flag."""
    return analytics.source_flag_mix(_in(spark, folder, weather_table).weather())


def country_station_summary(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Per country: stations, elevation range, observation years and count."""
    i = _in(spark, folder, weather_table)
    return analytics.country_station_summary(i.stations, i.weather())


# The three questions and trends ------------------------------------------------------


def snowpack_trend(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Question 2: January snow depth of well-covered Colorado stations above 10,000 feet, by year."""
    i = _in(spark, folder, weather_table)
    return analytics.snowpack_trend(i.valid, i.stations, state="CO", above_m=HIGH_ELEVATION_M, month=1, min_pct=MIN_PCT)


def snowpack_trend_by_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """January snow depth of well-covered stations per U.S. state and year, any elevation."""
    i = _in(spark, folder, weather_table)
    return analytics.snowpack_trend(i.valid, i.stations, month=1, min_pct=MIN_PCT, by_state=True)


def recommend_destinations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Question 3: the 20 stations whose February daily highs best fit 65-80 F over 1991-2020."""
    i = _in(spark, folder, weather_table)
    return analytics.recommend_destinations(
        i.valid, i.stations, i.countries, i.states, years=CLIMATE_PERIOD, month=2, low_f=65, high_f=80, min_pct=MIN_PCT, k=20
    )


def destinations_all_months(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """The 65-80 F destination ranking for each calendar month, top 20 per month."""
    return analytics.destinations_all_months(_in(spark, folder, weather_table).valid, years=CLIMATE_PERIOD, min_pct=MIN_PCT, k=20)


def temperature_trend(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly mean daily high of well-covered stations over the whole archive, with its slope."""
    return analytics.temperature_trend(_in(spark, folder, weather_table).valid, min_pct=MIN_PCT)


def temperature_trend_by_country(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly mean daily high and its slope per country."""
    i = _in(spark, folder, weather_table)
    return analytics.temperature_trend(i.valid, i.stations, by="country_code", min_pct=MIN_PCT)


def temperature_trend_by_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly mean daily high and its slope per U.S. state."""
    i = _in(spark, folder, weather_table)
    return analytics.temperature_trend(i.valid, i.stations, by="state_code", min_pct=MIN_PCT)


# Coverage ------------------------------------------------------------------------------


def _coverage(i: ArchiveInputs) -> DataFrame:
    return quality.station_coverage(i.valid, i.station_rows(), codes.CORE_ELEMENTS, CLIMATE_PERIOD)


def station_coverage(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Observed against expected 1991-2020 days per station and core element, empty stations included."""
    return _coverage(_in(spark, folder, weather_table))


def _tmax_coverage(i: ArchiveInputs) -> DataFrame:
    return quality.station_coverage(i.valid, i.station_rows(), ("TMAX",), CLIMATE_PERIOD)


def most_complete_stations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """The 20 stations with the most observed 1991-2020 daily highs."""
    return quality.most_complete_stations(_tmax_coverage(_in(spark, folder, weather_table)), k=20)


def most_complete_stations_by_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """The five best-covered stations for 1991-2020 daily highs in each U.S. state."""
    i = _in(spark, folder, weather_table)
    return quality.most_complete_stations_by_state(_tmax_coverage(i), i.stations, k=5)


def coverage_by_country(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Per country: stations, stations with 80% daily-high coverage over 1991-2020, and their share."""
    i = _in(spark, folder, weather_table)
    return analytics.coverage_by_country(_tmax_coverage(i), i.stations, i.countries, min_pct=MIN_PCT)


def keep_complete_stations(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """February 1991-2020 daily highs of stations observing at least 80% of those days."""
    i = _in(spark, folder, weather_table)
    expected = month_days_over_years(CLIMATE_PERIOD[0], CLIMATE_PERIOD[1], 2)
    return quality.keep_complete_stations(i.valid, "TMAX", CLIMATE_PERIOD, 2, expected, MIN_PCT).select(
        "station_id", "date", "data_value"
    )


def date_gaps(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Runs of missing days between consecutive valid dates of each station and element."""
    return quality.date_gaps(_in(spark, folder, weather_table).valid)


def stations_active_per_year(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Distinct reporting stations and valid rows per element and year."""
    return analytics.stations_active_per_year(_in(spark, folder, weather_table).valid)


# Climate summaries ---------------------------------------------------------------------


def precipitation_extremes(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly wettest day and longest dry spell per station."""
    return climate.precipitation_extremes(_in(spark, folder, weather_table).daily)


def snow_depth_anomalies(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """January mean snow depth per station and year against the station's long-term January mean."""
    return climate.snow_depth_anomalies(_in(spark, folder, weather_table).valid, month=1, min_pct=MIN_PCT, min_years=3)


def station_inventory_by_decade(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Stations and valid rows per country, decade and core element."""
    i = _in(spark, folder, weather_table)
    return analytics.station_inventory_by_decade(i.valid, i.stations, codes.CORE_ELEMENTS)


def daily_station_summary(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """One wide metric row per station and day: high, low, precipitation, snowfall, snow depth."""
    return _in(spark, folder, weather_table).daily


def monthly_climate_summary(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Monthly mean high and low, precipitation total and observed days per station."""
    return climate.monthly_climate_summary(_in(spark, folder, weather_table).daily)


def climate_normals(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Monthly 1991-2020 normals of daily high and low where coverage reaches 80%."""
    return climate.climate_normals(_in(spark, folder, weather_table).daily, CLIMATE_PERIOD, MIN_PCT)


def temperature_anomalies(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Monthly mean daily high minus the station's 1991-2020 normal, for well-covered months."""
    return climate.temperature_anomalies(_in(spark, folder, weather_table).daily, CLIMATE_PERIOD, MIN_PCT)


def annual_extremes(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly highest daily high and lowest daily low per station, with their earliest dates."""
    return climate.annual_extremes(_in(spark, folder, weather_table).valid)


def precipitation_totals(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Yearly precipitation totals for station years observed on at least 80% of days."""
    return climate.precipitation_totals(_in(spark, folder, weather_table).daily, MIN_PCT)


def snow_season(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """First and last snowfall day, snowy days and total snowfall per station and July-June season."""
    return climate.snow_season(_in(spark, folder, weather_table).daily)


def frost_dates(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Last frost before 1 July, first frost from 1 July and frost days per station and year."""
    return climate.frost_dates(_in(spark, folder, weather_table).daily)


def heat_wave_runs(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Runs of at least three consecutive days with daily highs of 35 C or more."""
    return climate.heat_wave_runs(_in(spark, folder, weather_table).daily, threshold_c=35.0, min_days=3)


def degree_days(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Monthly heating and cooling degree days per station against a 65 F base."""
    return climate.degree_days(_in(spark, folder, weather_table).daily, base_f=65.0)


def diurnal_range(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Mean daily temperature range per station and calendar month."""
    return climate.diurnal_range(_in(spark, folder, weather_table).daily)


def tmax_below_tmin(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Station days whose daily high is below the daily low."""
    return quality.tmax_below_tmin(_in(spark, folder, weather_table).daily)


def wet_day_frequency(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Share of days with at least 1 mm of precipitation per station and calendar month."""
    return climate.wet_day_frequency(_in(spark, folder, weather_table).daily, wet_mm=1.0)


def first_last_freeze_by_state(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Median last spring and first autumn frost per U.S. state and decade."""
    i = _in(spark, folder, weather_table)
    return climate.first_last_freeze_by_state(i.daily, slices.us_states_only(i.stations).select("station_id", "state_code"), MIN_PCT)


# Long records and places -----------------------------------------------------------------


def observation_history(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Every value and quality flag held for a station, date and element, and from when to when."""
    i = _in(spark, folder, weather_table)
    return history.observation_history(i.weather(), i.raw("landed_files"))


def temperature_records(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Days on which a station broke its own record high or low for that calendar day."""
    return records.temperature_records(_in(spark, folder, weather_table).daily, min_years=30)


def rain_return_levels(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Daily precipitation to expect once in 10, 50 and 100 years per station with 20 covered years."""
    return records.rain_return_levels(_in(spark, folder, weather_table).daily, (10, 50, 100), min_years=20, min_pct=MIN_PCT)


def drought_index(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """How unusually dry or wet the last three months were, per station and month."""
    return drought.drought_index(_in(spark, folder, weather_table).daily, months=3, min_years=20, min_pct=MIN_PCT)


def robust_temperature_trend(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Median slope of yearly mean highs per station, with a rank test of the trend."""
    return records.robust_temperature_trend(_in(spark, folder, weather_table).daily, min_years=10, min_pct=MIN_PCT)


def global_temperature_anomaly(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Worldwide monthly anomaly of daily highs against 1991-2020, weighted by area."""
    i = _in(spark, folder, weather_table)
    return places.global_temperature_anomaly(i.daily, i.stations, CLIMATE_PERIOD, MIN_PCT)


def complete_daily_highs(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Daily highs of 1991-2020 without gaps, missing days estimated from the nearest station that reported."""
    i = _in(spark, folder, weather_table)
    return places.complete_daily_highs(i.daily, i.stations, CLIMATE_PERIOD, MIN_PCT)


def station_breakpoints(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Years in which a station's highs jump against its five nearest neighbours."""
    i = _in(spark, folder, weather_table)
    return places.station_breakpoints(i.daily, i.stations, min_pct=MIN_PCT)


# Distributions -------------------------------------------------------------------------


def approx_stations_per_element_year(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Estimated distinct reporting stations per element and year (within a few percent)."""
    return distribution.approx_stations_per_element_year(_in(spark, folder, weather_table).valid)


def approx_tmax_quantiles(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of daily highs per country code and month."""
    return distribution.approx_tmax_quantiles(_in(spark, folder, weather_table).valid)


def tmax_percentiles(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentiles of daily highs per station and month."""
    return distribution.tmax_percentiles(_in(spark, folder, weather_table).valid)


# Load reports --------------------------------------------------------------------------


def ingest_audit(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """A load report per landed file: loadable or not, and counts of bad dates, values and stations."""
    i = _in(spark, folder, weather_table)
    return quality.ingest_audit(i.raw("landed_files"), i.raw("observation_rows"), i.station_rows())


def rejected_files(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Landed files whose header lacks a required column, with the missing names."""
    i = _in(spark, folder, weather_table)
    return quality.rejected_files(i.raw("landed_files"), i.raw("observation_rows"))


def late_arrivals(spark: SparkSession, folder: str, weather_table: str | None = None) -> DataFrame:
    """Files that landed after files modified more than a week later, which a file-age cutoff would skip."""
    i = _in(spark, folder, weather_table)
    return quality.late_arrivals(i.raw("landed_files"), i.raw("observation_rows"), cutoff_days=7)

