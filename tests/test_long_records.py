"""History, records, return levels, trends and neighbours on small invented series with worked answers."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from test_observations import HEADER
from wxarchive.operators import history, places, records

DAILY = "station_id string, date date, tmax_c double, tmin_c double, prcp_mm double"
PLACES = "station_id string, latitude double, longitude double"


def daily(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], DAILY)


def every_day(first, last):
    return [date(first, 1, 1) + timedelta(n) for n in range((date(last, 12, 31) - date(first, 1, 1)).days + 1)]


def test_history_follows_the_newest_file_known(spark):
    landed = [("a", "2025-01-01", "2025-01-01"), ("b", "2025-02-01", "2025-02-01"), ("old", "2025-03-01", "2014-01-01"),
              ("c", "2025-04-01", "2025-04-01"), ("d", "2025-05-01", "2025-05-01")]
    files = spark.createDataFrame([(f, HEADER, at, m) for f, at, m in landed], "file_path string, header string, at string, m string")
    files = files.selectExpr("file_path", "cast(at as timestamp) landed_at", "cast(m as timestamp) source_file_modification_time")
    rows = [("S", "2000-01-01", "TMAX", 10, None, "a"), ("S", "2000-01-01", "TMAX", 20, None, "b"), ("S", "2000-01-01", "TMAX", 99, None, "old"),
            ("S", "2000-01-01", "TMAX", 20, None, "c"), ("S", "2000-01-01", "TMAX", 10, None, "d"), ("S", "2000-01-01", None, None, "X", "a"),
            (None, "2000-01-01", "TMAX", 1, None, "a"), ("S", None, "TMAX", 1, None, "a")]
    weather = spark.createDataFrame(rows, "station_id string, date string, element string, data_value long, q_flag string, source_file_path string")
    weather = weather.selectExpr("* except(date)", "cast(date as date) date", "cast(null as string) m_flag", "cast(null as string) s_flag", "cast(null as string) obs_time")
    weather = weather.join(files.selectExpr("file_path source_file_path", "source_file_modification_time"), "source_file_path")
    found = history.observation_history(weather, files.select("file_path", "landed_at")).collect()
    months = lambda r: (r["valid_from"].month, r["valid_to"] and r["valid_to"].month)
    assert {(r["element"], r["data_value"], r["q_flag"], *months(r)) for r in found} == {
        ("TMAX", 10, None, 1, 2), ("TMAX", 20, None, 2, 5), ("TMAX", 10, None, 5, None), (None, None, "X", 1, None)}


def test_records_need_enough_earlier_years_and_a_strictly_higher_value(spark):
    rows = [("A", date(1980 + n, 6, 1), 20.0 + (n == 3) * 5 + (n == 7) * 5, 9.0) for n in range(30)]
    rows += [("A", date(2010, 6, 1), 25.0, 8.0), ("A", date(2011, 6, 1), 99.0, 8.0), ("A", date(2012, 6, 1), 26.0, None), ("A", date(2013, 6, 2), 50.0, 1.0)]
    found = {tuple(r)[1:] for r in records.temperature_records(daily(spark, rows)).collect()}
    assert found == {(date(2012, 6, 1), "high", 26.0, 25.0, date(2010, 6, 1), 31), (date(2010, 6, 1), "low", 8.0, 9.0, date(2009, 6, 1), 30)}


def test_return_levels_of_two_equal_halves(spark):
    # Ten years with a maximum of 10 mm and ten of 30 mm; the last year misses too many days.
    rows = [("A", d, None, None, (10.0 if d.year % 2 else 30.0) if d.month == 7 else 0.0) for d in every_day(2000, 2020) if d.year < 2020 or d.month < 4]
    found = {r["return_years"]: r for r in records.rain_return_levels(daily(spark, rows)).collect()}
    spread = math.sqrt(20 * 100 / 19)
    assert set(found) == {10, 50, 100} and found[10]["year_count"] == 20 and found[10]["highest_mm"] == 30
    assert found[10]["level_mm"] == pytest.approx(20 + spread * 1.304563, rel=1e-5)


def yearly(station, means):
    return [(station, d, means[d.year]) for year in means for d in every_day(year, year) if d.month < 12]


def test_one_odd_year_does_not_bend_the_trend(spark):
    means = {2000 + n: 10 + n / 10 for n in range(10)} | {2005: 40.0}
    found = records.robust_temperature_trend(daily(spark, yearly("A", means) + yearly("B", {y: 5.0 for y in range(2000, 2010)}))).collect()
    a, b = sorted(found, key=lambda r: r["station_id"])
    assert (a["year_count"], a["first_year"], a["last_year"]) == (10, 2000, 2009) and a["slope_c_per_year"] == pytest.approx(0.1)
    # Of 45 pairs, 41 rise and the 4 from the odd year to later ones fall.
    assert a["z_score"] == pytest.approx((37 - 1) / math.sqrt(10 * 9 * 25 / 18))
    assert (b["slope_c_per_year"], b["z_score"]) == (0, 0)


def test_distances_and_neighbours_across_the_date_line_and_the_pole(spark):
    rows = [("A", 0.0, 179.9), ("B", 0.0, -179.9), ("C", 89.9, 0.0), ("D", 89.9, 180.0), ("E", 0.0, 178.0)]
    df = spark.createDataFrame(rows, PLACES)
    pairs = {(r["station_id"], r["other_id"]): r["km"] for r in places.neighbours(df, df, -1, 60).collect()}
    assert set(pairs) == {("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")}
    assert pairs["A", "B"] == pytest.approx(6371 * math.radians(0.2)) and pairs["C", "D"] == pytest.approx(pairs["A", "B"])
    assert places.neighbours(df, df, 60, 21_000).count() == 20 - 4


def test_missing_highs_come_from_the_nearest_station_that_reported(spark):
    days = every_day(2001, 2001)
    gap, both = date(2001, 5, 5), date(2001, 5, 6)
    rows = [("A", d, 10.0) for d in days if d not in (gap, both, date(2001, 5, 7))]
    rows += [("B", d, 21.0 if d == gap else 20.0) for d in days if d not in (both, date(2001, 5, 7))]
    rows += [("C", d, 31.0 if d == both else 30.0) for d in days if d != date(2001, 5, 7)] + [("short", d, 1.0) for d in days[:200]]
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 50.0, 90.0), ("short", 0.0, 0.1)], PLACES)
    found = places.complete_daily_highs(daily(spark, rows), stations, (2001, 2001)).collect()
    assert len(found) == 3 * 365
    a = {r["date"]: (r["source"], r["donor_id"], r["tmax_c"]) for r in found if r["station_id"] == "A"}
    may = lambda base, extra, n: base + extra - extra / n
    assert a[date(2001, 5, 4)] == ("observed", None, 10.0)
    assert a[gap][:2] == ("estimated", "B") and a[gap][2] == pytest.approx(may(10, 1, 29))
    assert a[both][:2] == ("estimated", "C") and a[both][2] == pytest.approx(may(10, 1, 30))
    assert a[date(2001, 5, 7)] == ("missing", None, None)


def test_boxes_weigh_by_area(spark):
    normal = [(s, d, 10.0 + (d == date(2001, 1, 1)) * extra) for s, extra in (("A", 0), ("B", 0), ("P", 0)) for d in every_day(2001, 2001)]
    later = [(s, d, 10.0 + extra) for s, extra in (("A", 1), ("B", 3), ("P", 8)) for d in every_day(2002, 2002) if d.month == 1]
    stations = spark.createDataFrame([("A", 0.0, 180.0), ("B", 4.9, -176.0), ("P", 90.0, 0.0), ("X", 91.0, 0.0)], PLACES)
    found = {(r["year"], r["month"]): tuple(r)[2:] for r in places.global_temperature_anomaly(daily(spark, normal + later), stations, (2001, 2001)).collect()}
    low, high = math.sin(math.radians(5)), 1 - math.sin(math.radians(85))
    assert found[2002, 1] == (pytest.approx((2 * low + 8 * high) / (low + high)), 2, 3) and found[2001, 6] == (0, 2, 3)


def test_a_moved_station_is_found_against_its_neighbours(spark):
    wave = {y: 10 + math.sin(y) for y in range(2000, 2020)}
    moved = {y: v + (2 if y >= 2012 else 0) for y, v in wave.items()}
    stations = spark.createDataFrame([("M", 0.0, 0.0), ("N", 0.0, 1.0), ("far", 0.0, 20.0)], PLACES)
    rows = yearly("M", moved) + yearly("N", wave) + yearly("far", wave)
    found = places.station_breakpoints(daily(spark, rows), stations, count=1).orderBy("station_id", "first_year").collect()
    m = [tuple(r)[1:] for r in found if r["station_id"] == "M"]
    assert m == [(2000, 2011, 12, None), (2012, 2019, 8, pytest.approx(2))]
    assert len([r for r in found if r["station_id"] == "far"]) == 1
