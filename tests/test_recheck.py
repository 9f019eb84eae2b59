"""Repeated checks of temperatures on made-up rows, one finding after the other."""

from __future__ import annotations

from datetime import date, timedelta

from wxarchive.operators.recheck import recheck_temperatures


def test_each_check_sees_what_earlier_ones_left(spark):
    day = lambda n: date(2001, 1, 1) + timedelta(n)
    rows = [("A", day(0), "TMAX", 100), ("A", day(1), "TMAX", 601), ("A", day(2), "TMAX", 100)]  # X
    rows += [("A", day(10), "TMAX", 100), ("A", day(11), "TMAX", 350), ("A", day(12), "TMAX", 90)]  # T
    rows += [("A", day(20), "TMAX", 100), ("A", day(21), "TMAX", 400)]  # no day after: passes
    rows += [("K", day(2 * n), "TMIN", 50) for n in range(10)] + [("K", day(21), "TMIN", 950)] + [("K", day(22 + n), "TMIN", 50) for n in range(10)]
    rows += [("I", day(0), "TMAX", 10), ("I", day(0), "TMIN", 11), ("I", day(1), "TMAX", 10), ("I", day(1), "TMIN", 10)]
    rows += [("I", day(2), "TMAX", -901), ("I", day(2), "TMIN", 0), ("I", day(3), "PRCP", 9999), ("I", day(4), "TMAX", None)]
    schema = "station_id string, date date, element string, data_value long"
    current = spark.createDataFrame(rows, schema).selectExpr("*", "' ' q_flag")
    flagged = spark.createDataFrame([("I", day(9), "TMAX", 9999)], schema).selectExpr("*", "'X' q_flag")
    found = recheck_temperatures(current.union(flagged)).collect()
    assert len(found) == len(rows) - 2
    flags = {(r["station_id"], r["date"], r["element"]): r["new_flag"] for r in found if r["new_flag"]}
    stuck = {("K", r[1], "TMIN"): "K" for r in rows if r[0] == "K" and r[3] == 50}
    assert flags == stuck | {("A", day(1), "TMAX"): "X", ("A", day(11), "TMAX"): "T", ("K", day(21), "TMIN"): "X", ("I", day(2), "TMAX"): "X",
                             ("I", day(0), "TMAX"): "I", ("I", day(0), "TMIN"): "I"}
