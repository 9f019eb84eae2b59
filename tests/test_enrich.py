"""Units, labels, observation times and station filters on small made-up rows."""

from __future__ import annotations

import datetime as dt

from wxarchive.operators import slices

# All rows below are made up for the tests: station "S", one day, chosen values and flags.
D = dt.date(2000, 1, 1)
WEATHER = "station_id string, date date, data_value bigint, element string, m_flag string, q_flag string, s_flag string, obs_time string"


def test_valid_and_slices(spark):
    rows = [("S", D, 1, "TMAX", None, None, None, None), ("S", D, 1, "TMAX", None, "  ", None, None),
            ("S", D, 1, "TMAX", None, "X", None, None), ("S", None, 1, "TMAX", None, None, None, None),
            ("S", D, None, "TMAX", None, None, None, None), ("S", dt.date(1991, 7, 1), 1, "TMAX", None, None, None, None)]
    df = spark.createDataFrame(rows, WEATHER)
    assert slices.valid_observations(df, require_date=False).count() == 4
    assert slices.valid_observations(df).count() == 3
    assert slices.slice_observations(df, element="TMAX", years=(1991, 2020), months=(6, 7, 8)).count() == 1


def test_station_filters(spark):
    st = spark.createDataFrame(
        [("A", "US", 3048.0, "CO", "GSN", "HCN"), ("B", "US", 3048.1, "CO", "", "CRN"), ("C", "US", -999.9, "CO", "", ""),
         ("D", "US", 4000.0, "DC", "", ""), ("E", "CA", 100.0, "ON", "GSN", "")],
        "station_id string, country_code string, elevation double, state_code string, gsn_flag string, hcn_crn_flag string",
    )
    assert [r[0] for r in slices.select_stations(st, state="CO", above_m=3048.0).collect()] == ["B"]
    assert sorted(r[0] for r in slices.us_states_only(st).collect()) == ["A", "B", "C"]
    nets = sorted((r["station_id"], r["network"]) for r in slices.network_memberships(st).collect())
    assert nets == [("A", "GSN"), ("A", "HCN"), ("B", "CRN"), ("E", "GSN")]
