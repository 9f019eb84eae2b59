"""Approximate reports stay within their error bounds; exact percentiles equal a brute-force answer."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wxarchive.operators import distribution

SCHEMA = "station_id string, date date, element string, data_value bigint"


def made_up_rows(n=20000, stations=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        s = f"X{rng.randrange(stations):02d}{rng.randrange(3)}"
        d = dt.date(1990 + rng.randrange(3), 1 + rng.randrange(12), 1 + rng.randrange(28))
        rows.append((s, d, "TMAX", rng.randrange(-300, 450)))
    rows.append(("X000", dt.date(1990, 1, 1), "TMAX", 5))
    return rows


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    approx = {(r[0], r[1]): r[2] for r in distribution.approx_stations_per_element_year(df).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in df.groupBy("element", F.year("date")).agg(F.count_distinct("station_id")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.05 * v)


def test_approx_quantiles_rank_error(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["country_code"], r["month"]): r for r in distribution.approx_tmax_quantiles(df).collect()}
    groups = {}
    for s, d, _, v in rows:
        groups.setdefault((s[:2], d.month), []).append(v)
    for key, values in groups.items():
        r = got[key]
        assert r["n_values"] == len(values)
        for q, x in ((0.5, r["p50_tmax_c"]), (0.9, r["p90_tmax_c"])):
            raw = round(x * 10)
            below = sum(v < raw for v in values) / len(values)
            at_or_below = sum(v <= raw for v in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_exact_percentiles_match_brute_force(spark):
    rows = made_up_rows(5000, 30)
    rows += [rows[0]] * 5  # repeated rows count
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["station_id"], r["month"]): r for r in distribution.tmax_percentiles(df).collect()}
    groups = {}
    for s, d, _, v in rows:
        groups.setdefault((s, d.month), []).append(v)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.1, "p10_tmax_c"), (0.5, "p50_tmax_c"), (0.9, "p90_tmax_c")):
            expected = values[max(1, math.ceil(q * n - 1e-9)) - 1] / 10
            assert got[key][col] == expected
        assert got[key]["n_values"] == n
