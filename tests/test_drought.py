"""The precipitation index on invented series, against worked answers."""

from __future__ import annotations

from datetime import date, timedelta
from math import erf, exp, log, sqrt

import numpy as np
import pytest

from wxarchive.operators import drought

DAILY = "station_id string, date date, prcp_mm double"


def season(station, year, amount, days=92):
    """Days from 1 June to 31 August, or the first of them."""
    return [(station, date(year, 6, 1) + timedelta(n), amount) for n in range(days)]


def test_gamma_shares_of_known_distributions():
    x = np.array([0.1, 1.0, 5.0, 900.0])
    assert drought.gamma_share(np.ones(4), x) == pytest.approx(1 - np.exp(-x))
    assert drought.gamma_share(np.full(4, 0.5), x) == pytest.approx([erf(sqrt(v)) for v in x])
    assert drought.gamma_share(np.full(4, 2.0), x) == pytest.approx([1 - exp(-v) * (1 + v) for v in x])
    assert drought.gamma_share(np.array([9.9e4, 1.1e5]), np.array([9.9e4, 1.1e5])) == pytest.approx(0.5, abs=1e-3)


def test_index_ranks_a_season_among_those_of_other_years(spark):
    amounts = [0.0] * 5 + [1.0 + n / 4 for n in range(15)]
    rows = [r for n, a in enumerate(amounts) for r in season("A", 1990 + n, a)]
    rows += season("A", 2010, 50.0, days=73) + [("A", date(2011, 6, 1), -1.0), (None, date(2000, 6, 1), 1.0)]  # too few days, odd rows
    rows += [r for n in range(20) for r in season("flat", 1990 + n, 2.0)] + [r for n in range(19) for r in season("short", 1990 + n, n * 1.0)]
    found = {(r.station_id, r.year): r for r in drought.drought_index(spark.createDataFrame(rows, DAILY)).collect()}
    assert set(found) == {(s, 1990 + n) for s in ("A", "flat") for n in range(20)}
    assert all(r.month == 8 and r.year_count == 20 for r in found.values())
    assert all(found["flat", 1990 + n].spi is None for n in range(20))
    assert found["A", 1990].mean_mm == 0 and found["A", 1990].spi == pytest.approx(-0.67448975)  # a quarter of the years are dry
    wet = amounts[5:]
    a = log(sum(wet) / 15) - sum(map(log, wet)) / 15
    shape = (1 + sqrt(1 + 4 * a / 3)) / (4 * a)
    drawn = np.random.default_rng(1).gamma(shape, sum(wet) / 15 / shape, 400_000)
    for n in (5, 12, 19):
        rank = 0.25 + 0.75 * (drawn < amounts[n]).mean()
        assert (1 + erf(found["A", 1990 + n].spi / sqrt(2))) / 2 == pytest.approx(rank, abs=0.004)
