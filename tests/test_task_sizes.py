"""However many rows arrive in one piece, no task sorts or groups more than its share of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wxarchive import tables
from wxarchive.operators import analytics, history, quality, sizing
from wxarchive.sinks import current
from wxarchive.sinks import tables as store
from wxarchive.sinks.scratch import kept

ROWS, SHARE = 2000, 200


@pytest.fixture
def weather(spark, monkeypatch):
    """Made-up observations of 100 stations on 20 days of one year, all in one partition."""
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", SHARE)
    made_up = {
        "station_id": "format_string('XX%09d', id % 100)", "date": "date_add(DATE '2001-01-01', int(id DIV 100))", "data_value": "id",
        "element": "IF(id % 2 = 0, 'TMAX', 'TMIN')", "source_file_path": "'a.csv'", "source_file_modification_time": "TIMESTAMP '2024-01-01'",
        "ingested_at": "TIMESTAMP '2025-01-01'",
    }
    rows = spark.range(ROWS, numPartitions=1)
    return rows.select(*(F.expr(made_up.get(c, "NULL")).cast(t).alias(c) for c, t in ((f.name, f.dataType) for f in tables.WEATHER.schema)))


def assert_shared(rows) -> None:
    """All rows are there, and no file, which one task wrote, holds many more than its share."""
    sizes = [r["count"] for r in rows.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == ROWS and max(sizes) < 2 * SHARE


def test_load(spark, weather, scratch_dir):
    wh = store.Warehouse(spark, database="shared_load", root=f"{scratch_dir}/wh")
    store.write_load(wh, weather, "load-1")
    assert_shared(spark.table(wh.name("weather")))


def test_merge_into_current_state(spark, weather, scratch_dir):
    wh = store.Warehouse(spark, database="shared_merge", root=f"{scratch_dir}/wh")
    current.merge_observations(wh, weather)
    assert_shared(spark.table(wh.name("weather_current")))


def test_clustered_folder(spark, weather, scratch_dir):
    store.write_clustered(weather, f"{scratch_dir}/by_year")
    assert_shared(store.read_clustered(spark, f"{scratch_dir}/by_year"))


def test_current_state(weather):
    assert_shared(kept(analytics.current_state(weather)))


def test_history(spark, weather):
    files = spark.sql("SELECT 'a.csv' AS file_path, TIMESTAMP '2025-01-01' AS landed_at")
    assert_shared(kept(history.observation_history(weather, files)))


def test_grain(weather):
    """Every row comes twice here; the rows are dealt out before anything is sorted or grouped."""
    found = quality.grain_violations(weather.unionByName(weather))
    assert {tuple(r)[3:] for r in found.collect()} == {(2, 1, 1)} and found.count() == ROWS
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [station_id" in plan and plan.rstrip().count("Aggregate", plan.index("RepartitionByExpression")) == 0
