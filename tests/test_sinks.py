"""Published tables: comments survive refreshes, tags, the data dictionary and the clustered layout."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from wxarchive import tables
from wxarchive.plans import loading
from wxarchive.sinks import docs
from wxarchive.sinks.tables import Warehouse, read_date_range


def test_run_ingest_documents_tags_and_is_idempotent(spark, small, scratch_dir):
    wh = Warehouse(spark, database="ingest_small", root=f"{scratch_dir}/wh")
    first = {r[0]: r[1] for r in loading.run_ingest(spark, small, wh).collect()}
    second = {r[0]: r[1] for r in loading.run_ingest(spark, small, wh).collect()}
    assert first == second
    assert first["weather"] == spark.read.parquet(f"{small}/observation_rows.parquet").count() - sum(
        r["row_count"] for r in docs_rejected(spark, small)
    )
    dictionary = {(r["table_name"], r["column_name"]): r for r in docs.data_dictionary(wh).collect()}
    assert len(dictionary) == 25
    missing = sorted(k for k, r in dictionary.items() if r["status"] == "MISSING")
    assert missing == [("states", "state"), ("weather", "obs_time")]
    apostrophes = [r["comment"] for r in dictionary.values() if r["comment"] and ("'" in r["comment"] or "\\" in r["comment"])]
    source = {
        (r["table_name"], r["column_name"]): r["comment"]
        for r in spark.read.parquet(f"{small}/table_docs.parquet").collect()
        if r["column_name"] is not None
    }
    for key, r in dictionary.items():
        if key in source and source[key] is not None:
            assert r["comment"] == source[key]
    assert apostrophes
    assert docs.table_tags(wh, "weather") == {"managed_by": "weather-archive", "area": "sources", "dir_name": "weather_daily"}


def docs_rejected(spark, folder):
    from wxarchive.plans import reports

    return reports.rejected_files(spark, folder).collect()


def test_tag_parameters_are_validated(spark, scratch_dir):
    wh = Warehouse(spark, database="tags_check", root=f"{scratch_dir}/wh")
    with pytest.raises(docs.InvalidParameter):
        docs.tag_tables(wh, ("countries",), "bad value", "x")
    with pytest.raises(docs.InvalidParameter):
        docs.tag_tables(wh, ("countries",), "ends-in-newline\n", "x")
    status = docs.tag_tables(wh, ("no_such_table",), "a", "b").collect()
    assert [tuple(r) for r in status] == [("no_such_table", "failed")]


def test_clustered_layout_partitions_by_year_and_sorts(spark, small, scratch_dir):
    wh = Warehouse(spark, database="clustered", root=f"{scratch_dir}/wh")
    back = loading.write_clustered_weather(spark, small, wh)
    source = spark.read.parquet(f"{small}/observation_rows.parquet")
    assert back.count() == loading.ArchiveInputs(spark, small).weather().count()
    assert back.where("year IS NULL").count() == back.where("date IS NULL").count()
    for path in glob.glob(f"{wh.location('weather_by_year')}/year=*/*.parquet"):
        t = pq.ParquetFile(path).read(columns=["station_id", "date"]).to_pylist()
        keys = [(r["station_id"] or "", r["date"] or 0) for r in t if r["date"] is not None]
        assert keys == sorted(keys, key=lambda k: (k[0], str(k[1])))
    plan = read_date_range(spark, wh.location("weather_by_year"), "2000-01-01", "2000-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert source.count() >= back.count()
    assert os.path.isdir(wh.location("weather_by_year"))


def test_published_columns_are_declared(spark, small, scratch_dir):
    wh = Warehouse(spark, database="declared", root=f"{scratch_dir}/wh")
    loading.publish(spark, small, wh)
    for spec in tables.PUBLISHED:
        assert wh.table(spec).columns == spec.columns


def test_reports_over_published_table_equal_raw_reports(spark, medium, scratch_dir):
    from compare import diff_rows
    from wxarchive.plans import reports
    from wxarchive.plans.inputs import ArchiveInputs
    from wxarchive.sinks.tables import write_clustered

    path = f"{scratch_dir}/weather_by_year"
    write_clustered(ArchiveInputs(spark, medium).weather(), path)
    for fn in (reports.snowpack_trend, reports.station_coverage, reports.tmax_percentiles, reports.date_gaps,
               reports.current_observations, reports.slice_observations):
        raw = fn(spark, medium)
        published = fn(spark, medium, weather_table=path)
        assert published.columns == raw.columns
        drop = [c for c in raw.columns if c == "ingested_at"]
        assert diff_rows([tuple(r) for r in published.drop(*drop).collect()], [tuple(r) for r in raw.drop(*drop).collect()]) == []
    plan = formatted_plan(reports.keep_complete_stations(spark, medium, weather_table=path))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "GreaterThanOrEqual(date,1991-01-01)" in plan and "EqualTo(element,TMAX)" in plan


def formatted_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_full_load_after_appends_keeps_each_file_once(spark, small, scratch_dir):
    wh = Warehouse(spark, database="full_after_append", root=f"{scratch_dir}/wh")
    counts = {r[0]: r[1] for r in loading.run_ingest(spark, small, wh).collect()}
    loaded = loading.ingest_observations(spark, small, wh).count()
    assert loaded == counts["weather"]
    assert wh.table(tables.WEATHER).count() == counts["weather"]
    again = {r[0]: r[1] for r in loading.run_ingest(spark, small, wh).collect()}
    assert again == counts
    assert loading.ingest_observations(spark, small, wh).count() == loaded
    assert wh.table(tables.WEATHER).count() == loaded
    dictionary = {(r["table_name"], r["column_name"]): r["status"] for r in docs.data_dictionary(wh).collect()}
    assert dictionary[("weather", "station_id")] == "OK"
