"""Loads that overlap, compaction of the weather table, and the load from real files."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from test_observations import HEADER, write_csv
from wxarchive import tables
from wxarchive.plans import archive_files, loading
from wxarchive.sinks import compaction, docs
from wxarchive.sinks import tables as store

COLUMNS = "id string, date string, element string, data_value string, m_flag string, q_flag string, s_flag string, obs_time string, file_path string"
FILES = "file_path string, header string, file_modification_time timestamp"


def test_overlapping_jobs_neither_fail_nor_load_twice(spark, small, scratch_dir):
    wh = store.Warehouse(spark, database="overlap", root=f"{scratch_dir}/wh")
    jobs = [loading.load_countries, loading.load_countries, loading.load_states, loading.ingest_observations, loading.ingest_observations]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = [x.result().count() for x in [pool.submit(job, spark, small, wh) for job in jobs]]
    assert counts[0] == counts[1] == spark.read.parquet(f"{small}/country_lines.parquet").count()
    assert counts[3] == counts[4] == loading.ArchiveInputs(spark, small).weather().count()


def load(spark, wh, name, rows):
    """Load one invented file of (station, date, value) rows."""
    raw = [(s, d, "TMAX", str(v), None, None, "0", None, name) for s, d, v in rows]
    files = spark.createDataFrame([(name, HEADER, None)], FILES).withColumn("file_modification_time", F.lit("2025-01-01").cast("timestamp"))
    loading.append_new_files(wh, spark.createDataFrame(raw, COLUMNS), files)


@pytest.fixture
def three_loads(spark, scratch_dir):
    wh = store.Warehouse(spark, database=f"compacted_{os.path.basename(scratch_dir).replace('-', '_')}", root=f"{scratch_dir}/wh")
    load(spark, wh, "a.csv", [("B", "19990101", 1), ("A", "20000101", 2), ("A", "20000101", 2)])
    load(spark, wh, "b.csv", [("C", "20000202", 3), ("A", None, 4)])
    load(spark, wh, "c.csv", [("B", "20000303", 5), (None, "20000304", 6)])
    return wh


def contents(wh):
    return sorted(wh.table(tables.WEATHER).collect(), key=str)


def test_compaction_merges_loads_and_keeps_rows(spark, three_loads):
    wh = three_loads
    before = contents(wh)
    assert compaction.compact(wh)
    assert contents(wh) == before
    report = {r["year"]: tuple(r)[1:] for r in compaction.files_by_year(wh).collect()}
    assert report == {None: (1, 1, 1), 1999: (1, 1, 1), 2000: (5, 3, 1)}
    assert not compaction.compact(wh)
    load(spark, wh, "c.csv", [("B", "20000303", 5)])  # known before, so not taken again
    load(spark, wh, "d.csv", [("D", "20010101", 7)])
    assert len(contents(wh)) == len(before) + 1
    assert compaction.compact(wh) and len(contents(wh)) == len(before) + 1


def test_large_years_are_cut_by_station(spark, three_loads):
    compaction.compact(three_loads, file_rows=2)
    table = spark.table(three_loads.name("weather")).where("year(date) = 2000")
    files = table.groupBy(F.col("_metadata.file_path")).agg(F.collect_set("station_id").alias("s")).collect()
    held = [s for f in files for s in f["s"]]
    assert 1 < len(files) <= 5 and len(held) == len(set(held)) == 3


def test_date_filter_reaches_the_compacted_files(spark, three_loads):
    compaction.compact(three_loads)
    some = three_loads.table(tables.WEATHER).where("date < DATE'2000-01-01' AND station_id = 'B'")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(date,2000-01-01)" in plan and "EqualTo(station_id,B)" in plan
    assert [r["data_value"] for r in some.collect()] == [1]


def test_failed_compaction_leaves_the_rows_readable(three_loads, monkeypatch):
    before = contents(three_loads)

    def fail(*args, **more):
        raise RuntimeError("made-up stop of a compaction")

    monkeypatch.setattr(store, "enter", fail)
    with pytest.raises(RuntimeError):
        compaction.compact(three_loads)
    monkeypatch.undo()
    assert contents(three_loads) == before
    monkeypatch.setattr(store.Warehouse, "drop_loads", fail)  # the merged rows are in, the old ones not out yet
    with pytest.raises(RuntimeError):
        compaction.compact(three_loads)
    monkeypatch.undo()
    store.settle_loads(three_loads)
    assert contents(three_loads) == before


def test_two_compactions_and_a_load_at_once(spark, three_loads):
    before = len(contents(three_loads))
    with ThreadPoolExecutor(3) as pool:
        done = [pool.submit(compaction.compact, three_loads), pool.submit(compaction.compact, three_loads),
                pool.submit(load, spark, three_loads, "e.csv", [("E", "20020101", 8)])]
        [x.result() for x in done]
    assert len(contents(three_loads)) == before + 1


def test_real_files_are_loaded_once(spark, scratch_dir, monkeypatch):
    # Made-up archive files.
    root = f"{scratch_dir}/my archive"
    write_csv(root, "countries.txt", "US United States", ["CA Canada"])
    write_csv(root, "states.txt", "CO COLORADO", [])
    write_csv(root, "stations.txt", "USS00000001  39.5000 -106.2500 3200.0 CO HIGH PASS", [])
    write_csv(root, "csv/by_year/2000/a.csv", HEADER, ["S1,20000101,TMAX,100,, ,0,0700", "S1,20000101,TMAX,100,, ,0,0700"])
    write_csv(root, "csv/by_year/2001/b+1.csv", "DATE,ID,ELEMENT,DATA_VALUE,Q_FLAG,M_FLAG,S_FLAG,OBS_TIME", ["20010101,S1,TMAX,x,X,B,0,"])
    write_csv(root, "csv/by_year/2001/bad.csv", "ID,DATE", ["S1,20010102"])
    write_csv(root, "csv/by_year/2001/empty.csv", HEADER, [])
    wh, files = store.Warehouse(spark, database="real_files", root=f"{scratch_dir}/wh"), archive_files.ArchiveFiles(root)
    comments = spark.createDataFrame([("weather", None, "It's weather"), ("weather", "date", "Day")], "table_name string, column_name string, comment string")
    expected = {("countries.txt", "countries", "loaded", 2), ("states.txt", "states", "loaded", 1), ("stations.txt", "stations", "loaded", 1),
                ("csv/by_year/2000/a.csv", "weather", "loaded", 2), ("csv/by_year/2001/b+1.csv", "weather", "loaded", 1),
                ("csv/by_year/2001/bad.csv", "weather", "rejected", 0), ("csv/by_year/2001/empty.csv", "weather", "loaded", 0)}
    assert {tuple(r) for r in archive_files.ingest(wh, files, comments).collect()} == expected
    row = wh.table(tables.WEATHER).where("source_file_path = 'csv/by_year/2001/b+1.csv'").first()
    assert (row["station_id"], str(row["date"]), row["data_value"], row["m_flag"], row["q_flag"]) == ("S1", "2001-01-01", None, "B", "X")
    monkeypatch.setattr(archive_files.observations, "read_observation_files", None)  # nothing new: no file may be read
    assert {tuple(r) for r in archive_files.ingest(wh, files, comments).collect()} == expected
    assert docs.table_tags(wh, "weather")["managed_by"] == "weather-archive"
