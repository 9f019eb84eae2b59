"""Observation loading: header checks, lenient and strict parsing, and reading real CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wxarchive.sources import observations

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
RAW = "id string, date string, element string, data_value string, m_flag string, q_flag string, s_flag string, obs_time string, file_path string"
FILES = "file_path string, header string, file_modification_time timestamp"
T0 = dt.datetime(2025, 1, 2, 3, 4, 5)

# Made-up raw rows: repeats, an invalid day, an ISO date, a decimal, an overflow, a lone-space flag.
ROWS = [
    ("USS00000001", "20000101", "SNWD", "900", None, None, "0", "0700", "a.csv"),
    ("USS00000001", "20000101", "SNWD", "900", None, None, "0", "0700", "a.csv"),
    ("USS00000001", "20230230", "TMAX", "12", None, " ", "0", "700", "a.csv"),
    ("USS00000001", "1995-01-05", "TMAX", "12.5", None, "X", "0", None, "a.csv"),
    ("USS00000001", "20000102", "TMAX", "99999999999999999999", "T", None, "0", "2400", "a.csv"),
    ("uss00000001 ", None, "tmax", "-9999", None, None, "Z", None, "a.csv"),
    ("CA000000003", "17630101", "TMIN", "-125", None, None, "C", None, "b.csv"),
]


def listing(spark, rows):
    return spark.createDataFrame(rows, FILES)


def test_header_check_reports_missing_names_in_order(spark):
    files = listing(spark, [
        ("a.csv", HEADER, T0),
        ("b.csv", "date, id ,element,data_value,q_flag,m_flag,s_flag,obs_time,SOURCE_NOTE", T0),
        ("c.csv", "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG", T0),
        ("d.csv", "ID,ELEMENT,VALUE", T0),
    ])
    got = {r["file_path"]: (r["loadable"], r["missing_columns"]) for r in observations.with_header_check(files).collect()}
    assert got["a.csv"] == (True, [])
    assert got["b.csv"] == (True, [])
    assert got["c.csv"] == (False, ["OBS_TIME"])
    assert got["d.csv"] == (False, ["DATE", "DATA_VALUE", "M_FLAG", "Q_FLAG", "S_FLAG", "OBS_TIME"])


def test_lenient_parse_keeps_every_row_of_loadable_files(spark):
    rows = spark.createDataFrame(ROWS, RAW)
    files = listing(spark, [("a.csv", HEADER, T0), ("b.csv", "ID,DATE", T0)])
    out = observations.parse_observations(rows, files).collect()
    assert len(out) == 6
    by_value = [(r["date"], r["data_value"], r["q_flag"], r["obs_time"]) for r in out if r["station_id"].startswith("USS")]
    assert (None, None, "X", None) in by_value  # ISO date and decimal value become NULL
    assert (None, 12, " ", "700") in by_value  # a day that does not exist, lone-space flag kept
    assert (dt.date(2000, 1, 2), None, None, "2400") in by_value  # overflow
    assert sum(1 for r in out if r["data_value"] == 900) == 2
    assert all(r["source_file_modification_time"] == T0 and r["ingested_at"] is not None for r in out)
    assert {r["station_id"] for r in out} == {"USS00000001", "uss00000001 "}


def test_strict_load_with_bad_text_leaves_the_table_as_it_was(spark, scratch_dir):
    from wxarchive import tables
    from wxarchive.plans import loading
    from wxarchive.sinks.tables import Warehouse

    wh = Warehouse(spark, database="strict_load", root=f"{scratch_dir}/wh")
    rows = spark.createDataFrame(ROWS, RAW)
    clean = listing(spark, [("b.csv", HEADER, T0)])
    assert loading.append_new_files(wh, rows, clean, strict=True) == 1
    before = wh.table(tables.WEATHER).collect()
    assert len(before) == rows.where("file_path = 'b.csv'").count() > 0
    both = listing(spark, [("a.csv", HEADER, T0), ("b.csv", HEADER, T0)])
    with pytest.raises(observations.UnparsableObservations):
        loading.append_new_files(wh, rows, both, strict=True)
    assert wh.table(tables.WEATHER).collect() == before
    assert loading.append_new_files(wh, rows, both) == 1


@pytest.mark.parametrize("stop", ["before the ledger", "after the ledger"])
def test_load_cut_short_is_finished_or_repeated(spark, scratch_dir, monkeypatch, stop):
    from wxarchive import tables
    from wxarchive.plans import loading
    from wxarchive.sinks import tables as store

    wh = store.Warehouse(spark, database=f"cut_short_{len(stop)}", root=f"{scratch_dir}/wh")
    rows = spark.createDataFrame(ROWS, RAW)

    def fail(*args, **more):
        raise RuntimeError("made-up stop of a load")

    if stop == "before the ledger":
        monkeypatch.setattr(store, "enter", fail)
    else:
        monkeypatch.setattr(store.Warehouse, "switch", fail)
    with pytest.raises(RuntimeError):
        loading.append_new_files(wh, rows, listing(spark, [("a.csv", HEADER, T0)]))
    monkeypatch.undo()
    three = listing(spark, [("a.csv", HEADER, T0), ("b.csv", HEADER, T0), ("c.csv", "ID", T0)])
    assert loading.append_new_files(wh, rows, three) == (2 if stop == "before the ledger" else 1)
    assert wh.table(tables.WEATHER).count() == rows.where("file_path IN ('a.csv', 'b.csv')").count()
    assert [r["file_path"] for r in wh.table(tables.REJECTED_FILES).collect()] == ["c.csv"]


def test_strict_load_checks_files_loaded_before(spark, scratch_dir):
    from wxarchive import tables
    from wxarchive.plans import loading
    from wxarchive.sinks.tables import Warehouse

    wh = Warehouse(spark, database="strict_after_lenient", root=f"{scratch_dir}/wh")
    rows, both = spark.createDataFrame(ROWS, RAW), listing(spark, [("a.csv", HEADER, T0), ("b.csv", HEADER, T0)])
    assert loading.append_new_files(wh, rows, both) == 2
    before = wh.table(tables.WEATHER).count()
    with pytest.raises(observations.UnparsableObservations):
        loading.append_new_files(wh, rows, both, strict=True)
    assert wh.table(tables.WEATHER).count() == before


def test_failed_refresh_keeps_the_old_rows(spark, scratch_dir):
    from wxarchive import tables
    from wxarchive.sinks.tables import Warehouse, refresh_table

    wh = Warehouse(spark, database="failed_refresh", root=f"{scratch_dir}/wh")
    refresh_table(wh, tables.COUNTRIES, spark.createDataFrame([("US", "United States")], "country_code string, country string"))
    with pytest.raises(Exception, match="NOT NULL"):
        refresh_table(wh, tables.COUNTRIES, spark.createDataFrame([("CA", "Canada"), (None, "?")], "country_code string, country string"))
    assert [tuple(r) for r in wh.table(tables.COUNTRIES).collect()] == [("US", "United States")]


def write_csv(folder, rel, header, lines, mtime=None):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def test_csv_files_bind_fields_by_their_own_header(spark, scratch_dir):
    write_csv(scratch_dir, "csv/by_year/2000/a.csv", HEADER, ["USS00000001,20000101,SNWD,900,,,0,0700", "X1,20000102,TMAX,5,T, ,S,"])
    write_csv(scratch_dir, "csv/by_year/2000/b.csv", "DATE,ID,ELEMENT,DATA_VALUE,Q_FLAG,M_FLAG,S_FLAG,OBS_TIME,SOURCE_NOTE",
              ["20000103,USS00000001,TMIN,-12,X,B,0,0800,"])
    write_csv(scratch_dir, "csv/by_year/2000/c.csv", "id,date,element,data_value,m_flag,q_flag,s_flag", ["USS00000001,20000104,PRCP,3,,,0"])
    write_csv(scratch_dir, "csv/by_year/2000/d.csv", HEADER, [])
    rows, files = observations.read_observation_files(spark, f"{scratch_dir}/csv/by_year/*/*.csv")
    got = sorted(tuple(r[:8]) + (os.path.basename(r["file_path"]),) for r in rows.collect())
    assert got == [
        ("USS00000001", "20000101", "SNWD", "900", None, None, "0", "0700", "a.csv"),
        ("USS00000001", "20000103", "TMIN", "-12", "B", "X", "0", "0800", "b.csv"),
        ("USS00000001", "20000104", "PRCP", "3", None, None, "0", None, "c.csv"),
        ("X1", "20000102", "TMAX", "5", "T", " ", "S", None, "a.csv"),
    ]
    checked = {os.path.basename(r["file_path"]): r["loadable"] for r in observations.with_header_check(files).collect()}
    assert checked == {"a.csv": True, "b.csv": True, "c.csv": False, "d.csv": True}
    weather = observations.parse_observations(rows, files)
    assert weather.count() == 3


def test_batch_load_of_csv_files_takes_each_file_once(spark, scratch_dir):
    from wxarchive import tables
    from wxarchive.plans import loading
    from wxarchive.sinks.tables import Warehouse

    # Made-up files: one with a byte-order mark before its header, one lacking OBS_TIME.
    write_csv(scratch_dir, "csv/by_year/2000/a.csv", "\ufeff" + HEADER, ["USS00000001,20000101,SNWD,900,,,0,0700"])
    write_csv(scratch_dir, "csv/by_year/2000/b.csv", "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG", ["X,20000101,TMAX,1,,,0"])
    wh = Warehouse(spark, database="csv_batch", root=f"{scratch_dir}/wh")
    glob = f"{scratch_dir}/csv/by_year/*/*.csv"
    assert loading.ingest_files(spark, glob, wh) == 1
    assert loading.ingest_files(spark, glob, wh) == 0
    write_csv(scratch_dir, "csv/by_year/2001/c.csv", HEADER, ["USS00000001,20010101,SNWD,800,,,0,0700"])
    assert loading.ingest_files(spark, glob, wh) == 1
    assert sorted(r["data_value"] for r in wh.table(tables.WEATHER).collect()) == [800, 900]


def test_short_and_long_lines_bind_missing_fields_as_null(spark, scratch_dir):
    # Made-up lines: one ends early, one carries an extra trailing field.
    write_csv(scratch_dir, "csv/by_year/2000/a.csv", HEADER, ["USS00000001,20000101,SNWD", "USS00000001,20000102,SNWD,5,,,0,0700,extra"])
    rows, _ = observations.read_observation_files(spark, f"{scratch_dir}/csv/by_year/*/*.csv")
    got = sorted(tuple(r[:8]) for r in rows.collect())
    assert got == [
        ("USS00000001", "20000101", "SNWD", None, None, None, None, None),
        ("USS00000001", "20000102", "SNWD", "5", None, None, "0", "0700"),
    ]
