"""The observation stream: reruns, late old files, rewritten files, replayed batches and merges."""

from __future__ import annotations

import os
import time

from test_observations import HEADER, write_csv
from wxarchive import tables
from wxarchive.sinks.current import WEATHER_CURRENT
from wxarchive.sinks.tables import Warehouse
from wxarchive.streaming import ingest

YEAR = 365 * 24 * 3600


def run(spark, landing, ckpt, sinks):
    ingest.run_observation_stream(spark, f"{landing}/csv/by_year/*/*.csv", ckpt, sinks, max_files_per_trigger=2)


def test_stream_loads_each_file_once(spark, scratch_dir):
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, database="stream_once", root=f"{scratch_dir}/wh")
    counts = ingest.CountsByElementYear(wh, "s")
    merge = ingest.CurrentStateMerge(wh)
    sinks = [ingest.WeatherAppend(wh, "s"), ingest.RejectedFilesLog(wh, "s"), counts, merge]
    now = time.time()
    # Made-up observation files: a repeated row, a file lacking required columns, a late
    # revision with an old modification time, a rewrite of a loaded file and a copy.
    write_csv(landing, "csv/by_year/2000/a.csv", HEADER, ["S1,20000101,TMAX,100,,,0,0700", "S1,20000101,TMAX,100,,,0,0700"], now)
    write_csv(landing, "csv/by_year/2001/b.csv", HEADER, ["S1,20010101,TMAX,110,,,0,0700"], now + 10)
    write_csv(landing, "csv/by_year/2001/bad.csv", "ID,DATE,ELEMENT,DATA_VALUE", ["S1,20010102,TMAX,5"], now + 20)
    run(spark, landing, ckpt, sinks)
    weather = wh.table(tables.WEATHER)
    assert weather.count() == 3
    first_load = {r["ingested_at"] for r in weather.collect()}

    run(spark, landing, ckpt, sinks)  # nothing new
    assert wh.table(tables.WEATHER).count() == 3

    # A revision landing later with an older modification time; a rewrite of a loaded file; a copy.
    write_csv(landing, "csv/by_year/2000/a-rev.csv", HEADER, ["S1,20000101,TMAX,999,,,0,0700"], now - 10 * YEAR)
    write_csv(landing, "csv/by_year/2001/b.csv", HEADER, ["S1,20010101,TMAX,555,,,0,0700"], now + 30)
    write_csv(landing, "csv/by_year/2001/b-copy.csv", HEADER, ["S1,20010101,TMAX,110,,,0,0700"], now + 40)
    run(spark, landing, ckpt, sinks)
    weather = wh.table(tables.WEATHER)
    values = sorted(r["data_value"] for r in weather.collect())
    assert values == [100, 100, 110, 110, 999]
    assert first_load <= {r["ingested_at"] for r in weather.collect()}
    rejected = [os.path.basename(r["file_path"]) for r in wh.table(tables.REJECTED_FILES).collect()]
    assert rejected == ["bad.csv"]
    totals = {(r["element"], r["year"]): r["row_count"] for r in counts.totals().collect()}
    assert totals == {("TMAX", 2000): 3, ("TMAX", 2001): 2}
    current = {str(r["date"]): (r["data_value"], os.path.basename(r["source_file_path"])) for r in wh.table(WEATHER_CURRENT).collect()}
    assert current["2000-01-01"] == (100, "a.csv")  # the older revision does not replace it
    assert current["2001-01-01"][1] == "b-copy.csv"  # newest modification time wins


def test_replayed_batch_adds_nothing(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    write_csv(landing, "csv/by_year/2000/a.csv", HEADER, ["S1,20000101,TMAX,100,,,0,0700", "S2,20000101,TMIN,-5,,,0,"])
    wh = Warehouse(spark, database="stream_replay", root=f"{scratch_dir}/wh")
    lines = ingest.observations.observation_lines(spark, f"{landing}/csv/by_year/*/*.csv")
    weather, files = ingest.weather_rows_of_batch(lines)
    sinks = [ingest.WeatherAppend(wh, "s"), ingest.CountsByElementYear(wh, "s"), ingest.CurrentStateMerge(wh)]
    for _ in range(2):
        for sink in sinks:
            sink(weather, files, 7)
    assert wh.table(tables.WEATHER).count() == 2
    assert sorted(tuple(r) for r in sinks[1].totals().collect()) == [("TMAX", 2000, 1), ("TMIN", 2000, 1)]
    assert wh.table(WEATHER_CURRENT).count() == 2


class FailOnce:
    """Wraps a sink: on the first call for one batch id it writes, then fails like a lost driver."""

    def __init__(self, sink, batch_id):
        self.sink, self.batch_id, self.failed = sink, batch_id, False

    def __call__(self, weather, files, batch_id):
        self.sink(weather, files, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure after the batch was written")


def test_batch_failing_after_its_write_is_replayed_without_duplicates(spark, scratch_dir):
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, database="stream_fail", root=f"{scratch_dir}/wh")
    for n in range(5):
        write_csv(landing, f"csv/by_year/2000/f{n}.csv", HEADER, [f"S{n},2000010{n + 1},TMAX,{n},,,0,0700"], time.time() + n)
    append = ingest.WeatherAppend(wh, "s")
    counts = ingest.CountsByElementYear(wh, "s")
    failing = [FailOnce(append, 1), FailOnce(counts, 1)]
    try:
        run(spark, landing, ckpt, failing)
    except Exception:
        pass
    run(spark, landing, ckpt, [append, counts])
    assert wh.table(tables.WEATHER).count() == 5
    assert [tuple(r) for r in counts.totals().collect()] == [("TMAX", 2000, 5)]
