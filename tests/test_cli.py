"""The command line lists jobs and runs a report over an input folder."""

from __future__ import annotations

import os

from wxarchive import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "run_ingest" in out and "recommend_destinations" in out and "tmax_percentiles" in out


def test_report_writes_parquet(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "by_country")
    assert cli.main(["stations_by_country", small, "--show", "0", "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["country_code", "country", "station_count"]
    assert back.count() > 0
