"""Fixed-width dimension parsing on hand-written lines, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from wxarchive.operators import dimensions
from wxarchive.plans import loading
from wxarchive.sinks.tables import Warehouse
from wxarchive.sources import fixed_width

# Made-up station lines in the archive's layout; line 2 is short, line 4 has a tab in its name.
STATION_LINES = [
    "USS00000001  39.5000 -106.2500 3200.0 CO HIGH PASS                      GSN HCN 01234",
    "USC00000002  39.0000 -105.0000 3048.0 CO EXACTLY TEN THOUSAND FEET",
    "CA000000003  45.0000  -75.5000   80.0 ON LAKE SIDE                              71001",
    "XCM00000004 -12.2500  130.7500 -999.9    NO STATE\t                            7A0..",
    "USS00000001  39.6000 -106.2500 3200.0 CO HIGH PASS NEW",
]

# A made-up station line whose latitude field (columns 13-20) is blank.
BLANK_LATITUDE = f"{'ZZM00000009':<11} {'':>8} {10.0:9.4f} {12.0:6.1f} {'':<2} BLANK LATITUDE"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_station_fields(spark):
    rows = {r["station_name"]: r for r in fixed_width.stations_from_lines(lines(spark, STATION_LINES), strict=False).collect()}
    first = rows["HIGH PASS"]
    assert (first["station_id"], first["country_code"], first["state_code"]) == ("USS00000001", "US", "CO")
    assert (first["latitude"], first["longitude"], first["elevation"]) == (39.5, -106.25, 3200.0)
    assert (first["gsn_flag"], first["hcn_crn_flag"], first["wmo_id"]) == ("GSN", "HCN", 1234)
    short = rows["EXACTLY TEN THOUSAND FEET"]
    assert (short["gsn_flag"], short["hcn_crn_flag"], short["wmo_id"]) == ("", "", None)
    no_state = rows["NO STATE\t"]
    assert no_state["state_code"] == "" and no_state["elevation"] == -999.9 and no_state["wmo_id"] is None


def test_one_row_per_station_uses_first_sorting_line(spark):
    parsed = fixed_width.stations_from_lines(lines(spark, STATION_LINES), strict=False, keep_line=True)
    one = {r["station_id"]: r for r in dimensions.station_rows(parsed).collect()}
    assert len(one) == 4
    assert one["USS00000001"]["latitude"] == 39.5


def test_names_keep_tabs_and_blank_lines_give_empty_strings(spark):
    # Made-up state lines: a blank line, a repeated code with a trailing space.
    got = fixed_width.states_from_lines(lines(spark, ["CO COLORADO", "", "PR PUERTO RICO ", "PR\tPUERTO"])).collect()
    assert [tuple(r) for r in got] == [("CO", "COLORADO"), ("", ""), ("PR", "PUERTO RICO"), ("PR", "\tPUERTO")]


def test_strict_station_load_fails_and_keeps_previous_table(spark, tmp_path, scratch_dir):
    good = tmp_path / "good"
    bad = tmp_path / "bad"
    spark.createDataFrame([(v,) for v in STATION_LINES], "value string").write.parquet(str(good / "station_lines.parquet"))
    blank_lat = BLANK_LATITUDE
    spark.createDataFrame([(v,) for v in [*STATION_LINES, blank_lat]], "value string").write.parquet(
        str(bad / "station_lines.parquet")
    )
    wh = Warehouse(spark, database="strict_stations", root=f"{scratch_dir}/wh")
    assert loading.load_stations(spark, str(good), wh).count() == 5
    with pytest.raises(loading.UnparsableStationLine):
        loading.load_stations(spark, str(bad), wh)
    assert spark.table(wh.name("stations")).count() == 5
    lenient = loading.load_stations_lenient(spark, str(bad), wh)
    assert lenient.where("latitude IS NULL").count() == 1


def test_strict_expression_raises_on_read(spark):
    df = fixed_width.stations_from_lines(lines(spark, [BLANK_LATITUDE]), strict=True)
    with pytest.raises(PySparkException):
        df.collect()


def test_reading_fixed_width_files(spark, scratch_dir):
    path = f"{scratch_dir}/stations.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(STATION_LINES) + "\n")
    rows = fixed_width.read_stations(spark, path, strict=False).collect()
    assert len(rows) == 5 and rows[0]["wmo_id"] == 1234
    countries = f"{scratch_dir}/countries.txt"
    with open(countries, "w", encoding="utf-8") as fh:
        fh.write("US United States\nCA Canada\n")
    assert [tuple(r) for r in fixed_width.read_countries(spark, countries).collect()] == [
        ("US", "United States"), ("CA", "Canada")
    ]
