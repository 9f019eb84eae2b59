"""Rendering a station record in the fixed-width layout and parsing it back gives the record."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wxarchive.sources import fixed_width

ID_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ ÉÔÜ-.'0123456789"

records = st.fixed_dictionaries({
    "station_id": st.text(ID_CHARS, min_size=11, max_size=11),
    "latitude": st.integers(-900000, 900000).map(lambda v: v / 10000),
    "longitude": st.integers(-1800000, 1800000).map(lambda v: v / 10000),
    "elevation": st.integers(-9999, 99999).map(lambda v: v / 10),
    "state_code": st.sampled_from(["", "CO", "ON", "XX"]),
    "station_name": st.text(NAME_CHARS, max_size=30).map(str.strip),
    "gsn_flag": st.sampled_from(["", "GSN"]),
    "hcn_crn_flag": st.sampled_from(["", "HCN", "CRN"]),
    "wmo_id": st.one_of(st.none(), st.integers(0, 99999)),
})


def render(r: dict) -> str:
    wmo = "" if r["wmo_id"] is None else f"{r['wmo_id']:05d}"
    line = (
        f"{r['station_id']:<11} {r['latitude']:8.4f} {r['longitude']:9.4f} {r['elevation']:6.1f} "
        f"{r['state_code']:<2} {r['station_name']:<30} {r['gsn_flag']:<3} {r['hcn_crn_flag']:<3} {wmo:<5}"
    )
    return line.rstrip()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=20))
def test_station_lines_round_trip(spark, batch):
    lines = spark.createDataFrame([(render(r),) for r in batch], "value string")
    got = [r.asDict() for r in fixed_width.stations_from_lines(lines, strict=True).collect()]
    expected = [{**r, "country_code": r["station_id"][:2]} for r in batch]
    assert got == [{k: e[k] for k in got[0]} for e in expected]


RAW_NAMES = ["ID", "DATE", "ELEMENT", "DATA_VALUE", "M_FLAG", "Q_FLAG", "S_FLAG", "OBS_TIME"]
FIELD = st.one_of(st.none(), st.text("ABCXYZ0123456789 -+.", min_size=1, max_size=8))
raw_rows = st.lists(st.tuples(*[FIELD] * 8), min_size=0, max_size=15)


@st.composite
def csv_files(draw):
    files = []
    for n in range(draw(st.integers(1, 4))):
        order = draw(st.permutations(RAW_NAMES))
        extra = draw(st.booleans())
        lower = draw(st.booleans())
        header = [h.lower() if lower else h for h in order] + (["SOURCE_NOTE"] if extra else [])
        files.append((f"f{n}.csv", header, draw(raw_rows)))
    return files


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(csv_files())
def test_csv_fields_round_trip_whatever_the_header(spark, files):
    import os
    import tempfile

    from wxarchive.sources import observations

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = []
    for name, header, rows in files:
        lines = [",".join(header)]
        for row in rows:
            by_name = dict(zip(RAW_NAMES, row))
            lines.append(",".join("" if by_name.get(h.upper()) is None else by_name[h.upper()] for h in header))
            # An empty field reads back as NULL, like any CSV reader does.
            expected.append(tuple(v if v else None for v in row) + (name,))
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows, listing = observations.read_observation_files(spark, f"{root}/*.csv")
    got = [tuple(r[:8]) + (os.path.basename(r["file_path"]),) for r in rows.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert listing.count() == len(files)
