"""Each query with reference SQL matches DuckDB over the same input tables."""

from __future__ import annotations

from pathlib import Path

import os

import pytest

from compare import data_dir, diff_rows, duckdb_rows
from wxarchive.plans import loading, reports
from wxarchive.sinks.tables import Warehouse

SQL = sorted((Path(__file__).resolve().parents[1] / "wxarchive" / "plans" / "sql").glob("*.sql"))
LOAD_JOBS = {"load_countries", "load_states", "load_stations", "load_stations_lenient", "run_ingest", "data_dictionary"}


# sf0.01, and the small copy of the tables with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("path", SQL, ids=[p.stem for p in SQL])
def test_query_matches_reference_sql(spark, folder, path, scratch_dir):
    inputs = os.path.join(data_dir(), folder)
    if not os.path.isdir(inputs):
        pytest.skip(f"no {folder} tables")
    name = path.stem
    if name in LOAD_JOBS:
        wh = Warehouse(spark, database=f"ref_{name}_{folder.replace('.', '_')}", root=f"{scratch_dir}/warehouse")
        df = getattr(loading, name)(spark, inputs, wh)
    else:
        df = getattr(reports, name)(spark, inputs)
    cols, ref = duckdb_rows(inputs, path.read_text())
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], ref) == []
