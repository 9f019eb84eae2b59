"""Row-returning jobs match DuckDB on every column but the load time, which is the clock at load."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from compare import data_dir, diff_rows, duckdb_rows
from wxarchive.plans import loading, reports
from wxarchive.sinks.tables import Warehouse

SQL = sorted((Path(__file__).resolve().parents[1] / "wxarchive" / "plans" / "sql" / "rows").glob("*.sql"))


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
@pytest.mark.parametrize("path", SQL, ids=[p.stem for p in SQL])
def test_rows_match_reference_sql(spark, folder, path, scratch_dir):
    inputs = os.path.join(data_dir(), folder)
    if not os.path.isdir(inputs):
        pytest.skip(f"no {folder} tables")
    name = path.stem
    if hasattr(loading, name):
        wh = Warehouse(spark, database=f"{name}_{folder.replace('.', '_')}", root=f"{scratch_dir}/warehouse")
        df = getattr(loading, name)(spark, inputs, wh)
    else:
        df = getattr(reports, name)(spark, inputs)
    assert df.where("ingested_at IS NULL").count() == 0
    df = df.drop("ingested_at")
    cols, ref = duckdb_rows(inputs, path.read_text())
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], ref) == []
