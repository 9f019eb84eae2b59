"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs in the hot path."""

from __future__ import annotations

from wxarchive.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snowpack_plan_prunes_and_broadcasts(spark, medium):
    plan = plan_of(reports.snowpack_trend(spark, medium))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, medium):
    plan = plan_of(reports.stations_active_per_year(spark, medium))
    scan = [line for line in plan.splitlines() if "observation_rows" in line and "ReadSchema" in line]
    assert scan and "m_flag" not in scan[0] and "obs_time" not in scan[0]


def test_no_python_evaluation_in_reports(spark, medium):
    for fn in (reports.recommend_destinations, reports.temperature_trend_by_state, reports.tmax_percentiles, reports.date_gaps):
        plan = plan_of(fn(spark, medium))
        assert "EvalPython" not in plan


def test_grain_violations_expands_only_repeated_keys(spark, medium):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.grain_violations(spark, medium).explain()
    lines = out.getvalue().splitlines()
    expand = [i for i, line in enumerate(lines) if "Expand" in line]
    totals = [i for i, line in enumerate(lines) if "Window" in line]
    assert expand and totals and max(expand) < min(totals)


def test_audits_scan_observations_once(spark, medium):
    for fn in (reports.grain_violations, reports.keep_complete_stations):
        plan = plan_of(fn(spark, medium))
        assert sum("observation_rows" in line and "ReadSchema" in line for line in plan.splitlines()) == 1


def test_temperature_anomalies_scan_observations_once(spark, small):
    plan = plan_of(reports.temperature_anomalies(spark, small))
    assert sum("observation_rows" in line and "ReadSchema" in line for line in plan.splitlines()) == 1
