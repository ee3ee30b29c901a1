"""Physical plans of the fact-sized jobs: no Python in the row path, no cartesian or nested-loop
joins, no unpartitioned windows, and column pruning down to the session scan."""
import pytest

from voltlake.plans import jobs

FACT_JOBS = ["fct_charging_sessions", "station_utilization", "regional_demand_monthly", "city_daily_demand",
             "session_measures", "sessions_yoy", "headline_metrics", "check_unique", "check_not_null",
             "check_relationships", "check_valid_values", "data_quality_report", "cold_day_sessions",
             "impute_energy", "dedup_keep_first", "utilization_measures"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_fact_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not [line for line in plan.splitlines() if "Window [" in line and "], [], [" in line]


def test_session_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.check_not_null(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "charge_sessions" in line][0]
    assert "start_time" not in scan and "connector_type" not in scan
