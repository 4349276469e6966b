"""The jobs keep their work inside the JVM: no Python evaluation in any plan."""

import pytest

from marketlake import jobs

PURE_QUERIES = ["security_trends", "rolling_slope", "ols_slope", "adjustment_factors",
                "corporate_actions", "append_after_watermark", "latest_price_asof",
                "snapshot_normalize", "recent_closes", "daily_last_close", "gap_report"]


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_evaluation(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_scan_prunes_columns(spark, small):
    df = jobs.adjusted_range(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert "created_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
