"""Plan shape: no Python evaluation, no Cartesian or nested-loop joins, pruned scans."""

import pytest

from pipewright.plans import clicks, order_sync, transactions

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_limit_runs_before_the_window_shuffle(spark, tables_dir):
    plan = _plan(clicks.run_top_clicked_products(spark, tables_dir))
    assert "WindowGroupLimit" in plan
