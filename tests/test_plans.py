"""Plan shape of the indicator table: pushed-down scan filters, equal bars
collapsed before the one shuffle on symbol, the windows computed once, no
join, no Python."""

import re

from barlake.plans import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan(spark):
    df = jobs.technical_indicators(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_symbol = [s for s in shuffles if re.search(r"hashpartitioning\(symbol#\d+, \d+\)", s)]
    assert len(by_symbol) == 1, shuffles
    collapse = plan.index("hashpartitioning(symbol#") < plan.index("HashAggregate(keys=[symbol#")
    assert "SortMergeJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert collapse
    assert plan.count("Window [") == 2
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_symbol_filter_reaches_scan(spark):
    df = jobs.latest_indicators(spark, data_dir("sf0.01"), symbol="^QMX", n=5)
    plan = plan_text(df)
    assert "EqualTo(symbol,^QMX)" in plan
