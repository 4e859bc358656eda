"""Plan checks: no Python in the batch hot path, pruned scans, partial top-N."""

from __future__ import annotations

from eventide.plans.behavior import hot_items
from eventide.plans.logins import login_monitor


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_plan(spark, sf0001):
    plan = plan_text(hot_items(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    # The scan reads only the four columns the leaderboard needs.
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts_sec:bigint>" in \
        hot_items(spark, sf0001)._jdf.queryExecution().simpleString()


def test_alert_plan_has_no_python(spark, sf0001):
    plan = plan_text(login_monitor(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_plan_pairs_rows_or_runs_row_python(spark, sf0001):
    from eventide.plans.reference_sql import reference_sql_names
    from queries import query_function

    names = reference_sql_names() + ["approx_hot_items", "approx_top_words", "approx_unique_visitors",
                                     "entity_json_encode", "entity_publish"]
    for name in names:
        plan = plan_text(query_function(name)(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name
