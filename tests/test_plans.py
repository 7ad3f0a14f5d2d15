"""Physical plan shape of the silver job."""

from stormfare.plans.inputs import silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_limits_before_shuffle_and_broadcasts_weather(spark, small_dir):
    plan = _plan(silver(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_validity_filter_does_not_reparse_json(spark, small_dir):
    plan = silver(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # one parse per topic
