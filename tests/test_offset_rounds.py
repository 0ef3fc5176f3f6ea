"""A round of the offset fit shuffles the values by item once."""

from starloom.operators.two_way_fit import left_over


def test_values_are_shuffled_by_item_once(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, 2, 3.0, 4.0), (2, 1, 1.0, 5.0)], "item long, visit long, weight double, v double")
    sums = left_over(rows, ["item"], "visit")
    assert {r["visit"]: (r["q"], r["d"]) for r in sums.collect()} == {1: (-1.5, 2.0), 2: (1.5, 3.0)}
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == 1
