"""Weighted least squares of values that are a level per item plus an offset per group.

Offsets are found by conjugate gradients on the equations that are left once every item takes the
weighted mean of its own values. These are never written down: a round joins the groups' current
direction to the observations, takes item means over windows and sums what is left per group. Each round is
written to the shared checkpoint folder with its scalar sums, so the lineage stays short.

Only differences of offsets between groups that share items, directly or through others, are
determined. Within each such connected set the offsets average zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import Scratch, materialize

MAX_ROUNDS = 1000


def left_over(rows: DataFrame, items: list[str], group: str) -> DataFrame:
    """Per group the weighted sum of `v` about its items' means."""
    # A window shuffles the values once, where means joined back to them would do so twice.
    item = Window.partitionBy(*items)
    mean = F.sum(F.col("weight") * F.col("v")).over(item) / F.sum("weight").over(item)
    off = F.col("weight") * (F.col("v") - F.col("mean"))
    return rows.withColumn("mean", mean).groupBy(group).agg(F.sum(off).alias("q"), F.sum("weight").alias("d"))


def fit_offsets(values: DataFrame, items: list[str], group: str, tolerance: float = 1e-9) -> DataFrame:
    """(group, offset) for `values` with item columns, a whole-number group, `value` and `weight` > 0.

    Minimises the sum of weight * (value - item level - offset) ** 2. An item and a group may
    meet once only. Rounds end when the groups' mean square residual falls below `tolerance` ** 2;
    a fit that does not get there raises an error."""
    scratch = Scratch(values.sparkSession, "offset-rounds")
    edges = materialize(values.select(*items, group, "value", "weight"), "offset-values")

    zero = F.lit(0.0)
    state = left_over(edges.withColumn("v", F.col("value")), items, group).select(group, "d", zero.alias("x"), F.col("q").alias("r"), (F.col("q") / F.col("d")).alias("p"))
    state = scratch.write(state)
    total, square = state.agg(F.sum("d"), F.sum(F.expr("r * r / d"))).first()
    for _ in range(MAX_ROUNDS):
        if not total or square <= tolerance**2 * total:
            break
        sums = Observation()
        step = left_over(edges.join(state.select(group, F.col("p").alias("v")), group), items, group).select(group, "q")
        step = scratch.write(state.join(step, group).observe(sums, F.sum(F.expr("p * q")).alias("pq")))
        size = F.lit(square / sums.get["pq"])
        moved = step.select(group, "d", (F.col("x") + size * F.col("p")).alias("x"), (F.col("r") - size * F.col("q")).alias("r"), "p")
        before, square = square, moved.agg(F.sum(F.expr("r * r / d"))).first()[0]
        state = scratch.write(moved.withColumn("p", F.col("r") / F.col("d") + F.lit(square / before) * F.col("p")))
        scratch.drop_all_but(1)
    else:
        raise ArithmeticError(f"offsets did not settle in {MAX_ROUNDS} rounds")
    first = edges.groupBy(*items).agg(F.min(group).alias("first"))
    links = edges.join(first, items).select(F.col(group).alias("a"), F.col("first").alias("b")).distinct()
    sets = connected_components(links).select(F.col("vertex").alias(group), "label")
    placed = materialize(state.select(group, "x").join(sets, group), "offsets")
    means = placed.groupBy("label").agg(F.avg("x").alias("mean"))
    return placed.join(means, "label").select(group, (F.col("x") - F.col("mean")).alias("offset"))
