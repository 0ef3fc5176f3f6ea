"""Connected components of an edge list by alternating large-star and small-star steps.

Every round rewires the edges towards the smallest vertex in reach: the large-star step
hands the larger neighbours of a vertex to its smallest neighbour, the small-star step
does the same for the smaller ones. Rounds grow with the logarithm of the component size,
also for long chains, and end when the edges are one star per component and no longer
change. Each round is written to the shared checkpoint folder, so lineage stays one round
deep and a lost executor costs at most one round; a round's files go once the next exists.
The minima are grouped before they are joined, so a hub vertex is not gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.session import Scratch


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """(vertex, label) for every vertex of `edges`; label = smallest vertex id of its component."""
    scratch = Scratch(edges.sparkSession, "component-edges")
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    loops = pairs.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("label")).distinct()
    # Edges run from the larger vertex a to the smaller vertex b.
    stars = scratch.write(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = Observation()
        after = _small_star(_large_star(stars)).observe(
            state, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("a", "b")).alias("mark")
        )
        stars = scratch.write(after)
        scratch.drop_all_but(1)
        if state.get == before:
            break
        before = state.get
    members = stars.select(F.col("a").alias("vertex"), F.col("b").alias("label"))
    roots = stars.select(F.col("b").alias("vertex"), F.col("b").alias("label")).distinct()
    found = members.unionByName(roots)
    return found.unionByName(loops.join(found.select("vertex"), "vertex", "left_anti"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
