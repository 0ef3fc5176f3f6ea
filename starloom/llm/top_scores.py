"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, tile by tile, but scores never leave a tile.
Each round counts them in bins over the range that holds the query's k-th highest score and
goes on with the bin that it falls in, until that bin is one value wide. A last pass returns
the scores above that value and, of the scores equal to it, those with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tiles import CANDIDATE_BLOCK, QUERY_BLOCK, block_count, column, tiles
from starloom.session import materialize

BINS = 1024
STRIP = 256


def _score_strips(batch: pa.RecordBatch, row: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(queries, scores, whether each pair counts) for a few queries of a tile at a time.

    Products are summed in the narrowest type that holds every sum exactly. Past 64 bits
    they wrap around, as SQL's integers do."""
    a, b = column(batch, "q_vector", row), column(batch, "c_vector", row)
    bound = np.abs(a).max() * np.abs(b).max() * a.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind).T
    own, ids = column(batch, "q_id", row), column(batch, "c_id", row)
    for i in range(0, len(a), STRIP):
        rows = slice(i, i + STRIP)
        yield rows, (a[rows] @ b).astype(np.int64), own[rows, None] != ids


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bin, n) of the bins from the top down to where a tile alone has the scores still needed."""
    for batch in batches:
        for row in range(len(batch)):
            ids, low, step, bins, need = (column(batch, f"q_{c}", row) for c in ("id", "low", "step", "bins", "need"))
            for rows, scores, counts in _score_strips(batch, row):
                n = len(scores)
                place = (scores - low[rows, None]) // step[rows, None]
                inside = counts & (place >= 0) & (place < bins[rows, None])
                found = np.bincount((place + np.arange(n)[:, None] * BINS)[inside], minlength=n * BINS).reshape(n, BINS)
                above = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
                at, which = np.nonzero((found > 0) & (above < need[rows, None]))
                yield pa.RecordBatch.from_pydict({"id": ids[rows][at], "bin": which, "n": found[at, which]})


def _winners(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, low, need = (column(batch, f"q_{c}", row) for c in ("id", "low", "need"))
                others = column(batch, "c_id", row)
                order = np.argsort(others, kind="stable")
                for rows, scores, counts in _score_strips(batch, row):
                    scores, counts = scores[:, order], counts[:, order]
                    equal = counts & (scores == low[rows, None])
                    equal &= np.cumsum(equal, axis=1) <= need[rows, None]
                    at, which = np.nonzero(equal | (counts & (scores > low[rows, None])))
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": ids[rows][at], "vec_id": others[order][which], "score": scores[at, which]}
                    )

    return run


def top_scores(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the smaller id.

    Both tables have `id` and `vector` with whole-number components. A candidate with the
    query's own id does not count. Queries with fewer than k candidates get them all."""
    queries, candidates = materialize(queries, "queries"), materialize(candidates, "candidates")
    query_blocks, candidate_blocks = block_count(queries, QUERY_BLOCK), block_count(candidates, CANDIDATE_BLOCK)

    def length(c: str):
        return F.sqrt(F.aggregate(c, F.lit(0.0), lambda total, x: total + x * x))

    longest = candidates.agg(F.max(length("vector"))).first()[0] or 0.0
    # No inner product exceeds the product of the two lengths.
    reach = F.least(F.ceil(length("vector") * F.lit(longest) * 1.000001) + 1, F.lit(float(1 << 61))).cast("long")
    first_step = F.ceil((2 * reach + 1) / BINS).cast("long")
    numbers = [F.lit(n).cast("long").alias(name) for name, n in (("bins", BINS), ("need", k))]
    state = queries.select("id", (-reach).alias("low"), first_step.alias("step"), *numbers)
    state = materialize(state, "top-range")
    final = False
    while not final:
        final = (state.agg(F.max("step")).first()[0] or 1) == 1
        grid = tiles(queries.join(state, "id"), candidates, query_blocks, candidate_blocks)
        counted = grid.mapInArrow(_histogram, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counted.withColumn("total", F.sum("n").over(down)).join(state, "id").where("total - n < need")
        # The lowest bin needed holds the k-th score, or the last one where there are fewer.
        chosen = reached.groupBy("id").agg(F.min(F.struct("bin", "low", "step", F.expr("need - total + n").alias("need"))).alias("b"))
        # That bin is the next range, in up to BINS steps.
        low, step = F.expr("b.low + b.bin * b.step"), F.ceil(F.col("b.step") / BINS).cast("long")
        steps = F.ceil(F.col("b.step") / step).cast("long")
        state = chosen.select("id", low.alias("low"), step.alias("step"), steps.alias("bins"), F.col("b.need").alias("need"))
        state = materialize(state, "top-range")
    grid = tiles(queries.join(state, "id"), candidates, query_blocks, candidate_blocks)
    found = grid.mapInArrow(_winners(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
