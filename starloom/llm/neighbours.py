"""Nearest neighbours by a block matrix join.

Unit vectors are rounded to signed bytes. The product of two byte blocks gives all cosines
of a tile, each off by no more than the lengths of the two rounding errors allow. A pair
survives if its upper bound reaches the k-th highest lower bound of its query in the tile;
survivors are computed again in double precision from the original vectors, and the tiles'
best pairs are merged by a heap per query. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tiles import CANDIDATE_BLOCK, QUERY_BLOCK, block_count, column, tiles
from starloom.session import materialize

STRIP = 256
PAIRS = 1 << 16


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signed bytes, their scale, the length of the rounding error, and the length of what they stand for."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps tiny and huge vectors in range
    unit = unit / _lengths(unit)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    back = codes * scale[:, None]
    return codes, scale, _lengths(unit - back), _lengths(back)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair, summed row by row: equal vectors get equal scores in every tile."""
    a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
    return (a * b).sum(axis=1) / (_lengths(a) * _lengths(b))


def _tile_neighbours(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b = column(batch, "q_vector", row), column(batch, "c_vector", row)
                ids, others = column(batch, "q_id", row), column(batch, "c_id", row)
                (qa, sa, ea, _), (qb, sb, eb, lb) = _rounded(a), _rounded(b)
                # Sums of byte products are whole numbers, exact in floats below 2**24.
                kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
                qb = qb.astype(kind).T
                for i in range(0, len(a), STRIP):
                    rows = slice(i, i + STRIP)
                    near = (qa[rows].astype(kind) @ qb) * sa[rows, None] * sb
                    slack = eb + ea[rows, None] * lb + 1e-9
                    counts = ids[rows, None] != others
                    lower = np.where(counts, near - slack, -np.inf)
                    kth = min(k, lower.shape[1])
                    floor = -np.partition(-lower, kth - 1, axis=1)[:, kth - 1]
                    at, which = np.nonzero(counts & (near + slack >= floor[:, None]))
                    parts = [_cosines(a[rows][at[j : j + PAIRS]], b[which[j : j + PAIRS]]) for j in range(0, len(at), PAIRS)]
                    exact = np.concatenate([*parts, np.zeros(0)])
                    order = np.lexsort((others[which], -exact, at))
                    first = np.searchsorted(at[order], at[order], "left")
                    order = order[np.arange(len(order)) - first < k]
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": ids[rows][at[order]], "vec_id": others[which[order]], "score": exact[order]}
                    )

    return run


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates of largest cosine, ties to the smaller id.

    Both tables have `id` and `vector`. Zero vectors have no direction and take no part; a
    candidate with the query's own id does not count. Queries with fewer than k candidates
    get them all."""
    directed = F.exists("vector", lambda x: x != 0)
    queries, candidates = (materialize(t.where(directed), "vectors") for t in (queries, candidates))
    grid = tiles(queries, candidates, block_count(queries, QUERY_BLOCK), block_count(candidates, CANDIDATE_BLOCK))

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = zip((-rows["score"]).tolist(), rows["vec_id"].tolist())
        best = pd.DataFrame(heapq.nsmallest(k, pairs), columns=["score", "vec_id"])
        return best.assign(score=-best["score"], query_id=rows["query_id"].iloc[0], rank=range(1, len(best) + 1))

    found = grid.mapInArrow(_tile_neighbours(k), "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInPandas(merged, "query_id long, rank int, vec_id long, score double")
