"""Pairs of vector blocks: a query set against all rows, one tile of the score matrix per row.

Vectors are dealt into blocks of bounded size by a hash of their id, and each tile joins one
query block with one candidate block on the pair's own key, so that tiles spread evenly
over tasks whatever the vectors hold. Vectors meet only those with as many components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16384


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str, *others: str) -> DataFrame:
    """(id, vector as doubles, other columns) of rows with an id and a vector of finite components."""
    finite = F.forall(F.col(embedding), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    chosen = vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & finite)
    return chosen.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"), *others)


def block_count(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def _blocks(rows: DataFrame, number: int, name: str) -> DataFrame:
    """One row per block: its number, the vectors' length, and its rows as parallel arrays."""
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(number))).withColumn("width", F.size("vector"))
    columns = [F.col(f"rows.{c}").alias(f"{name}_{c}") for c in rows.columns]
    return dealt.groupBy(name, "width").agg(F.collect_list(F.struct(*rows.columns)).alias("rows")).select(name, "width", *columns)


def tiles(queries: DataFrame, candidates: DataFrame, query_blocks: int, candidate_blocks: int) -> DataFrame:
    """Tiles of `queries` (id, vector and state columns) and `candidates` (id, vector)."""

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    left = _blocks(queries, query_blocks, "q").withColumn("c", every(candidate_blocks))
    right = _blocks(candidates, candidate_blocks, "c").withColumn("q", every(query_blocks))
    return left.join(right, ["q", "c", "width"])


def column(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """One tile's array column as numpy; vectors come as a matrix."""
    values = batch.column(name)[row].values
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)
