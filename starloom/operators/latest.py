"""Latest-wins selection per key, as one partial aggregation (no window).

The winner of a key is the row with the largest ordering struct; `max_by` returns the
winning row's payload and merges partially on the map side, so a key holding many rows
costs no more than a cold one. Spark sorts the rows by key for it, as the winner holds text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """One row per key: the order and payload columns of the row with the largest `order` values."""
    carried = [*order, *payload]
    winner = F.max_by(F.struct(*carried), F.struct(*order)).alias("_w")
    aggs = [winner] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_w")[c].alias(c) for c in carried]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
