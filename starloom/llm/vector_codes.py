"""Vector code compression: each part of a vector is replaced by the number of a codebook entry.

Codebooks are improved round by round: every part goes to its nearest entry, and every entry
moves to the mean of its parts. Space is cut into a grid for that. The first part that falls
into a cell finds the entries which can be nearest somewhere in it: those whose least distance
from the cell is no more than some entry's greatest. They are remembered, and only they are
compared exactly with this part and all later ones of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from starloom.session import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
CELL = 32
#: Parts compared at once, and cells remembered at most by a task before it starts anew.
SLICE, CELLS = 4096, 1 << 16


def nearest_entries(parts: np.ndarray, book: np.ndarray, cells: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the entry of `book` nearest to each row of `parts`, ties to the lower number.

    Both hold whole numbers. `cells` remembers, for one book, which entries a cell needs."""
    if len(cells) > CELLS:
        cells.clear()
    corner = np.ascontiguousarray(parts // CELL)
    keys, first, cell = np.unique(corner.view(f"V{corner.strides[0]}").ravel(), return_index=True, return_inverse=True)
    keys = keys.tolist()
    new = [i for i, key in enumerate(keys) if key not in cells]
    if new:
        middle = (corner[first[new]] + 0.5) * CELL - 0.5
        away = np.sqrt(np.maximum((middle**2).sum(1)[:, None] - 2 * middle @ book.T + (book.astype(float) ** 2).sum(1), 0))
        # Within the cell, a distance is off by half the diagonal at most, one way or the other.
        reach = (CELL - 1) * np.sqrt(parts.shape[1]) / 2
        slack = 1e-6 * (1 + np.abs(middle).max() + np.abs(book).max())
        kept = away - reach <= away.min(axis=1)[:, None] + reach + slack
        cells.update((keys[i], np.flatnonzero(row)) for i, row in zip(new, kept))
    needed = [cells[key] for key in keys]
    counts = np.array([len(n) for n in needed])
    starts = np.cumsum(counts) - counts
    each = counts[cell]
    heads = np.cumsum(each) - each
    row = np.repeat(np.arange(len(parts)), each)
    entry = np.concatenate(needed)[np.arange(len(row)) + (starts[cell] - heads)[row]]
    off = parts[row] - book[entry]
    distance = (off * off).sum(axis=1)
    least = np.minimum.reduceat(distance, heads)
    best = np.flatnonzero(distance == least[row])
    best = best[np.unique(row[best], return_index=True)[1]]
    return entry[best], least


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with their parts, the entries nearest to these, and the squared distances."""
    cells: list[dict] = [{} for _ in books]
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            some = batch.slice(i, SLICE)
            parts = some.column("vector").flatten().to_numpy().reshape(len(some), len(books), -1)
            found = [nearest_entries(np.ascontiguousarray(parts[:, p]), book, cells[p]) for p, book in enumerate(books)]
            yield some, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(slot, total, n): component sums of the parts of each entry, for every part, entry and place."""
    totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for _, parts, codes, _ in _assigned(batches, books):
        for p in range(len(books)):
            np.add.at(totals[p], codes[:, p], parts[:, p])
            counts[p] += np.bincount(codes[:, p], minlength=len(counts[p]))
    used = np.flatnonzero(np.repeat(counts.ravel(), books.shape[2]))
    columns = [used, totals.ravel()[used], counts.ravel()[used // books.shape[2]]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "total", "n"])


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) of whole numbers for `vectors` (id, vector of longs).

    They start as the parts of the vectors with the smallest ids, and see all vectors in every
    round. Means are rounded down, so the result is the same however the rows are dealt."""
    start = vectors.orderBy("id", "vector").limit(entries).toPandas()["vector"]
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack([np.stack(start).astype(np.int64).reshape(len(start), parts, -1)[:, p] for p in range(parts)])
    for _ in range(rounds):
        summed = vectors.select("vector").mapInArrow(lambda b, books=books: _sums(b, books), "slot long, total long, n long")
        # One row for each number in the codebooks, whatever the input.
        found = summed.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        moved = books.ravel().copy()
        moved[found["slot"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
        books = moved.reshape(books.shape)
    return books


def whole_vectors(vectors: DataFrame, scale: int, parts: int = PARTS) -> DataFrame:
    """`vectors` (id, vector of doubles, other columns) with every component times `scale`, rounded down.

    Vectors that cannot be cut into `parts` equal parts, or have not as many components as that of
    the smallest id, are left out."""
    first = vectors.where(F.size("vector") % parts == 0).agg(F.min(F.struct("id", F.size("vector").alias("size")))["size"]).first()[0]
    fitting = vectors.where(F.size("vector") == F.lit(first or 0))
    return materialize(fitting.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))), "whole-vectors")


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of `vectors` but the vector, with `codes` (one entry number per part) and `error`.

    The error is the squared distance between the vector and its entries."""
    others = [c for c in vectors.columns if c not in ("vector", "codes", "error")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, codes, errors in _assigned(batches, books):
            places = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
            lists = pa.ListArray.from_arrays(places, codes.ravel().astype(np.int32))
            columns = [*(some.column(c) for c in others), lists, pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "codes", "error"])

    fields = vectors.select(*others).schema.add("codes", ArrayType(IntegerType())).add("error", "long")
    return vectors.select(*others, "vector").mapInArrow(encoded, fields)


def decode_vectors(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of `coded` but its codes, with `vector`, the entries that the codes stand for."""
    others = [c for c in coded.columns if c not in ("codes", "vector")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").flatten().to_numpy().reshape(len(batch), len(books))
            vectors = books[np.arange(len(books)), codes].reshape(len(batch), -1)
            places = pa.array(np.arange(0, vectors.size + 1, max(1, vectors.shape[1]), dtype=np.int32)[: len(batch) + 1])
            lists = pa.ListArray.from_arrays(places, vectors.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], [*others, "vector"])

    return coded.select(*others, "codes").mapInArrow(decoded, coded.select(*others).schema.add("vector", ArrayType(LongType())))
