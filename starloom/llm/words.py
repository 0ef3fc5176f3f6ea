"""Words and word shingles of Arrow text columns as numpy arrays.

A word is a maximal run of letters and digits after lower-casing; every character outside
ASCII counts as a letter. Texts stay in Arrow's byte buffers: words are found and hashed
by array operations over a few megabytes at a time, never by a loop over words.
Memory follows the slice size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19
_tables = {"up": np.ones(1, U), "down": np.ones(1, U)}

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def free_name(name: str, taken: list[str]) -> str:
    """`name`, or the first of name_, name__, ... that no column of a table has, whatever its case."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def salt(number: int, step: int = BASE) -> np.uint64:
    """A constant that sets the number-th family of hashes apart."""
    return U(number * step & 0xFFFFFFFFFFFFFFFF)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n."""
    if len(_tables["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, U)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; span_hash() takes the hash of any span from it."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum((values.astype(U) + U(1)) * powers(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), equal for equal contents wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES, most: int = 1 << 14) -> Iterator[tuple[int, int]]:
    """Ranges of up to `most` texts holding about `size` bytes each, one text at least."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + most)
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that copies of a batch stay small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        for a, b in slices(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), size):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of a slice of texts, in order: span in bytes, hash, and the text each is in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    prefix: np.ndarray
    counts: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that `offsets` mark in `data`; offsets[0] must be 0."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # words that meet where one text ends and the next begins
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    prefix = prefix_hash(data)
    texts = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(texts, minlength=len(offsets) - 1)
    return Words(starts, ends, span_hash(prefix, starts, ends), texts, prefix, counts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, first word) of every run of `size` words; a shorter text is one shingle of all its words."""
    prefix = prefix_hash(words.hashes)
    n = len(words.hashes)
    first = np.concatenate([[0], np.cumsum(words.counts)])[:-1]
    starts = np.arange(max(0, n - size + 1))
    starts = starts[words.texts[starts] == words.texts[starts + size - 1]]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    begin = np.concatenate([starts, first[short]])
    end = np.concatenate([starts + size, first[short] + words.counts[short]])
    order = np.argsort(begin, kind="stable") if len(short) else slice(None)
    begin, end = begin[order].astype(np.int64), end[order].astype(np.int64)
    return span_hash(prefix, begin, end), words.texts[begin], begin
