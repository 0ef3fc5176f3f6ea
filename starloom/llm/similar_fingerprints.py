"""SimHash near duplicates by meet-in-the-middle ball hashing.

Each bit of a text's fingerprint is the majority among the hashes of its three-word shingles, so
texts that share most shingles differ in few bits. Two fingerprints that differ in three bits
meet halfway: flip one of these in either, and what is left differs in the third alone. So
every fingerprint sends out itself and all variants with one bit flipped, keyed by all bits but
those of one 16-bit block, and variants that agree or differ in a single bit of the block meet.

Whatever meets that way is within three bits, without further proof: members of one variant are
linked to the first of them, and neighbouring variants to each other. The links grow with the
number of fingerprints, never with the square of a group, and join what direct comparison would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.words import U
from starloom.operators.components import connected_components
from starloom.session import materialize

SHINGLE, SEED = 3, 42
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
BLOCKS, BLOCK_BITS = 4, 16
REST = U((1 << (64 - BLOCK_BITS)) - 1)
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Flip number 0 changes nothing; number i flips bit i - 1.
FLIPS = np.array([0] + [1 << i for i in range(64)], U)


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number of bytes at a time; only a longer word takes more."""
    start = 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            gap = SPACE.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: str | None) -> int:
    """The 64-bit majority of the shingle hashes; a text without words has 0."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in _pieces((text or "").encode().lower()):
        words = last + words
        hashes = [xxh64_intdigest(b" ".join(w), SEED) for w in zip(*(words[i:] for i in range(SHINGLE)))]
        last = words[1 - SHINGLE :]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and last:  # fewer words than a shingle has
        return xxh64_intdigest(b" ".join(last), SEED)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t.as_py()) for t in batch.column("text")], U).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], ["doc_id", "mark"])


def _rotated(marks: np.ndarray, bits: np.ndarray | np.uint64) -> np.ndarray:
    """Every 64-bit value turned left, in a circle."""
    return (marks << bits) | (marks >> ((U(64) - bits) & U(63)))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(rest, part) of every fingerprint's variants, once for each block.

    `rest` has the block's number and all bits outside it, `part` the block's own bits and the
    number of the flip. Of three differing bits the highest is left to the block, so only bits
    up to the block's end need flipping."""
    for batch in batches:
        marks = batch.column("mark").to_numpy().view(U)
        for i in range(0, len(marks), 4096):
            for block in range(BLOCKS):
                flips = FLIPS[: 1 + (block + 1) * BLOCK_BITS]
                turned = _rotated(marks[i : i + 4096, None] ^ flips, U((BLOCKS - 1 - block) * BLOCK_BITS))
                rest = (turned & REST) | (U(block) << U(64 - BLOCK_BITS))
                part = ((turned >> U(64 - BLOCK_BITS)) << U(7)) | np.arange(len(flips), dtype=U)
                columns = [rest.ravel().view(np.int64), part.ravel().astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["rest", "part"])


def _links(rest: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Links among variants sorted by rest and part: to the first of each variant, and between neighbours."""
    own, flip = (part >> 7).astype(U), part & 127
    turned = (rest.view(U) & REST) | (own << U(64 - BLOCK_BITS))
    marks = _rotated(turned, (U(1) + (rest.view(U) >> U(64 - BLOCK_BITS))) * U(BLOCK_BITS) & U(63)) ^ FLIPS[flip]
    fresh = np.concatenate([[True], rest[1:] != rest[:-1]])
    head = fresh | np.concatenate([[True], own[1:] != own[:-1]])
    heads = np.flatnonzero(head)
    a, b = [marks[~head]], [marks[heads][(np.cumsum(head) - 1)[~head]]]
    group = (np.cumsum(fresh) - 1)[heads]
    several = np.bincount(group)[group] > 1
    center, places = marks[heads][several], (group[several] << BLOCK_BITS) + own[heads][several].astype(np.int64)
    for bit in range(BLOCK_BITS if len(places) else 0):
        lower = places & ~(1 << bit)
        at = np.searchsorted(places, lower)
        met = (lower < places) & (places[at] == lower)
        a.append(center[met])
        b.append(center[at[met]])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.RecordBatch.from_arrays([pa.array(x[a != b].view(np.int64)) for x in (a, b)], ["a", "b"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among sorted variants; those of one rest wait for each other across batches."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int32)]
    for batch in batches:
        held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
        if len(held[0]):
            end = np.searchsorted(held[0], held[0][-1])
            if end:
                yield _links(*(h[:end] for h in held))
            held = [h[end:] for h in held]
    if len(held[0]):
        yield _links(*held)


def similar_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, mark, component_id): fingerprint of each text, and the smallest doc_id that links lead to.

    Texts are linked if their fingerprints differ in three bits or fewer. Words are what ASCII
    white space separates, with A-Z in lower case. A text of fewer than three words is one
    shingle; null, empty and blank texts have fingerprint 0, which links like any other. Rows
    without doc_id are placed too, but name no component unless it has no other rows (null)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = materialize(texts.mapInArrow(_fingerprints, "doc_id long, mark long"), "fingerprints")
    # Copies have one fingerprint, and count once from here on.
    firsts = materialize(marked.groupBy("mark").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    variants = firsts.select("mark").mapInArrow(_variants, "rest long, part int")
    dealt = variants.repartition("rest").sortWithinPartitions("rest", "part")
    links = materialize(dealt.mapInArrow(_met, "a long, b long").distinct(), "fingerprint-links")
    labels = connected_components(links).select(F.col("vertex").alias("mark"), "label")
    placed = firsts.join(labels, "mark", "left").withColumn("label", F.coalesce("label", "mark"))
    names = placed.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(names, "label").select("mark", "component_id"), "mark").select("doc_id", "mark", "component_id")
