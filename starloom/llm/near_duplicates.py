"""Near-duplicate classes by weighted min-hash signatures from hashed darts (DartMinHash).

Every element of a set stands for a region as wide as its weight. Darts fall on it at
places and ranks fixed by the element's hash alone, so two sets share the darts that fall
where their regions overlap. Each signature coordinate keeps the earliest dart thrown at
it; two sets agree on a coordinate with the probability of their weighted Jaccard
similarity. A text needs about k log k darts in all, however many elements it has.

Documents that agree on a band of coordinates meet in a bucket. Members are first compared
with the bucket's smallest and largest id only, which joins a group of copies in linear
time. Where a bucket's members are still in different classes, those that share one of
their rarest shingles are compared too, as every similar pair must. Every link rests on the
exact similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import U, mix, prefix_hash, salt, shingles, slices, small_batches, span_hash, split_words, text_bytes
from starloom.operators.components import connected_components
from starloom.session import materialize

BANDS, ROWS = 28, 6
NONE = U(0xFFFFFFFFFFFFFFFF)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n: int, k: int) -> np.ndarray:
    """(n, k) signatures of weighted sets; element i has weights[i] > 0 and belongs to sets[i].

    An element given twice counts once. Sets without elements keep the value NONE."""
    out = np.full((n, k), NONE, U)
    mass = np.bincount(sets, weights, n)
    reach = k * (np.log(k) + 2) / np.maximum(mass, 1e-300)
    open_sets = mass > 0
    while open_sets.any():
        rows = np.flatnonzero(open_sets[sets])
        out[open_sets] = _throw(elements[rows], weights[rows], sets[rows], reach, n, k)[open_sets]
        open_sets = open_sets & (out == NONE).any(axis=1)
        reach = reach * 2  # a coordinate that no dart has hit yet needs later darts
    return out


def _throw(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, reach: np.ndarray, n: int, k: int) -> np.ndarray:
    best = np.full(n * k, NONE, U)
    band = 0
    while len(elements):
        # Weight bands (0, 1], (1, 2], (2, 4], ...: darts fall on each at a rate equal to its width.
        low, width = (0.0, 1.0) if band == 0 else (2.0 ** (band - 1), 2.0 ** (band - 1))
        seeds, ranks = mix(elements + salt(band, 0xA24BAED4963EE407)), np.zeros(len(elements))
        limits, goal, room = reach[sets], sets * k, weights - low
        dart = 0
        while len(seeds):
            dart += 1
            marks = mix(seeds + salt(dart, 0x9FB21C651E98DF25))
            ranks = ranks - np.log(((marks >> U(11)) + U(1)) * 2.0**-53) / width
            live = ranks <= limits
            seeds, ranks, limits, goal, room, marks = (x[live] for x in (seeds, ranks, limits, goal, room, marks))
            spots = mix(marks)
            inside = (spots & U(0xFFFFFFFF)) * (width / 2**32) < room
            at = goal + (((spots >> U(32)) * U(k)) >> U(32)).astype(np.int64)
            order = (ranks.astype(np.float32).view(np.uint32).astype(U) << U(32)) | (marks & U(0xFFFFFFFF))
            np.minimum.at(best, at[inside], order[inside])
        band += 1
        more = weights > 2.0 ** (band - 1)
        elements, weights, sets = elements[more], weights[more], sets[more]
    return best.reshape(n, k)


def _sketches(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column("text"), lower=True)
        for a, b in slices(offsets, 1 << 20):
            found = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            hashes, texts, _ = shingles(found, words)
            signatures = dart_signatures(hashes, np.ones(len(hashes)), texts, b - a, bands * rows)
            keys = np.arange(1, bands + 1).astype(U) * U(0xC2B2AE3D27D4EB4F) + np.zeros((b - a, 1), U)
            for i in range(rows):
                keys = mix(keys + signatures[:, i::rows])
            ends = np.cumsum(found.counts)
            prefix = prefix_hash(found.hashes)
            same = span_hash(prefix, ends - found.counts, ends)
            arrays = [
                batch.column("doc_id").slice(a, b - a),
                pa.array(found.counts),
                pa.array(same.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, (b - a) * bands + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "wording", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column("text"), lower=True)
        for a, b in slices(offsets):
            found = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            hashes, texts, _ = shingles(found, words)
            order = np.lexsort((hashes, texts))
            hashes, texts = hashes[order], texts[order]
            fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])])[: len(hashes)]
            ends = np.concatenate([[0], np.cumsum(np.bincount(texts[fresh], minlength=b - a))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, hashes[fresh].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), lists], ["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left_set"), batch.column("right_set")
        keep = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            a, b = left[i].values.to_numpy(), right[i].values.to_numpy()
            if min(len(a), len(b)) >= similarity * max(len(a), len(b)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = shared >= similarity * (len(a) + len(b) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _sharing_rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different labels that may be similar; `sets` has doc_id, label and shingles.

    With shingles in one order for all sets, rarest first, two similar sets share one within
    the first few of each: a set of n may miss n - similarity * n of them."""
    items = sets.select("doc_id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"), (F.min("label") < F.max("label")).alias("shared"))
    rarest = Window.partitionBy("doc_id").orderBy("found", "shingle")
    first = items.join(spread, "shingle").withColumn("place", F.row_number().over(rarest))
    # One more than may be missed, and one for rounding.
    first = materialize(first.where(F.col("shared") & (F.col("place") <= F.col("n") * (1 - similarity) + 2)).select("doc_id", "label", "shingle", "place", "n"), "rare")
    left = first.select("shingle", *(F.col(c).alias(f"{c}_a") for c in first.columns if c != "shingle"))
    right = first.select("shingle", *(F.col(c).alias(f"{c}_b") for c in first.columns if c != "shingle"))
    # No rarer shingle is shared, so at most this one and those behind it in both sets are.
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = most >= (F.col("n_a") + F.col("n_b")) * (similarity / (1 + similarity)) - 0.001
    apart = (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("label_a") != F.col("label_b"))
    return left.join(right, "shingle").where(apart & enough).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, bands: int = BANDS, rows: int = ROWS, text: str = "text"
) -> DataFrame:
    """(doc_id, class_id): near-duplicate classes of `docs`, one row per input row.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles
    is at least `similarity`; a class is all that links connect, named by its smallest doc_id.
    A text of fewer words is one shingle. Null, empty and wordless texts are each a class of
    their own, as are rows without doc_id (class_id null). doc_id names a document: texts that
    share one are linked."""
    texts = docs.select("doc_id", F.col(text).alias("text"))
    fields = "doc_id long, n_words long, wording long, buckets array<long>"
    cast = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = materialize(cast.mapInArrow(lambda b: _sketches(b, words, bands, rows), fields), "sketches")
    # Texts of the same words count as one from here on.
    usable = sketches.where("n_words > 0 and doc_id is not null")
    firsts = usable.groupBy("wording").agg(F.min("doc_id").alias("first_id"))
    firsts = materialize(firsts, "wordings")
    single = usable.join(firsts, (usable.wording == firsts.wording) & (usable.doc_id == firsts.first_id), "left_semi")
    entries = single.select("doc_id", F.explode("buckets").alias("bucket")).distinct()
    ends = entries.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = materialize(entries.join(ends, "bucket"), "buckets")
    members = shared.select("doc_id").distinct()
    wanted = cast.join(members, "doc_id", "left_semi")
    sets = materialize(wanted.mapInArrow(lambda b: _shingle_sets(b, words), "doc_id long, shingles array<long>"), "shingles")

    def links(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set")
        return materialize(both.mapInArrow(lambda b: _similar(b, similarity), "a long, b long"), "links")

    to_low = shared.where("doc_id > low").select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
    to_high = shared.where("doc_id < high").select(F.col("doc_id").alias("a"), F.col("high").alias("b"))
    near = links(to_low.unionByName(to_high).distinct())
    classes = materialize(connected_components(near), "classes")

    labels = classes.select(F.col("vertex").alias("doc_id"), "label")
    placed = shared.select("bucket", "doc_id").join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("bucket")
    unsettled = materialize(placed.join(mixed, "bucket", "left_semi").select("doc_id", "label").distinct(), "unsettled")
    more = links(_sharing_rare_shingles(sets.join(unsettled, "doc_id"), similarity))
    if not more.isEmpty():
        classes = connected_components(near.unionByName(more))
    named = firsts.join(classes.withColumnRenamed("vertex", "first_id"), "first_id", "left")
    named = named.select("wording", F.coalesce("label", "first_id").alias("class_id"))
    alone = sketches.where("n_words = 0 or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return usable.join(named, "wording").select("doc_id", "class_id").unionByName(alone)
