"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound into
one vector by multiplying their letter vectors, each shifted by its place; a text is the
sum of its trigram vectors, a language the sum of its texts at unit length. The language
whose profile has the largest cosine with the text wins, ties to the first in alphabetical
order. Runs of other characters count as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import slices, small_batches, text_bytes

DIMENSIONS = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1 << 14)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def text_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(one vector per text, whether it has a letter), for a slice of texts at a time."""
    data, offsets = text_bytes(column, lower=True)
    for a, b in slices(offsets, most=512):  # bounds the count matrix for short texts
        part = data[offsets[a] : offsets[b]]
        before = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[offsets[a : b + 1] - offsets[a]]
        codes = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        codes = np.where(_is_letter()[codes], codes, 32)
        texts = np.repeat(np.arange(b - a), np.diff(before))
        lettered = np.bincount(texts[codes != 32], minlength=b - a) > 0
        # Every text begins and ends with one space; other runs of spaces shrink to one.
        codes = np.insert(codes, np.repeat(before[:-1], 1), 32)
        texts = np.insert(texts, before[:-1], np.arange(b - a))
        kept = (codes != 32) | np.concatenate([[True], (codes[:-1] != 32) | (texts[1:] != texts[:-1])])
        codes, texts = codes[kept], texts[kept]
        yield _bundle(codes, texts, b - a), lettered


def _bundle(codes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    seen = np.zeros(0x110000, np.int64)
    seen[codes] = 1
    letters = np.flatnonzero(seen)
    seen[letters] = np.arange(len(letters))
    ids, m = seen[codes], len(letters)
    grams = (ids[:-2] * m + ids[1:-1]) * m + ids[2:]
    whole = texts[:-2] == texts[2:]
    grams, texts = grams[whole], texts[:-2][whole]
    if m**3 <= 1 << 22:
        present = np.flatnonzero(np.bincount(grams, minlength=1))
        place = np.zeros(m**3, np.int64)
        place[present] = np.arange(len(present))
        at = place[grams]
    else:
        present, at = np.unique(grams, return_inverse=True)
    base = np.stack([letter_vector(int(c)) for c in letters])
    shifted = [np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base]
    out = np.zeros((n, DIMENSIONS), np.float32)
    for i in range(0, len(present), 1 << 13):  # bounds the count matrix for large alphabets
        some = present[i : i + (1 << 13)]
        bound = shifted[0][some // (m * m)] * shifted[1][some // m % m] * shifted[2][some % m]
        mine = (at >= i) & (at < i + len(some)) if len(present) > 1 << 13 else slice(None)
        counts = np.bincount(texts[mine] * len(some) + at[mine] - i, minlength=n * len(some))
        out += counts.reshape(n, len(some)).astype(np.float32) @ bound
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def fit_languages(labelled: DataFrame, sample_rows: int = 20_000) -> dict[str, np.ndarray]:
    """A unit profile for each language of `labelled` (doc_id, text, lang).

    Learns from all rows, or from an even sample of about `sample_rows` where there are more.
    Rows whose text or lang is null, and texts without letters, take no part."""
    known = labelled.where("lang is not null and text is not null")
    share = sample_rows / max(1, known.select("lang").count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            langs, done = np.array(batch.column("lang").to_pylist(), object), 0
            for vectors, _ in text_vectors(batch.column("text")):
                here = langs[done : done + len(vectors)]
                for lang in set(here):
                    totals[lang] = totals.get(lang, 0) + _unit(vectors[here == lang]).sum(axis=0, dtype=float)
                done += len(vectors)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "total": total})

    parts = known.select("text", "lang").mapInArrow(summed, "lang string, place int, total double")
    # The profiles are one row per language and dimension, whatever the input.
    rows = parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).toPandas().sort_values(["lang", "place"])
    return {lang: _unit(part["total"].to_numpy()) for lang, part in rows.groupby("lang") if part["total"].any()}


def detect_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", keep_text: bool = False) -> DataFrame:
    """The columns of `docs`, the text only if it is to be kept, with `lang_pred` and `score`, the winning cosine (0 to 1).

    `und` with score 0 where the text is null or has no letter, or where no language was
    learned. Columns of `docs` named lang_pred or score are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    names = [*sorted(profiles)]
    table = np.stack([profiles[n] for n in names]).astype(np.float32) if names else np.zeros((1, DIMENSIONS), np.float32)
    labels = np.array([*(names or [UNKNOWN]), UNKNOWN], object)

    def detected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for vectors, lettered in text_vectors(batch.column(text)):
                cosines = _unit(vectors) @ table.T
                best.append(np.where(lettered, cosines.argmax(axis=1), len(labels) - 1))
                scores.append(np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).astype(float))
            columns = [batch.column(c) for c in kept]
            found = pa.array(labels[np.concatenate(best)], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, found, pa.array(np.concatenate(scores))], [*kept, "lang_pred", "score"])

    fields = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(detected, fields)
