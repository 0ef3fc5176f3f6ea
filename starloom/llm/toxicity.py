"""Toxicity scores from a factorization machine over hashed terms.

Each word gives three terms: the word and its first six and eight bytes, which catch
endings never seen in training. Terms met at least twice or four times in a text count as
further terms. A term has a linear weight and a small factor vector; the
dot product of two terms' factors scores them standing in one text, so an insult beside a
group mention can weigh more than the sum of its parts. The model is fitted on a bounded
sample of labelled rows and sent to the tasks; its size is fixed by `bits` and `factors`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import U, mix, slices, span_hash, split_words, text_bytes

PREFIXES = (6, 8)
REPEATS = (2, 4)
#: Texts added to each label's term counts; weight decay; standard errors that a term's share of label 1 must be off.
SMOOTHING, DECAY, CERTAINTY = 2.0, 1e-3, 4.0
#: Labelled texts, and share of them, that a term must be in to interact with others although it tells nothing by itself.
FREQUENT, COMMON = 20, 0.05


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for texts whose terms stand end to end, `counts` terms each."""
        margin = np.full(len(counts), self.bias)
        full = np.flatnonzero(counts)
        if len(full):
            starts = (np.cumsum(counts) - counts)[full]
            margin[full] += np.add.reduceat(self.weights[terms], starts)
            picked = self.factors[terms]
            sums = np.add.reduceat(picked, starts, axis=0)
            squares = np.add.reduceat((picked * picked).sum(axis=1), starts)
            margin[full] += 0.5 * ((sums * sums).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def hashed_terms(column: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms, number per text) of the distinct terms of each text, for a slice of texts at a time."""
    data, offsets = text_bytes(column, lower=True)
    for a, b in slices(offsets):
        words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        parts = [words.hashes] + [
            span_hash(words.prefix, words.starts, np.minimum(words.ends, words.starts + n)) + U(n) for n in PREFIXES
        ]
        terms = np.concatenate([mix(p) >> U(64 - bits) for p in parts]).astype(np.int64)
        keys, times = np.unique(np.tile(words.texts << bits, len(parts)) | terms, return_counts=True)
        more = [keys[times >= n] for n in REPEATS]
        more = [k >> bits << bits | (mix(k.astype(U) * U(n)) >> U(64 - bits)).astype(np.int64) for k, n in zip(more, REPEATS)]
        keys = np.sort(np.concatenate([keys, *more]))
        yield keys & ((1 << bits) - 1), np.bincount(keys >> bits, minlength=b - a)


def fit(
    terms: list[np.ndarray], labels: np.ndarray, bits: int = 18, factors: int = 4, epochs: int = 10, seed: int = 1
) -> FactorizationMachine:
    """Fit on texts given as term arrays by adaptive gradient steps on the log loss.

    Steps are scaled by each term's smoothed log odds in the labelled texts, so that terms
    whose share of label 1 could be chance have no weight. Such terms still interact with
    others where they are common (see FREQUENT and COMMON)."""
    rng = np.random.default_rng(seed)
    size = 1 << bits
    model = FactorizationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, factors), np.float32))
    if not len(labels):
        return model
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model.bias = float(np.log(rate / (1 - rate)))
    found = [np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y == k] or [[]]).astype(np.int64), minlength=size) for k in (0, 1)]
    odds = [(n + SMOOTHING * share) / ((labels == k).sum() + SMOOTHING) for k, n, share in zip((0, 1), found, [(found[0] + found[1] + 0.1) / len(labels)] * 2)]
    gain = np.log(odds[1] / odds[0]).astype(np.float32)
    total = found[0] + found[1]
    gain[np.abs(found[1] - total * rate) < CERTAINTY * np.sqrt(total * rate * (1 - rate) + 0.3)] = 0
    # Terms that tell nothing by themselves can do so in pairs, so all that are met often enough get factors.
    reach = np.where((gain == 0) & (total >= max(FREQUENT, COMMON * len(labels))), np.float32(1), gain)
    weights, parts = np.full(size, 0.2, np.float32), rng.normal(0, 0.05, (size, factors)).astype(np.float32)
    seen_w, seen_v = np.full(size, 1e-2, np.float32), np.full((size, factors), 1e-2, np.float32)
    model.weights, model.factors = weights * gain, parts * reach[:, None]
    terms = [t[reach[t] != 0] for t in terms]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            counts = np.array([len(terms[i]) for i in batch])
            flat = np.concatenate([terms[i] for i in batch])
            error = model.score(flat, counts) - labels[batch]
            model.bias -= 0.05 * float(error.mean())
            if not len(flat):
                continue
            per_term = np.repeat(error / len(batch), counts)
            ids, at = np.unique(flat, return_inverse=True)
            picked = model.factors[flat]
            full = np.flatnonzero(counts)
            sums = np.zeros((len(batch), factors), np.float32)
            sums[full] = np.add.reduceat(picked, (np.cumsum(counts) - counts)[full], axis=0)
            pull = (per_term * reach[flat])[:, None] * (np.repeat(sums, counts, axis=0) - picked)
            grad_w = np.bincount(at, per_term * gain[flat], len(ids)) + DECAY * (weights[ids] - 0.2)
            grad_v = np.stack([np.bincount(at, pull[:, f], len(ids)) for f in range(factors)], axis=1) + DECAY * parts[ids]
            seen_w[ids] += grad_w**2
            seen_v[ids] += grad_v**2
            weights[ids] -= 0.05 * grad_w / np.sqrt(seen_w[ids])
            parts[ids] -= 0.02 * grad_v / np.sqrt(seen_v[ids])
            model.weights[ids] = weights[ids] * gain[ids]
            model.factors[ids] = parts[ids] * reach[ids, None]
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, bits: int = 18) -> FactorizationMachine:
    """Fit on the texts of `docs` that `labels` (doc_id, toxic) marks 0 or 1.

    Uses all labels, or an even sample of about `sample_rows` of them where there are more, so
    what is broadcast to the texts is bounded. Without labels every score is 0.5."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = sample_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, done = batch.column("toxic"), 0
            for terms, counts in hashed_terms(batch.column("text"), bits):
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), terms.astype(np.int32))
                yield pa.RecordBatch.from_arrays([labels.slice(done, len(counts)), lists], ["toxic", "terms"])
                done += len(counts)

    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").mapInArrow(terms_of, "toxic int, terms array<int>")
    rows = sample.toArrow()
    lists = rows.column("terms").combine_chunks()
    terms = [] if not len(rows) else np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    return fit(terms, rows.column("toxic").to_numpy().astype(float), bits)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """All columns of `docs` but the text, and `score`, the probability that the text is toxic.

    Null and empty texts get the score that the model gives a text without words. A column
    of `docs` named score is replaced."""
    kept = [c for c in docs.columns if c not in (text, "score")]
    bits = len(model.weights).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t, n) for t, n in hashed_terms(batch.column(text), bits)]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], [*kept, "score"])

    fields = docs.select(*kept).schema.add("score", "double")
    return docs.select(*kept, text).mapInArrow(scored, fields)
