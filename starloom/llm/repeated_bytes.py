"""Repeated passages by external induced sorting of suffixes.

Sorting every suffix of a corpus moves many times its size. Here only a sample is sorted
first: the suffixes that start at a smallest hashed 16-byte string of their neighbourhood,
which every 50-byte string contains, wherever it stands. Spark's external sort (spilled runs
merged through priority queues) brings equal samples together, each with its name: a hash of
all bytes that the 50-byte strings around it cover. Suffixes with one name share at least
that prefix, so all strings around the later ones are repeats.

Samples that meet others of another name are left open. The recursion goes on with the
suffixes between them, induced from the sample's place: first one for each few neighbouring
strings, sorted by the bytes that these have in common, then one for each string that is
still open. Most of a corpus never gets that far: its samples stand alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import U, free_name, mix, prefix_hash, slices, small_batches, span_hash, text_bytes
from starloom.session import forget_shuffles, materialize

SAMPLE_BYTES = 16
#: Strings per suffix in each round of induction.
STEPS = (7, 1)
SUFFIXES = "sample long, name long, doc_id long, start int, strings int, ahead int, repeated boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _rows(sample: np.ndarray, name: np.ndarray, ids: np.ndarray, start: np.ndarray, strings: np.ndarray, ahead: np.ndarray) -> pa.RecordBatch:
    """Suffix rows: the first of the strings they stand for, and how far ahead of it the sample lies.

    Those that repeat a smaller doc_id of the same rows are settled at once: a
    passage that very many documents share thus reaches the sort once per slice of texts."""
    order = np.lexsort((ids, name))
    sorted_names, sorted_ids = name[order], ids[order]
    first = np.searchsorted(sorted_names, sorted_names, "left")
    repeated = np.zeros(len(ids), bool)
    repeated[order] = sorted_ids > sorted_ids[first]
    sample = np.where(repeated, mix(sample + start.astype(U) + ids.astype(U)), sample)  # dealt out evenly
    columns = [sample.view(np.int64), name.view(np.int64), ids, *(c.astype(np.int32) for c in (start, strings, ahead)), repeated]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["sample", "name", "doc_id", "start", "strings", "ahead", "repeated"])


def _sampled(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sampled suffixes of each text, with the first of the `strings` that are theirs."""
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for a, b in slices(offsets):
            part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if len(part) < length:
                continue
            prefix = prefix_hash(part)
            places = np.arange(len(part) - SAMPLE_BYTES + 1)
            hashes = span_hash(prefix, places, places + SAMPLE_BYTES)
            # Of equal hashes the first wins: the low half of a key is its place.
            keys = (hashes & U(0xFFFFFFFF00000000)) | places.astype(U)
            sample = (_sliding_minimum(keys, length - SAMPLE_BYTES + 1) & U(0xFFFFFFFF)).astype(np.int64)
            texts = np.repeat(np.arange(a, b), np.diff(cuts))
            inside = texts[: len(sample)] == texts[length - 1 :]
            fresh = inside & np.concatenate([[True], (sample[1:] != sample[:-1]) | ~inside[:-1]])
            start = np.flatnonzero(fresh)
            total = np.concatenate([[0], np.cumsum(inside)])
            strings = np.diff(np.append(total[start], total[-1]))
            name = mix(span_hash(prefix, start, start + strings + length - 1) + strings.astype(U))
            own = sample[start]
            yield _rows(hashes[own], name, ids[texts[start]], start - cuts[texts[start] - a], strings, own - start)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by sample, name and doc_id: places of repeats and open ones."""
    name = sample = first = None  # of the last row so far
    mixed, held = False, []  # whether the last sample has several names; its rows held back while it has one
    for batch in batches:
        if not len(batch):
            continue
        samples, names, ids, *place, done = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(7))
        new_sample = np.concatenate([[samples[0] != sample], samples[1:] != samples[:-1]])
        new_name = new_sample | np.concatenate([[names[0] != name], names[1:] != names[:-1]])
        heads = np.flatnonzero(new_name)
        run = np.cumsum(new_name) - 1
        firsts = np.where(run >= 0, ids[heads[run]] if len(heads) else 0, first)
        repeated = done | (ids > firsts)
        yield _places(repeated, ids, place, False)
        # A sample with names of its own only is unique text; rows wait until a second name shows.
        group = np.cumsum(new_sample) - (1 if new_sample[0] else 0)
        several = np.bincount(group, new_name, group[-1] + 1) > 1
        if not new_sample[0]:
            several[0] = mixed or new_name[: np.searchsorted(group, 1)].any()
            if several[0]:
                yield from held
        if new_sample[0] or several[0] or group[-1] > 0:
            held = []
        open_rows = ~repeated & several[group]
        yield _places(open_rows, ids, place, True)
        mixed = bool(several[-1])
        if not mixed:
            last = ~repeated & (group == group[-1])
            held.append(_places(last, ids, place, True))
        sample, name, first = samples[-1], names[-1], firsts[-1]


def _places(chosen: np.ndarray, ids: np.ndarray, place: list[np.ndarray], is_open: bool) -> pa.RecordBatch:
    columns = [pa.array(c[chosen]) for c in (ids, *place)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(columns[0]), is_open))], ["doc_id", "start", "strings", "ahead", "open"])


def _induced(batches: Iterator[pa.RecordBatch], length: int, step: int) -> Iterator[pa.RecordBatch]:
    """One suffix for each `step` neighbouring strings of the open places of each text."""
    for batch in small_batches(batches):
        batch = batch.filter(batch.column("places").is_valid())
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        lists = batch.column("places")
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        fields = [lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(3)]
        for a, b in slices(offsets):
            start, strings, ahead = (f[ends[a] : ends[b]] for f in fields)
            text = np.repeat(np.repeat(np.arange(a, b), np.diff(ends[a : b + 1])), strings)
            row = np.repeat(np.arange(len(start)), strings)
            within = np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
            # Strings are grouped by their distance from the sample, which is the same in every text.
            group = (ahead[row] - within + length) // step
            first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (row[1:] != row[:-1])])[: len(row)])
            count = np.diff(np.append(first, len(row)))
            row, text, group, place = row[first], text[first], group[first], start[row[first]] + within[first]
            prefix = prefix_hash(data[offsets[a] : offsets[b]])
            base = offsets[text] - offsets[a]
            name = span_hash(prefix, base + place, base + place + count + length - 1)
            # The group's strings start at most here, and end at least `length` after its first.
            latest = start[row] + ahead[row] - (group * step - length)
            sample = mix(span_hash(prefix, base + latest, base + latest - step + 1 + length) + group.astype(U))
            yield _rows(sample, mix(name + count.astype(U)), ids[text], place, count, start[row] + ahead[row] - place)


def _sorted(suffixes: DataFrame) -> DataFrame:
    dealt = suffixes.repartition("sample").sortWithinPartitions("sample", "name", "doc_id")
    return dealt.mapInArrow(_settled, "doc_id long, start int, strings int, ahead int, open boolean")


def _cut(batches: Iterator[pa.RecordBatch], length: int, digests: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for text, places in zip(batch.column("text"), batch.column("places")):
            body = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(body) + 1, np.int64)
            if places.is_valid:
                start, strings = (places.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + strings + length - 1, -1)
            removed = np.cumsum(edges[:-1]) > 0
            kept = body[~removed].tobytes()
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            rows.append((len(body), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest() if digests else kept.decode("utf-8", "ignore")))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256" if digests else "kept"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        others = [c for c in batch.schema.names if c not in ("text", "places")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *found], [*others, *names])


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", digests: bool = False) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts in a smaller doc_id.

    Texts are UTF-8 bytes; a null text is empty. Returns the columns of `docs` but the text,
    with n_bytes, n_removed, n_spans (runs removed) and `kept`, the text that is left without
    characters cut in two; with `digests`, the hash of all bytes left, kept_sha256, instead. Strings are
    judged on the input. Rows without doc_id have no order and stay whole. doc_id names a
    text: repeated rows are treated alike, and never repeat each other. Columns of `docs`
    with the added names are replaced."""
    names = ("n_bytes", "n_removed", "n_spans", "kept_sha256" if digests else "kept", "places")
    other_text = free_name("text_", docs.columns)  # where the text to clean is another column than `text`
    docs = docs.drop(*(n for n in names if n != text))
    if text != "text":
        docs = docs.withColumnsRenamed({"text": other_text}).withColumnRenamed(text, "text")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    found = materialize(_sorted(texts.mapInArrow(lambda b: _sampled(b, length), SUFFIXES)), "suffixes")
    forget_shuffles(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    owner = free_name("place_id", docs.columns)

    def beside(places: DataFrame) -> DataFrame:
        """The documents, each with its places; always the same join, so that Spark shuffles the texts once."""
        grouped = places.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list(F.struct("start", "strings", "ahead")).alias("places"))
        return docs.join(grouped, F.col("doc_id") == F.col(owner), "left").select(*others, "text", "places")

    repeats = found.where("not open")
    for step in STEPS:
        induced = beside(found.where("open")).mapInArrow(lambda b, step=step: _induced(b, length, step), SUFFIXES)
        found = _sorted(induced)
        repeats = repeats.unionByName(found.where("not open"))
    joined = beside(repeats)
    fields = docs.select(*others).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), (names[3], "string")):
        fields = fields.add(name, kind)
    return joined.mapInArrow(lambda b: _cut(b, length, digests), fields).withColumnsRenamed({other_text: "text"} if text != "text" else {})
