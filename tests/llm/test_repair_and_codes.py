"""Conversation repair, SimHash components and vector codes against plain versions, on rows made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from starloom.llm import conversations, vector_codes
from starloom.llm import similar_fingerprints as fingerprints
from starloom.llm.tiles import usable_vectors


def cheapest(messages):
    """(cost, audit, repaired messages) by trying all edits, cheapest and then least first."""
    seen, kinds = set(), []
    for role, text in messages:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        kinds.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "sound")
        seen.add((role, text))
    paths, done = [(0, "", 0, "", ())], set()
    while paths:
        cost, audit, i, last, out = heapq.heappop(paths)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(messages) and last in ("", "assistant"):
            return cost, audit, list(out), kinds
        turn = "assistant" if last == "user" else "user"
        heapq.heappush(paths, (cost + 3, audit + "I", i, turn, (*out, (turn, ""))))
        if i < len(messages):
            role, text = messages[i]
            heapq.heappush(paths, (cost + 4, audit + "D", i + 1, last, out))
            if kinds[i] in ("sound", "truncated"):
                cost += 3 * (kinds[i] == "truncated")
                heapq.heappush(paths, (cost + 3, audit + "R", i + 1, turn, (*out, (turn, text))))
                if role == turn or (role == "system" and not last):
                    heapq.heappush(paths, (cost, audit + "K", i + 1, role, (*out, (role, text))))


@pytest.mark.parametrize("chunk", [2, 1 << 16])
def test_repairs_are_the_cheapest(spark, chunk):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "  ", "", "Really? \n", "Well.\t", "unended"]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Message {turn}."
            rows.append((conv, None if rng.random() < 0.02 and turn == 0 else turn, rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), text, "x"))
    rows += [rows[0], rows[0], (None, 1, "user", "Lost.", "x"), (99, None, None, None, "x")]  # repeats, no conversation, only nulls
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    plan = conversations.repair_plan(table, chunk)
    found = {r.conv_id: r for r in plan.collect()}
    digests = dict(conversations.repaired_digests(table, plan).collect())
    repaired = defaultdict(list)
    for r in conversations.repaired_messages(table, plan).orderBy("conv_id", "place").collect():
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            groups[conv].append((turn, role or "", text or ""))
    assert set(found) == set(groups)
    for conv, messages in groups.items():
        messages.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        cost, audit, want, kinds = cheapest([m[1:] for m in messages])
        got = found[conv]
        assert (got.cost, got.audit, repaired[conv]) == (cost, audit, want)
        assert (got.blank, got.duplicate, got.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        follow = [(a[1][:1] + b[1][:1]) in ("su", "ua", "au") for a, b in zip(messages, messages[1:])]
        assert got.illegal == follow.count(False)
        turns = {m[0] for m in messages} - {None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in want).encode()).hexdigest()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    found = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in found]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_pieces_is_that_of_the_whole(monkeypatch):
    text = "Ä word \x0b and\nAnother  one here, " * 40 + "x" * 300
    want = plain_fingerprint(text)
    monkeypatch.setattr(fingerprints, "PIECE", 50)
    assert fingerprints.fingerprint(text) == want
    assert [fingerprints.fingerprint(t) for t in (None, "", " \n")] == [0, 0, 0]
    assert fingerprints.fingerprint("Two words") == plain_fingerprint("two words") != 0


def test_fingerprints_within_three_bits_are_linked(spark):
    rng = random.Random(3)
    words = [rng.choice("bdfgk") + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(400)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "one"), (4, "one")]
    for doc in range(5, 300):  # texts that drift away from each other by a word at a time
        words[rng.randrange(len(words))] = f"new{doc}"
        rows.append((doc, " ".join(words[: 150 + doc % 3])))
    rows += [(300, rows[50][1]), (None, rows[50][1]), (None, "alone and without an id")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, mark int").repartition(4)
    marks = [plain_fingerprint(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min((d for d in (doc, least.get(root(i))) if d is not None), default=None)
    want = {(doc, mark, least[root(i)]) for i, ((doc, _), mark) in enumerate(zip(rows, marks))}
    got = fingerprints.similar_fingerprints(docs).collect()
    assert len(got) == len(rows) and {(r.doc_id, r.mark % (1 << 64), r.component_id) for r in got} == want
    assert 5 < len(set(least.values())) < 250
    assert fingerprints.similar_fingerprints(docs.where("false")).count() == 0


@pytest.mark.parametrize("spread", [1, 5, 200])
def test_links_hold_for_every_place_of_the_differing_bits(spread):
    rng = random.Random(spread)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3) if spread > 5 else rng.sample(range(20, 20 + 3 * spread), 3):
            b ^= 1 << bit
        assert linked([a, b])
        assert not linked([a, b ^ (1 << next(i for i in range(64) if not (a ^ b) >> i & 1))])


def linked(marks):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"mark": np.array(marks, np.uint64).view(np.int64)})
    found = [np.concatenate(c) for c in zip(*((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in fingerprints._variants([batch])))]
    order = np.lexsort(found[::-1])
    return any(len(b) for b in fingerprints._met([pa.RecordBatch.from_arrays([pa.array(c[order]) for c in found], ["rest", "part"])]))


def test_vector_codes(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(0, 0.2, 8).round(3).tolist(), i % 3 or None) for i in range(60)]
    odd = [(60, None, 1), (61, [0.1] * 7 + [None], 1), (62, [float("nan")] * 8, 1), (63, [0.5] * 6, 1), (64, [0.0] * 8, 1), (65, [0.0] * 8, 1)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, codes int").repartition(3)
    whole = vector_codes.whole_vectors(usable_vectors(table, "vec_id", "embedding", "codes"), 1024)
    books = vector_codes.fit_codebooks(whole, entries=10, rounds=3)
    coded = vector_codes.encode_vectors(whole.withColumnRenamed("codes", "label"), books)
    kept = vectors + odd[-2:]
    parts = np.floor(np.array([v[1] for v in kept], np.float32).astype(float) * 1024).astype(int).reshape(len(kept), 4, 2)
    want = parts[:10].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        away = ((parts[:, :, None] - want) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        for p in range(0 if last else 4):
            for entry in set(codes[:, p]):
                mine = parts[codes[:, p] == entry, p]
                want[p, entry] = mine.sum(axis=0) // len(mine)
    assert (books == want).all()
    rows = {r.id: r for r in coded.collect()}
    assert [rows[v[0]].codes for v in kept] == codes.tolist() and len(rows) == len(kept)
    assert [rows[v[0]].error for v in kept] == away.min(axis=2).sum(axis=1).tolist()
    back = {r.id: r.vector for r in vector_codes.decode_vectors(coded, books).collect()}
    assert back[5] == want[np.arange(4), codes[5]].ravel().tolist()
    none = whole.where("false")
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
