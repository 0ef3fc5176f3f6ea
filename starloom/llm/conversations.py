"""Conversation structure repair by rank-convergence parallel Viterbi.

A sound conversation is an optional system message followed by user and assistant in turn, with
an answer at the end. Each message can be kept, given another role or deleted, and empty ones can
be inserted; the cheapest edits that leave a sound conversation are a shortest path through four
states. Messages are only a letter each there, so a conversation is a string, cut into chunks.

A chunk's costs depend on the costs behind it. All chunks start at once from a guess; each then
takes the costs found by the next chunk and runs again, until no guess is off by more than a
constant, which no choice depends on. Conversations of one chunk, nearly all, are right at once.
The edits are traced from every state a chunk can be entered in, and stitched from front to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import Scratch, materialize

#: States: nothing yet, after the system message, after the user, after the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State after a message of a role (system, user, assistant, other) in each state; -1 where it may not stand.
FOLLOWS = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
#: State after a message whose role can be chosen.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Cost of the cheapest insertions that end a sound conversation, and the insertions.
ENDS, ENDINGS = [0, 6, 3, 0], ["", "II", "I", ""]
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SOUND, CUT, BLANK, DUPLICATE = range(4)
FAR = 1 << 40
#: What can happen up to and including a message: insertions, then its own edit. In ASCII order, so that the first of equals is least.
MOVES = sorted("I" * n + edit for n in range(3) for edit in "DKR")
#: Messages are letters from A on: four for each role, by fault.
LETTERS = 16
CHUNK = 1 << 16
CHUNKS = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("letters", pa.string())])
MESSAGES = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """(cost, next state) by letter, state and move."""
    cost, then = np.full((LETTERS + 1, 4, len(MOVES)), FAR), np.zeros((LETTERS + 1, 4, len(MOVES)), np.int64)
    for letter in range(LETTERS):
        role, fault = divmod(letter, 4)
        for state in range(4):
            for m, move in enumerate(MOVES):
                at = state
                for _ in move[:-1]:
                    at = NEXT[at]
                after = {"D": at, "K": FOLLOWS[at][role], "R": NEXT[at]}[move[-1]]
                if after < 0 or (move[-1] != "D" and fault in (BLANK, DUPLICATE)):
                    continue
                own = DELETE if move[-1] == "D" else REROLE * (move[-1] == "R") + TRUNCATED * (fault == CUT)
                cost[letter, state, m], then[letter, state, m] = INSERT * (len(move) - 1) + own, after
    # The last letter fills up short rows: nothing happens there.
    cost[LETTERS, :, 0], then[LETTERS, :, 0] = 0, range(4)
    return cost, then


COSTS, THEN = _steps()


def viterbi(letters: list[str], behind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(costs, moves, codes) of strings of messages, given the costs (string, state) behind each.

    `costs` are those of the cheapest edits from each state on; `moves` (string, place, state) tell them."""
    longest = max(map(len, letters), default=0)
    codes = np.frombuffer("".join(s.ljust(longest, chr(65 + LETTERS)) for s in letters).encode(), np.uint8)
    codes = codes.reshape(len(letters), longest) - 65
    moves = np.zeros((len(letters), longest, 4), np.uint8)
    costs = behind.astype(np.int64)
    for place in range(longest - 1, -1, -1):
        code = codes[:, place]
        total = COSTS[code] + np.take_along_axis(costs[:, None, :], THEN[code], axis=2)
        moves[:, place] = total.argmin(axis=2)
        costs = total.min(axis=2)
    return costs, moves, codes


def _traced(moves: np.ndarray, codes: np.ndarray, state: int) -> tuple[list[str], np.ndarray]:
    """The edits of each string when entered in `state`, and the state that it is left in."""
    at, found, rows = np.full(len(codes), state), np.zeros(codes.shape, np.uint8), np.arange(len(codes))
    for place in range(codes.shape[1]):
        found[:, place] = moves[rows, place, at]
        at = THEN[codes[:, place], at, found[:, place]]
    found[codes == LETTERS] = len(MOVES)
    names = np.array([*MOVES, ""], object)
    return ["".join(row) for row in names[found]], at


def _batches(batch: pa.RecordBatch, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by length, in groups that are about equally long and small in all."""
    lengths = np.array([len(s) for s in batch.column("letters").to_pylist()])
    order, start = np.argsort(lengths, kind="stable"), 0
    while start < len(order):
        # Rows are filled up to the longest of their group, which is at most twice the first.
        longest = 2 * max(4, lengths[order[start]])
        end = min(start + max(1, size // longest), int(np.searchsorted(lengths[order], longest, "right")))
        end = max(end, start + 1)
        yield batch.take(pa.array(order[start:end]))
        start = end


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 4, dtype=np.int32), values.ravel())


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks with `ahead`, the costs found at their start."""
    for batch in batches:
        for some in _batches(batch):
            costs, _, _ = viterbi(some.column("letters").to_pylist(), _vectors(some.column("behind")))
            yield pa.RecordBatch.from_arrays([*some.columns, _lists(costs)], [*some.schema.names, "ahead"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk the edits and the state left behind for each state entered."""
    for batch in batches:
        for some in _batches(batch):
            _, moves, codes = viterbi(some.column("letters").to_pylist(), _vectors(some.column("behind")))
            traces = [_traced(moves, codes, state) for state in range(4)]
            edits = pa.array([text for texts in zip(*(t[0] for t in traces)) for text in texts], pa.string())
            places = np.arange(0, 4 * len(some) + 1, 4, dtype=np.int32)
            left = np.stack([t[1] for t in traces], axis=1)
            columns = [some.column("conv_id"), some.column("chunk"), pa.ListArray.from_arrays(places, edits), _lists(left)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "edits", "left"])


def _table(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Strings of up to `size` messages of one conversation, from rows in order; numbered by partition and place."""
    number = 0
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "letters")))
        for (conv, part), group in groupby(rows, key=lambda r: r[:2]):
            whole = "".join(r[2] for r in group)
            for i in range(0, len(whole), size):
                yield conv, (part << 32) + number, whole[i : i + size]
                number += 1


def _in_order(text: str = "text") -> list[Column]:
    """What tells messages of one turn and role apart, in order: how the text starts, and a digest of all of it."""
    return [F.left(F.col(text), F.lit(16)).alias("start"), F.md5(F.col(text)).alias("digest")]


#: Ascending, which puts null first.
ORDER = ["turn", "role", "start", "digest"]
VISIBLE = r"[^\x20\x09-\x0D]"


def _messages(rows: DataFrame) -> DataFrame:
    fields = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn")]
    fields += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return rows.where("conv_id is not null").select(*fields)


def _faults(rows: DataFrame) -> DataFrame:
    """Distinct messages without their texts: how often they occur (n), and their role and fault as a letter."""
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), CUT).otherwise(SOUND)
    marked = rows.select("conv_id", "turn", "role", *_in_order(), fault.alias("fault"))
    once = marked.groupBy("conv_id", "turn", "role", "start", "digest", "fault").agg(F.count(F.lit(1)).alias("n"))
    same = ["conv_id", "role", "digest"]
    firsts = once.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"))
    seen = once.join(firsts, same).withColumn("again", (F.col("fault") != BLANK) & ~F.struct("turn").eqNullSafe(F.col("first")))
    role = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1) * 4
    letter = F.char(65 + role + F.when(F.col("again"), DUPLICATE).otherwise(F.col("fault")))
    copy = F.char(65 + role + F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    return seen.withColumn("letters", F.concat(letter, F.repeat(copy, (F.col("n") - 1).cast("int"))))


def _settled(chunks: DataFrame) -> DataFrame:
    """Chunks with the costs behind them, right but for a constant each, and `extra`, the constant that the next adds."""
    scratch = Scratch(chunks.sparkSession, "chunk-costs")
    line = Window.partitionBy("conv_id").orderBy("chunk")
    costs = "array<bigint>"
    last = F.lead("chunk").over(line).isNull()
    behind = F.when(last, F.array(*map(F.lit, ENDS)).cast(costs)).otherwise(F.array(*[F.lit(0)] * 4).cast(costs))
    fields = "conv_id long, chunk long, letters string, behind array<long>"
    state = scratch.write(chunks.withColumn("behind", behind).mapInArrow(_scored, f"{fields}, ahead array<long>"))
    while True:
        # The last chunk has no next one, and nothing to correct.
        off = F.zip_with(F.lead("ahead").over(line), "behind", lambda a, b: a - b)
        checked = state.withColumn("off", off).withColumn("stale", F.coalesce(F.array_min("off") < F.array_max("off"), F.lit(False)))
        if checked.where("stale").isEmpty():
            return checked.withColumn("extra", F.coalesce(F.get("off", F.lit(0)), F.lit(0)))
        again = checked.where("stale").withColumn("behind", F.zip_with("behind", "off", lambda a, b: a + b))
        again = again.select("conv_id", "chunk", "letters", "behind").mapInArrow(_scored, f"{fields}, ahead array<long>")
        state = scratch.write(checked.where("not stale").select(*state.columns).unionByName(again))
        scratch.drop_all_but(1)


def repair_plan(rows: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """What is wrong with each conversation of `rows` (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate
    and truncated (messages by first fault), illegal (neighbours whose roles may not follow each
    other), cost and audit: the edits in order, (K)eep, (R)erole, (D)elete and (I)nsert, the least
    string of all that cost as little. Blank messages and repeats of an earlier one are always deleted.

    Messages go by turn, null first; those of one turn by role, start of the text and digest. A null
    role or text is empty. Rows without conv_id belong to no conversation."""
    faults = materialize(_faults(_messages(rows)), "message-faults")
    turns = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    dealt = faults.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    dealt = dealt.select("conv_id", F.spark_partition_id().cast("long").alias("part"), "letters")
    chunks = materialize(dealt.mapInArrow(lambda b: _table(_chunks(b, chunk), CHUNKS), "conv_id long, chunk long, letters string"), "chunks")
    settled = _settled(chunks)
    edits = settled.select("conv_id", "chunk", "letters", "behind").mapInArrow(_edits, "conv_id long, chunk long, edits array<string>, left array<long>")
    # A conversation's audit is one string, so its chunks' strings meet here: a letter for each message.
    parts = settled.select("conv_id", "chunk", "letters", "ahead", "extra").join(edits, ["conv_id", "chunk"])
    parts = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "letters", "ahead", "extra", "edits", "left"))).alias("parts"))

    def enter(state: Column, part: Column) -> Column:
        at = state["at"].cast("int")
        return F.struct(F.get(part["left"], at).alias("at"), F.concat(state["audit"], F.get(part["edits"], at)).alias("audit"))

    start = F.struct(F.lit(NOTHING).cast("long").alias("at"), F.lit("").alias("audit"))
    ending = F.array(*map(F.lit, ENDINGS))
    audit = F.aggregate("parts", start, enter, lambda s: F.concat(s["audit"], F.get(ending, s["at"].cast("int"))))
    cost = F.get(F.col("parts")[0]["ahead"], F.lit(NOTHING)) + F.aggregate("parts", F.lit(0).cast("long"), lambda s, p: s + p["extra"])
    whole = parts.select("conv_id", F.array_join("parts.letters", "").alias("letters"), cost.alias("cost"), audit.alias("audit"))

    def having(*faults: int) -> Column:
        letters = "".join(chr(65 + 4 * role + fault) for role in range(4) for fault in faults)
        return F.length(F.regexp_replace("letters", f"[^{letters}]", "")).cast("long")

    system, user, assistant = "[A-D]", "[E-H]", "[I-L]"
    legal = f"{system}(?={user})|{user}(?={assistant})|{assistant}(?={user})"
    counts = [having(BLANK).alias("blank"), having(DUPLICATE).alias("duplicate"), having(CUT).alias("truncated")]
    counts.append((F.length("letters") - 1 - F.regexp_count("letters", F.lit(legal))).cast("long").alias("illegal"))
    return materialize(turns.join(whole.select("conv_id", *counts, "cost", "audit"), "conv_id"), "repair-plan")


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str]]:
    """(conv_id, role, text) of repaired messages, from rows in order, each conversation led by its audit.

    Every conversation begins with an entry without a role."""
    conv, audit, at, state = None, "", 0, NOTHING
    for batch in batches:
        for conv_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            edit = "I"
            while at < len(audit) and edit == "I":
                edit, at = audit[at], at + 1
                if edit == "D":
                    break
                state = FOLLOWS[state]["sua".index(role[0])] if edit == "K" else NEXT[state]
                chosen = role if edit == "K" else "user" if state == USER else "assistant"
                yield conv, chosen, "" if edit == "I" else text
            if plan is not None:
                conv, audit, at, state = conv_id, plan, 0, NOTHING
                yield conv, None, ""
    for _ in audit[at:]:
        state = NEXT[state]
        yield conv, "user" if state == USER else "assistant", ""


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Messages in order behind their conversation's audit.

    One task reads a conversation from front to end, a batch at a time."""
    leads = plan.select("conv_id", "audit")
    texts = _messages(rows).select("*", *_in_order())
    both = leads.unionByName(texts, allowMissingColumns=True)
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return dealt.select("conv_id", "audit", "role", "text")


def repaired_messages(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the messages of `rows` after the edits of `plan`, numbered from 0."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conv, role, text in _applied(batches):
            place = 0 if role is None else place + 1
            if role is not None:
                yield conv, place - 1, role, text

    return _planned(rows, plan).mapInArrow(lambda b: _table(numbered(b), MESSAGES), "conv_id long, place long, role string, text string")


def repaired_digests(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each repaired conversation, a line `role:text` per message."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, group in groupby(_applied(batches), key=lambda m: m[0]):
            digest, between = hashlib.sha256(), b""
            for _, role, text in group:
                if role is not None:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conv, digest.hexdigest()

    return _planned(rows, plan).mapInArrow(lambda b: _table(digested(b), DIGESTS), "conv_id long, repaired_sha256 string")
