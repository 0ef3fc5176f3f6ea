"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are split into pre-tokens independently.
Two neighbouring chunks agree from the first pre-token boundary that both have in their
overlap, because the split pattern looks at nothing before the place it starts from; the
text is stitched there and the pieces between the seams are encoded one by one. Where an
overlap has no common boundary (a run of letters longer than the overlap), the overlap
grows. Texts of one chunk are encoded as they are. Decoding concatenates the bytes of the
tokens, so it gives back every text exactly, whatever the seams.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import small_batches

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 9
TOKENS = {"tokens": "array<int>", "decoded": "binary"}
DIGESTS = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
LONG_SPACE = regex.compile(r"\s{4096,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encoders of split text and of single pre-tokens by the same ranks; made once per task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.text = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pre_token = tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def _seams(text: str, start: int, end: int) -> list[int]:
    """Pre-token starts in text[start:end] where a piece may end: not after white space, whose
    split depends on what follows. The last pre-token may be cut short, so its end is no seam."""
    ends = [m.end() for m in regex.finditer(PATTERN, text, pos=start, endpos=end)]
    return [e for e in ends[:-1] if not text[e - 1].isspace()]


def stitched_pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The text in pieces whose separate encodings, put together, are the encoding of the text."""
    pieces, begin = [], 0
    while len(text) - begin > chunk + overlap:
        middle, reach = begin + chunk, overlap
        while True:
            end = min(len(text), middle + reach)
            if end == len(text):
                return [*pieces, text[begin:]]
            common = set(_seams(text, begin, end)).intersection(_seams(text, middle, end))
            if common:
                break
            reach *= 4
        seam = min(common)
        pieces.append(text[begin:seam])
        begin = seam
    return [*pieces, text[begin:]]


def encode(coder: Coder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Token ids of the whole text.

    A very long run of white space is one pre-token but for its last character, and is
    encoded as such: the split pattern would need a stack as deep as the run is long."""
    ids, begin = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 4096 else ():
        end = run.end() - (run.end() < len(text))
        ids += [coder.text.encode_ordinary(p) for p in stitched_pieces(text[begin : run.start()], chunk, overlap)]
        ids.append(coder.pre_token.encode_ordinary(text[run.start() : end]))
        begin = end
    ids += [coder.text.encode_ordinary(p) for p in stitched_pieces(text[begin:], chunk, overlap)]
    return np.concatenate([np.array(part, np.uint32) for part in ids])


def encoded_batches(
    batches: Iterator[pa.RecordBatch], coder: Coder, text: str, kept: list[str], digests: bool
) -> Iterator[pa.RecordBatch]:
    """The columns `kept` and the encoding of `text`, a few megabytes of text at a time."""
    numerals = np.array([b"%d," % i for i in range(coder.text.n_vocab)], object) if digests else None
    kinds = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32()), pa.binary()]
    for batch in small_batches(batches, text):
        out = []
        for value in batch.column(text):
            ids = encode(coder, value.as_py() or "")
            decoded = coder.text.decode_bytes(ids.tolist())
            if digests:
                joined = b"".join(numerals[ids].tolist())[:-1]
                out.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            else:
                out.append((ids.astype(np.int32), decoded))
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *(DIGESTS if digests else TOKENS)])


def with_tokens(docs: DataFrame, ranks_path: str, text: str = "text", digests: bool = False) -> DataFrame:
    """All columns of `docs` but the text, and the text's encoding.

    Adds `tokens` (array of ids) and `decoded` (the bytes they stand for), or with `digests`
    only n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256, which
    keeps the ids out of the plan. Null texts count as empty and have no token. Columns of
    `docs` with these names are replaced. The rank file is read once, where the job starts."""
    added = DIGESTS if digests else TOKENS
    kept = [c for c in docs.columns if c != text and c not in added]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, Coder(ranks.value), text, kept, digests)

    fields = docs.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    return docs.select(*kept, text).mapInArrow(encoded, fields)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
