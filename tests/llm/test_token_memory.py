"""Encoding holds the tokens of a few megabytes of text at once, however large its input batches are."""

import pyarrow as pa
import pytest

from starloom.llm import bpe


@pytest.mark.parametrize("digests", [False, True])
def test_large_batches_are_encoded_in_parts(digests):
    coder = bpe.Coder({bytes([i]): i for i in range(256)})
    texts = ["made up for the test " * 50_000] * 12 + [None, ""]
    batch = pa.record_batch({"doc_id": pa.array(range(14)), "text": pa.array(texts)})
    ids, largest = [], 0
    for part in bpe.encoded_batches(iter([batch]), coder, "text", ["doc_id"], digests):
        ids += part.column("doc_id").to_pylist()
        largest = max(largest, len(part))
    assert ids == list(range(14))
    assert largest < 8
