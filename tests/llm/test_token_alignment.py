"""Token groups and links against a plain walk along both tokenizers' ends."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from pacekit.llm import token_alignment as T

tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
PATHS = [os.path.join(FOLDER or "", name) for name in (T.BYTE_TOKENIZER, T.PIECE_TOKENIZER)]


def aligned(text):
    """A's and B's ids, in groups that end where both have a token's end; None if bytes are changed."""
    tools = T._tokenizers(*PATHS)
    if not text:
        return None
    a, b = tools.a.encode(" " + text, add_special_tokens=False).ids, tools.b.encode(text)
    tokens = [[table[i].as_py() for i in ids] for table, ids in zip(tools.bytes, (a, b))]
    if any(b"".join(x) != (" " + text).encode() for x in tokens):
        return None
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in tokens]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return groups


def expected(texts):
    found = [aligned(t) for t in texts]
    links = [Counter((a, b) for x, y in groups or [] for a in x for b in y) for groups in found]
    held = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    for groups, own in zip(found, links):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups or [])
        yield (
            sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []), len(groups or []), sum(own.values()),
            sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items()),
            sha256(written.encode()).hexdigest() if groups else "",
        )


TEXTS = [
    None, "", " ", "a", "The cat's  hat,\n\tsat   down ", " lead and trail ", "it 's we 'll", "naïve été à Noël ça va", "<|endoftext|> <s> </s> <0x41>",
    "x y   z q 　 w", "a ́b", "a▁b c", "世界 😀 ok", "nul \x00 \x1f end", "-" * 3_000, "ab" * 2_000 + " c", "word " * 400, "The cat", "the CAT the cat",
]


@pytest.mark.parametrize("block_bytes", [T.BLOCK_BYTES, 60])
def test_alignment(spark, monkeypatch, block_bytes):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "The cat", 1), (4, "the cat", 1), (17, "The cat", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").coalesce(2)
    encode = T._encode

    def in_small_blocks(*paths):
        def run(batches):
            T.BLOCK_BYTES = block_bytes
            return encode(*paths)(batches)

        return run

    monkeypatch.setattr(T, "_encode", in_small_blocks)
    got = [tuple(r) for r in T.token_alignment(docs, *PATHS).collect()]
    want = [(i, *values) for (i, _, _), values in zip(rows, expected([t for _, t, _ in rows]))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_overlapping_intervals_are_one_group():
    starts, ends = np.array([4, 0, 2, 5, 7, 0]), np.array([5, 3, 4, 7, 9, 2])
    assert T.coalesced(starts, ends).tolist() == [1, 0, 0, 2, 3, 0]


def test_no_documents(spark):
    assert T.token_alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
