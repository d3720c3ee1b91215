"""Benchmark passages in documents, against a direct search in small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pacekit.llm import benchmark_leaks
from pacekit.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
words = lambda t: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))


@pytest.mark.parametrize("part_bytes", [8_000_000, 300])
def test_against_direct_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
    rng = random.Random(4)
    some = lambda n: [rng.choice(["a", "B", "é", "the", "x9"]) + rng.choice(["", "", "1", "2"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.randrange(8, 30)))) for i in range(12)]
    items += [(12, None), (13, "..."), (14, "Two words"), (15, items[0][1]), (None, "one more short")]
    docs = [(0, None), (1, ""), (2, " . "), (3, "so two-WORDS, two words two")]
    for i in range(4, 60):
        body = some(rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 3)):
            own = words(rng.choice(items)[1])
            a = rng.randrange(0, 5)
            at = rng.randrange(0, len(body) + 1)
            body[at:at] = own[a : a + rng.randrange(5, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(body)))
    docs += [(60, docs[10][1]), (61, " ".join(["the"] * 400))]
    table = lambda rows, key: spark.createDataFrame([(*r, 0) for r in rows], f"{key} long, text string, n_words int")
    (tmp := {"documents": table(docs, "doc_id"), "benchmark": table(items, "item_id")})
    monkeypatch.setattr(benchmark_leaks, "read_table", lambda s, f, name: tmp[name])
    got = {r.doc_id: tuple(r[1:]) for r in benchmark_leaks.benchmark_leaks_table(spark, "").collect()}
    kept = {r.doc_id: r for r in benchmark_leaks.remove_benchmark_passages(tmp["documents"], tmp["benchmark"]).collect()}
    for i, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, t in items:
            own = words(t)
            n = min(10, len(own))
            for k in range(len(own) - n + 1 if n else 0):
                for p in range(len(w) - n + 1):
                    if w[p : p + n] == own[k : k + n]:
                        hit.update(range(p, p + n))
                        ids.add("null" if item is None else str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert got[i] == (len(w), len(hit), len(ids), digest, bool(hit)), i
        assert words(kept[i].text) == [x for k, x in enumerate(w) if k not in hit]
        assert hit or kept[i].text == text


def test_one_row_for_each_row_with_any_number_of_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x one two"), (1, "x one two"), (None, "three four"), (None, "y"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one two", "three four", "five", "six"])], "item_id long, text string")
    want = sorted([(1, 3, [1], [3], ["0"])] * 2 + [(None, 2, [0], [2], ["1"]), (None, 1, [], [], []), (2, 0, [], [], [])], key=repr)
    for part_bytes in (8_000_000, 10):
        monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
        assert sorted(map(tuple, benchmark_leaks.benchmark_spans(docs, items).collect()), key=repr) == want


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in (50, 1, 30, 200)])
    index = PhraseIndex(text)
    for size in (1, 2, 3, 6):
        phrases = np.array([rng.integers(1, 6, size) for _ in range(40)])
        low, high = index.search(phrases)
        for phrase, i, j in zip(phrases, low, high):
            want = [k for k in range(len(text) - size + 1) if (text[k : k + size] == phrase).all()]
            assert sorted(index.locate(np.arange(i, j)).tolist()) == want


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.remove_benchmark_passages(docs, none).first().text == "a b"
    assert benchmark_leaks.benchmark_spans(docs.limit(0), none).count() == 0
