"""Removal of repeated phrases and strings, against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacekit.llm import passages, repeated_phrases, repeated_strings

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int) -> list[tuple]:
    """Texts of random words that share passages, with copies, blanks, repeats and empty rows."""
    rng = random.Random(seed)
    words = ["ab", "c", "déjà", "x\x00y", "the", "日本", "no.", " wide"]
    some = lambda n: [rng.choice(words) + str(rng.randrange(40)) for _ in range(n)]
    notice, texts = some(40), [None, "", " \t\n", "one", "the " * 300]
    for _ in range(40):
        body = some(rng.randrange(0, 120))
        if rng.random() < 0.6:
            a = rng.randrange(0, 25)
            at = rng.randrange(0, len(body) + 1)
            body[at:at] = notice[a : a + rng.randrange(5, 40)]
        texts.append(rng.choice([" ", "\n", "  "]).join(body))
    texts += [texts[8], texts[8], texts[9] + " " + texts[10], texts[11] * 2]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [(i, t, "extra") for i, t in zip(ids, texts)]


def without_earlier_phrases(rows, length):
    words = {i: WORD.findall((t or "").encode()) for i, t, _ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(length)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def without_repeated_strings(rows, length):
    texts = {i: (t or "").encode() for i, t, _ in rows}
    seen = defaultdict(int)
    for t in texts.values():
        for k in range(len(t) - length + 1):
            seen[t[k : k + length]] += 1
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((gone[1:] < gone[:-1]).sum())
        out[i] = (len(t), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])).hexdigest())
    return out


@pytest.mark.parametrize("seed,length,shard_bytes", [(1, 13, 240_000), (2, 4, 240_000), (3, 13, 100)])
def test_repeated_phrases(spark, tmp_path, monkeypatch, seed, length, shard_bytes):
    rows = made_up_texts(seed)
    monkeypatch.setattr(repeated_phrases, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    cut = repeated_phrases.remove_repeated_phrases(docs, length)
    assert cut.columns == ["doc_id", "text", "starts", "n_words", "n_removed"]
    got = {}
    for r in cut.collect():
        assert r.starts == "extra" and (r.text is None) == ({i: t for i, t, _ in rows}[r.doc_id] is None)
        kept = b" ".join(WORD.findall((r.text or "").encode()))
        got[r.doc_id] = (r.n_words, r.n_removed, hashlib.sha256(kept).hexdigest())
    assert got == without_earlier_phrases(rows, length)


@pytest.mark.parametrize("seed,length,shard_bytes", [(1, 60, 1_000_000), (2, 200, 1_000_000), (3, 40, 100)])
def test_repeated_strings(spark, monkeypatch, seed, length, shard_bytes):
    rows = made_up_texts(seed)
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    cut = repeated_strings.remove_repeated_strings(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert {r[0]: tuple(r[1:]) for r in cut.collect()} == without_repeated_strings(rows, length)


def test_ending_after_long_runs_of_different_length(spark):
    rows = []
    for fill in "-=*":
        rows += [(len(rows), fill * 1500 + "|" + "abc" * 9, ""), (len(rows) + 1, fill * 1800 + "|" + "xyz" * 9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    cut = repeated_strings.remove_repeated_strings(docs, 200).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert {r[0]: tuple(r[1:]) for r in cut.collect()} == without_repeated_strings(rows, 200)


def test_phrase_with_many_surroundings_is_dealt_to_several_cells(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    docs = spark.createDataFrame([(i, " ".join(some(15) + " a b c d e f g h i j k l " for _ in range(100))) for i in range(4)], "doc_id long, text string")
    _, shards = passages.repeated_texts(docs, passages.PassageUnits("words", 13, 6), True, 3_000, "phrase")
    sizes = [r[1] for r in shards.groupBy("cell").agg(F.sum(F.octet_length("units"))).collect()]
    assert sum(sizes) > 10_000 and max(sizes) <= 3_000


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_phrases.remove_repeated_phrases(docs).count() == 0
    assert repeated_strings.remove_repeated_strings(docs).count() == 0


def test_suffix_array_and_maximal_repeats():
    text = np.frombuffer(b"abracadabra-abracadabra-xabrac", dtype=np.uint8)
    starts = np.arange(len(text))
    order, common = repeated_strings.enhanced_suffix_array(text, starts, 64)
    suffixes = [bytes(text[i:]) for i in order]
    assert suffixes == sorted(suffixes)
    shared = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert common.tolist() == [shared(a, b) for a, b in zip(suffixes, suffixes[1:])]
    left = np.where(order == 0, 256, text[order - 1])
    found = {(bytes(text[order[i] : order[i] + n]), tuple(sorted(order[i : j + 1].tolist()))) for n, i, j in repeated_strings.maximal_repeats(common, left, 4)}
    assert found == {(b"abracadabra-", (0, 12)), (b"abrac", (0, 12, 25)), (b"abra", (0, 7, 12, 19, 25))}


def test_suffixes_are_sorted_again_only_while_they_are_tied(monkeypatch):
    rng = np.random.default_rng(3)
    some = lambda n: rng.integers(97, 123, n, dtype=np.uint8)
    passage = some(3_000)
    text = np.concatenate((some(20_000), passage, some(20_000), passage, some(20_000)))
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda keys, *args, **kinds: sizes.append(len(keys)) or argsort(keys, *args, **kinds))
    order, common = repeated_strings.enhanced_suffix_array(text, np.arange(len(text)), 4_096)
    assert common.max() == len(passage) and sorted(order[common.argmax() :][:2].tolist()) == [20_000, 43_000]
    assert sum(sizes) < 2 * len(text)
