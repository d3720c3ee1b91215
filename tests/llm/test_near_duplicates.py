"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import random

import pytest

from pacekit.llm import near_duplicates
from pacekit.llm.components import connected_components


def groups(sets, alike):
    group = {i: i for i in sets}
    ids = sorted(sets)
    find = lambda i: i if group[i] == i else find(group[i])
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and sets[b] and alike(sets[a], sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: find(i) for i in ids}


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [4_000, 3])
def test_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    word = lambda: rng.choice("aé") + str(rng.randrange(500))
    texts = [None, "", " \n", "Only Three words", "only three\x0bwords", "x"]
    for _ in range(12):  # chains of copies, each a little further from the first
        words = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(words) if rng.random() < 0.8 else "\n".join(words).upper().replace("É", "é"))
            words = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = word()
    ids = rng.sample(range(-100, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)] + [(None, texts[-1], 1)], "doc_id long, text string, signature int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in zip(ids, texts)}
    want = groups(sets, lambda a, b: 100 * len(a & b) >= 75 * len(a | b))
    assert len(set(want.values())) < len(want) - 20
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items() if i is not None} == {i: (len(sets[i]), want[i], want[i] == i) for i in ids}
    assert got[None].kept and got[None].component_id is None


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 900), (900, 700)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 700: 500, 900: 500}
