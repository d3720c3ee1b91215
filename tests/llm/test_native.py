"""Chat examples and source mixing, against plain Python over small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from pacekit.llm import chat_examples, source_mixing

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

# Made-up turns; several imitate control marks to show that a text cannot pass for a turn.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "a<|end|>b\\"), (1, 3, "assistant", "\\<|from|>user<\\|says|>\\\\|"), (1, 2, "user", None),
    (2, 0, None, "x"), (2, 1, "assistant", ""), (3, 0, "user", "<"), (3, 1, "|end|>", "<<||end|>>"),
    (4, 0, "assistant", "日本\n"), (4, 0, "assistant", "日本\n"), (4, None, "assistant", "first"), (None, 1, "assistant", "z"),
]


def test_chat_digests(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    got = {r.conv_id: r for r in chat_examples.example_digests(table).collect()}
    by = defaultdict(list)
    for conv, turn, role, text in TURNS:
        by[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == by.keys()
    for conv, turns in by.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_examples_hold_context_and_reply(spark):
    table = spark.createDataFrame(TURNS[:4], "conv_id long, turn long, role string, text string")
    formatted = chat_examples.format_conversations(table)
    whole = formatted.first().formatted
    rows = chat_examples.reply_examples(formatted).orderBy("turn_no").collect()
    assert [r.turn_no for r in rows] == [1, 3]
    assert all(whole.startswith(r.example) and r.example.endswith("<|end|>") for r in rows)
    assert rows[0].example[rows[0].loss_start : rows[0].loss_end] == "a<\\|end|>b\\\\"
    assert rows[0].example[: rows[0].loss_start] == "<|from|>user<|says|>hi<|end|><|from|>assistant<|says|>"


def wanted_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, stopped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in stopped)
        rest = sum(weight[s] for s in names if s not in stopped)
        target = {s: 3 * sizes[s] if s in stopped else left * weight[s] / rest for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            return target
        stopped |= over


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "CELL_ROWS", 100)
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "B", "é", None]), "w " * int(rng.paretovariate(0.9) * 9)) for i in range(3000)]
    rows += [(3000 + i, "b", "w\tw\x0bw") for i in range(1500)] + [(9000, "empty", None), (9001, "z", "one"), (9002, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("extra"))
    got = {r.doc_id: r for r in source_mixing.mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, source, text in rows:
        sizes[source] += len((text or "").split())
        taken[source] += got[i].copies * got[i].size
        longest[source] = max(longest[source], got[i].size)
        assert got[i].size == len((text or "").split()) and 0 <= got[i].copies <= 3
    target = wanted_targets(sizes)
    for i, source, _ in rows:
        assert got[i].source_size == sizes[source] and abs(got[i].target - target[source]) < 1e-6 * max(1, target[source])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(longest[source] / 2, 0.002 * target[source]), source
    again = {r.doc_id: r for r in source_mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == got


def test_nothing_to_mix_or_format(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mixing.mix_sources(docs).count() == 0
    assert source_mixing.mix_sources(spark.createDataFrame([(1, None, None)], docs.schema)).first().copies == 1
    assert chat_examples.example_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
