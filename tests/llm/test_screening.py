"""Toxicity, license notices, quality rules and perplexity on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pacekit.llm import license_notices, perplexity, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_learns_a_word_and_scores_every_row(spark):
    # Made up: one invented word marks the texts that are labelled toxic.
    rng = random.Random(1)
    text = lambda bad: " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + ["Grumblefisk"] * bad)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "w1", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5001, None), (9999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.model_from_labels(docs, labels)).collect()}
    assert len(got) == 1203 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= toxicity.TOXIC_FROM) == bool(y) for i, _, y in rows)
    assert got[5000] == got[5001]


def test_license_notices(spark):
    texts = [
        None, "", "Released under the MIT License.", "mit licenses", "CC BY, cc-by; CC BY-NC", "xmit license",
        "Licensed under the Apache Licence, Version 2.0", "All rigths reserved", "the APACHE\nLICENSE and the GNU General Public License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_notices.find_licenses(docs).collect()}
    base = {i: [(x.label, x.first_word) for x in r.base] for i, r in got.items()}
    assert base == {0: [], 1: [], 2: [("mit", 3)], 3: [], 4: [("cc-by", 0), ("cc-by", 2), ("cc-by", 4)], 5: [], 6: [], 7: [], 8: [("gpl", 5), ("apache", 1)]}
    near = got[6].notices[0]
    assert (near.label, near.first_word, near.errors) == ("apache", 0, 1)
    assert got[7].notices == []  # two letters exchanged are two errors, and this short notice may have one


def _fewest_errors(notice: str, words: str) -> int:
    """Fewest edits that turn the notice into some run of whole words."""
    row = [0]
    for at in range(len(words)):
        row.append(0 if words[at] == " " else row[-1] + 1)
    for i, letter in enumerate(notice, 1):
        last, row = row, [row[0] + 1]
        for j, other in enumerate(words, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[-1] + 1))
    return min(n for at, n in enumerate(row) if at == len(words) or words[at] == " ")


def test_notices_with_errors_against_all_alignments():
    # Made up: notices with random edits between other words.
    rng = random.Random(4)
    notice = license_notices.Notice("licensed under the mit license", "mit")
    hits = 0
    for _ in range(400):
        text = list("licensed under the mit license")
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "e", "e"])
        words = " ".join(["is licensed"] * rng.randrange(3) + ["".join(text)] + ["the license"] * rng.randrange(3))
        words = " ".join(words.split())
        found = notice.find(words.encode())
        hits += bool(found)
        assert bool(found) == (_fewest_errors("licensed under the mit license", words) <= notice.errors), words
        assert all(_fewest_errors("licensed under the mit license", words[a:b]) <= e for a, b, e in found)
    assert 100 < hits < 400


def test_license_scan_of_a_long_text_takes_time_in_proportion():
    notice = license_notices.Notice("licensed under the mit license", "mit")
    assert len(notice.find(b" ".join([b"licensed under the mit license"] * 50_000))) == 50_000


@pytest.mark.parametrize("seed", [1, 2])
def test_quality_counts(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", "\n\n", "a b c d e a b c d e a", "é# é#\n\né# é#\nx"]
    texts += ["".join(rng.choice(["a", "b", "é", "<", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_quality_limits_are_quantiles(spark):
    rng = random.Random(8)
    # Made up: source b usually has far more symbols than a.
    text = lambda most: " ".join(f"w{rng.randrange(10**6)}" + "#" * rng.randrange(most) for _ in range(60))
    rows = [(i, text(3 if i % 5 else 9), "en", "a" if i % 5 else "b") for i in range(1500)] + [(9000, "too short", "xx", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality_rules.quality_verdicts(docs).collect()
    usual = {s: sorted(r.symbol_share for r in got if r.source == s) for s in "ab"}
    high = lambda values: values[math.ceil(0.99 * len(values)) - 1]
    everywhere = high(sorted(usual["a"] + usual["b"]))
    for source, values in usual.items():
        limit = (len(values) * high(values) + 1000 * everywhere) / (len(values) + 1000)
        assert [r.limits.symbol_share for r in got if r.source == source] == pytest.approx([limit] * len(values))
        assert all(r.kept <= (r.symbol_share <= limit) for r in got if r.source == source)
    assert sum(r.kept for r in got) > 1400


def test_perplexity_tells_prose_from_noise(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "down", "to", "sea", "and", "back"]) for _ in range(60))
    noise = lambda: "".join(rng.choice("qxzjkv#%&0123456789") for _ in range(300))
    texts = [prose() for _ in range(200)] + [noise() for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "en", 0.0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, surprise double")
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    got = {r.doc_id: r for r in perplexity.classify_quality(docs, trusted).collect()}
    assert sum(got[i].kept for i in range(200)) >= 190 and not any(got[i].kept for i in range(200, 220))
    assert got[220].kept and got[221].kept and got[220].perplexity is None
    assert min(got[i].perplexity for i in range(200, 220)) > 3 * max(got[i].perplexity for i in range(200))


def _brute_force_surprise(trusted: list[bytes], text: bytes) -> float:
    """The language model by its definition, one context at a time."""
    order = perplexity.ORDER
    grams = lambda t: [(b" " * (order - 1) + t)[i : i + order] for i in range(len(t))]
    levels = {order: Counter(g for t in trusted for g in grams(t))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts = levels[len(gram)]
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0

        def discount(count: int) -> float:
            k = min(count, 3)
            step = k - (k + 1) * y * (n[k + 1] / n[k] if n[k] else 0.0)
            return step if step > 0 else k / 2

        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own = counts[gram] - discount(counts[gram]) if gram in counts else 0.0
        return (own + sum(map(discount, after)) * chance(gram[1:])) / sum(after)

    return -sum(math.log(chance(g)) for g in grams(text))


@pytest.mark.parametrize("chunk_bytes", [50, 1_000_000])
def test_surprise_equals_the_definition(spark, chunk_bytes, monkeypatch):
    monkeypatch.setattr(perplexity, "CHUNKS_PER_LOOKUP", 4)
    rng = random.Random(5)
    texts = ["".join(rng.choice("aab é\n") for _ in range(rng.randrange(60))) for _ in range(30)] + [None, "", "zz top"]
    docs = spark.createDataFrame([(i, t, "en", True) for i, t in enumerate(texts)], "doc_id long, text string, lang string, trusted boolean")
    ids = spark.createDataFrame([(i,) for i in range(15)] + [(3,), (None,), (999,)], "doc_id long")
    learned = ids.where(~perplexity.held_back(ids.doc_id) & (ids.doc_id < 15)).distinct().collect()
    trusted = [texts[r.doc_id].encode() for r in learned]
    got = {r.doc_id: r for r in perplexity.score_surprise(docs, ids, chunk_bytes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = (text or "").encode()
        assert got[i].n_bytes == len(text) and got[i].trusted == (i < 15)
        assert got[i].surprise == pytest.approx(_brute_force_surprise(trusted, text), rel=1e-4, abs=1e-6)


def test_perplexity_without_documents_or_trusted_text(spark):
    none = spark.createDataFrame([], "doc_id long")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert perplexity.classify_quality(empty, none).count() == 0
    one = spark.createDataFrame([(1, "some text", None), (None, "x", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: (r.kept, round(r.perplexity)) for r in perplexity.classify_quality(one, none).collect()} == {1: (True, 256), None: (True, 256)}


def test_surprise_is_joined_without_moving_texts(spark, capsys):
    docs = spark.createDataFrame([(i, "en", f"some text {i}") for i in range(20)], "doc_id long, lang string, text string")
    perplexity.score_surprise(docs, docs.select("doc_id")).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert any("Scan parquet" in step and "packed" in step for step in steps)
    assert not [step for step in steps if re.match(r"\(\d+\) Exchange", step) and "packed" in step]
