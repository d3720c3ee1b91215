"""The text pipeline and its stages on made-up tables with repeated, empty and nameless rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from pacekit.llm import pipeline_stages as stages
from pacekit.llm.repeated_phrases import remove_repeated_phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 documents, of which every fourth is toxic, with copies, a shared passage and a benchmark item."""
    rng, root = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    passage, item = words(rng, 60), words(rng, 20)
    rows = [[i, words(rng, 80), "en", "ab"[i % 2], 1] for i in range(200)]
    for i in range(0, 200, 4):
        rows[i][1] += " vile scum " * 3  # stands for toxic text
    rows[3][1] = rows[5][1] = rows[1][1]
    for i in (11, 13, 14):
        rows[i][1] += " " + passage
    rows[21][1] = f"{words(rng, 30)} {item} {words(rng, 30)}"
    rows += [list(rows[6]), [None, words(rng, 40), "en", "a", 1], [None, None, None, None, None], [900, "", "en", None, 0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_whole_pipeline(spark, folder):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: r.text for r in got}
    assert not set(kept) & set(range(0, 200, 4))
    assert not {3, 5} & set(kept)
    assert set(range(2, 200, 4)) <= set(kept)  # the clean documents of the source that the mix takes more than once
    assert max(Counter((r.doc_id, r.text, r.copy) for r in got).values()) == 1
    for i in set(kept) & {13, 14}:
        assert len(kept[i].split()) == 80
    if 21 in kept:
        assert len(kept[21].split()) == 60
    assert all(kept[i] == documents[i] for i in set(kept) - {None, 11, 13, 14, 21})


def test_stages_on_equal_and_nameless_rows(spark, folder):
    rng = random.Random(3)
    rows = [(1, words(rng, 50), "en", "a", 1)] * 3 + [(None, words(rng, 50), "en", "a", 1), (None, None, "en", "a", 1), (2, words(rng, 9), "en", "a", 1), (2, words(rng, 30), "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    distinct = sorted({r[:2] for r in rows}, key=repr)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder)
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == distinct, name
    clashing = docs.selectExpr("*", "7 AS copy", "8 AS copies", "9 AS _copies")
    mixed = stages.mix(spark, clashing.drop("_copies"), folder).collect()
    assert {(r.doc_id, r.text) for r in mixed if r.text} == {d for d in distinct if d[1]} and {r.copies for r in mixed} == {8}


def test_without_toxic_labels_all_stay(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n in (0, 6):
        root = str(tmp_path / str(n))
        spark.createDataFrame([(i, 1, 0) for i in range(n)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        assert stages.drop_toxic(spark, docs, root).count() == docs.count()


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_words_with_equal_short_hashes_are_different(spark):
    rest = " ".join(f"x2y{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"id295480 {rest}"), (2, f"id295797 {rest}"), (3, f"id295797 {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_phrases(docs).orderBy("doc_id").collect()] == [0, 0, 13]
