"""The manifest's tree and proofs against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pacekit.llm import merkle_manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, i int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def with_siblings(nodes):
    """The top, and for each node the digests beside its way there."""
    way, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(place):
            way[k] += nodes[p ^ 1 : (p ^ 1) + 1]
        place = [p // 2 for p in place]
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], way


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [with_siblings([x for _, x in sorted((r[0], leaf(r)) for r in rows if r[2] == lang)]) for lang in langs]
    root, above = with_siblings([t[0] for t in trees])
    return root, sorted(
        (doc, node, top, h("".join(own + more)))
        for lang, (top, ways), more in zip(langs, trees, above)
        for (doc, node), own in zip(sorted((r[0], leaf(r)) for r in rows if r[2] == lang), ways)
    )


@pytest.mark.parametrize("levels", [M.LEVELS, 1, 3])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    rows = [(i * 7 % 1009, f"té {i}" if i % 5 else None, ("de", "en", "en", "en")[i % 4], "web", i if i % 3 else None, "x", 1) for i in range(70)]
    rows += [(5000 + i, "", None, None, 0, "x", 1) for i in range(5)] + [(9000, "x", "é", "s", 1, "x", 1)]
    rows += rows[-1:] + rows[3:4]  # repeated rows have leaves of their own
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.when(F.col("doc_id") % 2 == 0, M.leaf()).otherwise(M.leaf(text=F.lit("changed"))))
    got = M.merkle_proofs(docs, "copy", "i").withColumn("sum", M.proof_digest(F.col("proof"))).withColumn("led_to", M.folded_root(F.col("copy"), F.col("proof"))).collect()
    root, want = expected(rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r["sum"]) for r in got) == want
    assert {r.root for r in got} == {root} and {r.i for r in got} == {1}
    assert all((r.led_to == root) == (r.doc_id % 2 == 0) for r in got)


def test_one_document_and_none(spark):
    row = (1, "x", "en", "s", 1, "x", 1)
    (one,) = M.merkle_proofs(spark.createDataFrame([row], SCHEMA)).collect()
    assert (one.leaf, one.subroot, one.root, one.proof) == (leaf(row),) * 3 + ([],)
    assert M.merkle_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
