"""SimHash fingerprints and groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pacekit.llm import simhash_groups as S
from pacekit.llm.bit_planes import near_pairs


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks):
    """marks: (id, fingerprint) of each row."""
    group = {i: i for i in range(len(marks))}
    find = lambda i: i if group[i] == i else find(group[i])
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 3:
                group[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(marks):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [least[find(i)] for i in range(len(marks))]


def test_fingerprints_of_whole_texts():
    rng = random.Random(4)
    long = " ".join(rng.choice("aB éß7") + str(rng.randrange(99)) for _ in range(70_000))
    texts = [None, "", " \n\t", "Two words", "two\x0b words", "a b c a b c a b c", "É é x y z", long]
    assert S.fingerprints(pa.array(texts)).tolist() == [fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_near_pairs_are_all_pairs_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 62, 12, dtype=np.uint64)
    marks = np.concatenate([b ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (n, 3), dtype=np.uint64), axis=1) for b, n in zip(base, (1, 2, 63, 64, 65, 300, 1, 1, 5, 130, 2, 1))])
    ends = np.repeat((3, 66, 500, len(marks)), (3, 63, 434, len(marks) - 500))
    got = {(i, j) for a, b in near_pairs(marks, ends, radius) for i, j in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i in range(len(marks)) for j in range(i + 1, ends[i]) if int(marks[i] ^ marks[j]).bit_count() <= radius}
    assert got == want


def test_three_errors_leave_a_bucket_in_common():
    masks = [m % (1 << 64) for m in S.bucket_masks()]
    rng = random.Random(1)
    for _ in range(2_000):
        errors = sum({1 << b for b in rng.sample(range(64), 3)})
        assert any(not errors & m for m in masks)


@pytest.mark.parametrize("bucket_rows", [S.BUCKET_ROWS, 7])
def test_links_join_all_within_the_radius(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    marks = {rng.getrandbits(64) for _ in range(30)}
    for m in sorted(marks):  # chains of neighbours, and a large family that shares buckets
        for _ in range(rng.choice((0, 3, 40))):
            m ^= sum({1 << rng.randrange(64) for _ in range(3)})
            marks.add(m)
    marks = sorted(marks)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    links = S.fingerprint_links(spark.createDataFrame([(signed(m),) for m in marks], "bits long"), bucket_rows=bucket_rows).collect()
    group = {signed(m): signed(m) for m in marks}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    assert len(links) < len(marks) * 10
    for a, b in links:
        group[find(a)] = find(b)
    want = smallest_reachable(list(enumerate(marks)))
    pairs = {(find(signed(m)), w) for m, w in zip(marks, want)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_groups(spark):
    rng = random.Random(9)
    rows = [(7, None), (3, ""), (3, ""), (12, "only two"), (-5, "Only  TWO")]
    for k in range(20):
        words = [str(rng.randrange(300)) for _ in range(200)]
        for _ in range(rng.randrange(1, 6)):
            rows.append((rng.randrange(40, 4000), " ".join(words)))
            words[rng.randrange(200)] = "new"
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(None, rows[-1][1], 1)], "doc_id long, text string, bits int")
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in S.simhash_groups(docs).collect() if r.doc_id is not None)
    marks = [(i, fingerprint(t)) for i, t in rows]
    assert got == sorted((i, f"{m:016x}", c) for (i, m), c in zip(marks, smallest_reachable(marks)))
    assert [r.component_id for r in S.simhash_groups(docs).where("doc_id IS NULL").collect()] == [None]


def test_no_documents(spark):
    assert S.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
