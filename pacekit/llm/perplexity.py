"""A quality classifier: how surprising a text is to a language model of trusted text.

The model is an interpolated, modified Kneser-Ney model of five successive bytes, which works
alike for every language and script.  It has an entry for each different run of bytes in the
trusted text, so it grows with the corpus and no task or driver ever holds all of it:

1. Documents are packed into chunks.  Each lists the different runs in it and how often its trusted
   documents have them.  A run's shard follows from the two bytes before its last one.  All runs and
   contexts of three bytes or more that bear on its probability have the same two bytes, so each
   shard is a model of its own, but for the shortest runs, of which there are at most 65,536.
2. Each chunk's runs go to their shards once, and one number for each comes back, in the order in
   which the chunk lists them.  A document's perplexity comes from all of its text.

A fifth of the trusted documents does not train the model, since a text that did surprises it less
than an equally good one that did not.  They show what is usual: a document is kept unless its
perplexity lies well above what nearly all of them have in its language.  Short texts are drawn towards their language's mean, since a few bytes prove little.
NULL and empty texts have no perplexity and are kept; a NULL language is one of its own, and a
language without such documents is measured against those of all languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.steps import read_table, store, store_by_key

ORDER = 5
#: A limit lies twice as far above the median of its language as this quantile does.
QUANTILE = 0.995
#: and at least this far (natural logarithm of the perplexity), as few documents show little of what is usual.
LEAST_MARGIN = 0.5
#: Bytes' worth of its language's mean that each text is given.
PRIOR_BYTES = 100
#: Text that is packed into one chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 32_000_000
#: Parts of the model.
SHARDS = 512
#: Chunks that one task looks up in a shard; more of them are dealt to several tasks, each with the shard's model.
CHUNKS_PER_LOOKUP = 2_000


def _grams(column: pa.Array):
    """(first text, the last ORDER bytes at each byte as one number, text offsets)."""
    for first, _, data, offsets in A.text_slices(column):
        text = data.astype(np.int64)
        gram = np.zeros(len(text), dtype=np.int64)
        place = np.arange(len(text)) - np.repeat(offsets[:-1], np.diff(offsets))
        for back in range(ORDER):  # before a text there are blanks
            earlier = np.concatenate((np.full(back, 0x20), text))[: len(text)]
            gram |= np.where(place >= back, earlier, 0x20) << (8 * back)
        yield first, gram, offsets


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    return keys[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _count(column: pa.Array, trusted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All different grams of the texts, and how often those of trusted texts occur."""
    held, grams, counts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add_up():
        # the lowest bit tells trusted text from other text
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        grams.append(keys >> 1)
        counts.append(n * (keys & 1))
        held.clear()

    for first, gram, offsets in _grams(column):
        held.append(gram << 1 | np.repeat(trusted[first : first + len(offsets) - 1], np.diff(offsets)))
        if sum(map(len, held)) > 1_000_000:
            add_up()
    if held:
        add_up()
    return _sum_by_key(np.concatenate(grams), np.concatenate(counts))


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers by their differences, which are small in sorted lists."""
    return zstandard.compress(np.diff(values, prepend=0).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _by_shard(grams: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list with the packed grams and counts of every shard."""
    shard = A.scramble((grams >> 8 & 0xFFFF).astype(np.uint64)) % np.uint64(SHARDS)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(SHARDS + 1, dtype=np.uint64))
    parts = [order[a:b] for a, b in zip(ends, ends[1:])]
    columns = [pa.array([_packed(values[part]) for part in parts], pa.binary()) for values in (grams, counts)]
    return _one_list(pa.StructArray.from_arrays(columns, ["grams", "counts"]))


def held_back(doc_id: Column) -> Column:
    """A fixed fifth of all ids, on which limits are measured."""
    return F.coalesce(F.pmod(F.xxhash64(doc_id, F.lit("limits")), F.lit(5)) == 0, F.lit(False))


def _pack(chunk_bytes: int):
    def pack(batches):
        for batch in batches:
            for first, end, data, offsets in A.text_slices(batch.column("text"), chunk_bytes):
                rows = batch.slice(first, end - first)
                docs = pa.StructArray.from_arrays([rows.column("doc_id"), rows.column("lang"), pa.array(np.diff(offsets))], ["doc_id", "lang", "n_bytes"])
                yield pa.RecordBatch.from_arrays([_one_list(docs), pa.array([zstandard.compress(data.tobytes())], pa.binary())], ["docs", "packed"])

    return pack


def _texts(docs: pa.Array, packed: pa.Scalar) -> pa.Array:
    """The texts of a chunk."""
    ends = np.concatenate(([0], np.cumsum(docs.field("n_bytes").to_numpy())))
    return pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(zstandard.decompress(packed.as_py()))])


def _flags(places: pa.Scalar, n: int) -> np.ndarray:
    flags = np.zeros(n, dtype=np.int64)
    flags[places.as_py() or []] = 1
    return flags


def _list_runs(batches):
    for batch in batches:
        for i in range(len(batch)):
            docs = batch.column("docs")[i].values
            grams, counts = _count(_texts(docs, batch.column("packed")[i]), _flags(batch.column("learned")[i], len(docs)))
            yield pa.RecordBatch.from_arrays([batch.column("chunk").slice(i, 1), batch.column("trusted").slice(i, 1), _by_shard(grams, counts)], ["chunk", "trusted", "parts"])


_DOCS = "array<struct<doc_id: long, lang: string, n_bytes: long>>"
_PARTS = "array<struct<grams: binary, counts: binary>>"


def _shorter(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``size`` bytes of all grams, and how many different bytes stand before each."""
    return np.unique(grams & ((1 << 8 * size) - 1), return_counts=True)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    """How many runs were counted once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken from runs counted once, twice and more often, from ``_counts_of_counts``."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    steps = [k - (k + 1) * y * (n[k] / n[k - 1] if n[k - 1] else 0.0) for k in (1, 2, 3)]
    # every context has to leave something to shorter runs
    return np.array([step if step > 0 else k / 2 for k, step in enumerate(steps, 1)])


class Level:
    """Kneser-Ney shares of runs of one size: each one's own, and what its context leaves to shorter runs."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, size: int):
        discount = discounts[np.minimum(counts, 3) - 1]
        self.grams, self.mask = grams, (1 << 8 * size) - 1
        self.contexts, context = np.unique(grams >> 8, return_inverse=True)
        total = np.bincount(context, counts, len(self.contexts))
        self.own = (counts - discount) / total[context]
        self.left = np.bincount(context, discount, len(self.contexts)) / total

    def refine(self, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The last byte's chance after the bytes before it, from its chance after one byte less."""
        find = lambda keys, values, wanted, other: np.where(
            np.append(keys, -1)[at := np.searchsorted(keys, wanted)] == wanted, np.append(values, other)[at], other
        )
        grams = grams & self.mask
        # a context that trusted text lacks leaves everything to shorter ones
        return find(self.grams, self.own, grams, 0.0) + find(self.contexts, self.left, grams >> 8, 1.0) * chance


def _levels(grams: np.ndarray, counts: np.ndarray, smallest: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Runs and counts of each size; shorter runs count by how many different bytes stand before them."""
    levels = {ORDER: (grams, counts)}
    for size in range(ORDER - 1, smallest - 1, -1):
        levels[size] = _shorter(levels[size + 1][0], size)
    return levels


def _add_up(batches):
    """One row for each shard of the sorted input: its trusted runs, and what the discounts need."""

    def row(shard, grams, counts):
        levels = _levels(grams, counts, 3)
        numbers = [_counts_of_counts(levels[size][1]) for size in (3, 4, 5)]
        columns = [pa.array([shard], pa.int32()), pa.array([_packed(grams)]), pa.array([_packed(counts)]), _one_list(pa.array(levels[3][0])), _one_list(pa.array(sum(numbers, []), pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["shard", "grams", "counts", "short", "numbers"])

    current, held = None, []
    total = lambda: _sum_by_key(*(np.concatenate(x) for x in zip(*held)))
    for batch in batches:
        for shard, grams, counts in zip(*(batch.column(c).to_pylist() for c in ("shard", "grams", "counts"))):
            if shard != current and held:
                yield row(current, *total())
                held = []
            current = shard
            grams, counts = _unpacked(grams), _unpacked(counts)
            if counts.any():
                held.append((grams[counts > 0], counts[counts > 0]))
            if len(held) > 200:
                held = [total()]
    if held:
        yield row(current, *total())


def _after_one_byte(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance of each last byte after each byte before it, from the runs of two bytes."""
    every = np.arange(1 << 16)
    chance = np.full(len(every), 1 / 256)
    for size, (grams, n) in ((1, _shorter(pairs, 1)), (2, (pairs, counts))):
        chance = Level(grams, n, _discounts(_counts_of_counts(n)), size).refine(every, chance)
    return chance


def _look_up(after_one_byte: np.ndarray, discounts: dict[int, np.ndarray]):
    """Answer each row of runs with their surprises; a shard's model comes before its rows."""

    def look_up(batches):
        shard, levels = None, []
        for batch in batches:
            chunks, answers, shards = [], [], []
            for own_shard, chunk, grams, counts in zip(*(batch.column(c).to_pylist() for c in ("shard", "chunk", "grams", "counts"))):
                grams = _unpacked(grams)
                if own_shard != shard:
                    shard, levels = own_shard, []
                if chunk is None:
                    levels = [Level(*runs, discounts[size], size) for size, runs in sorted(_levels(grams, _unpacked(counts), 3).items())]
                    continue
                chance = after_one_byte[grams & 0xFFFF]
                for level in levels:
                    chance = level.refine(grams, chance)
                chunks.append(chunk)
                shards.append(shard)
                answers.append((-np.log(chance)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(shards, pa.int32()), pa.array(answers, pa.binary())], ["chunk", "shard", "answers"])

    return look_up


def surprises(parts: DataFrame, n_chunks: int) -> DataFrame:
    """(chunk, shard, answers): the surprise of each run, for rows (chunk, shard, grams, counts)."""
    model = parts.select("shard", "grams", "counts").repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _add_up, "shard int, grams binary, counts binary, short array<long>, numbers array<long>"
    )
    model = store(model, "language_model")
    numbers = model.agg(*[F.sum(F.col("numbers")[i]) for i in range(12)]).first()
    discounts = {size: _discounts([n or 0 for n in numbers[4 * i : 4 * i + 4]]) for i, size in enumerate((3, 4, 5))}
    # runs of two bytes: at most 65,536 rows
    pairs = model.select(F.explode("short").alias("gram")).groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.count("*").alias("n")).toPandas().sort_values("pair")
    after_one_byte = _after_one_byte(pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))

    copies = n_chunks // CHUNKS_PER_LOOKUP + 1
    models = model.select("shard", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(None).cast("long").alias("chunk"), "grams", "counts")
    asked = parts.select("shard", F.pmod(F.xxhash64("chunk"), F.lit(copies)).cast("int").alias("copy"), "chunk", "grams", F.lit(None).cast("binary").alias("counts"))
    rows = models.unionByName(asked).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("chunk").asc_nulls_first())
    return rows.mapInArrow(_look_up(after_one_byte, discounts), "chunk long, shard int, answers binary")


def _score(batches):
    for batch in batches:
        for i in range(len(batch)):
            docs = batch.column("docs")[i].values
            column = _texts(docs, batch.column("packed")[i])
            trusted = _flags(batch.column("trusted")[i], len(docs)).astype(bool)
            total = np.zeros(len(docs))
            answers = {x["shard"]: np.frombuffer(x["answers"], np.float32) for x in batch.column("known")[i].as_py() or []}
            if answers:
                listed = batch.column("parts")[i].values.field("grams").to_pylist()
                grams = np.concatenate([_unpacked(part) for part in listed])
                surprise = np.concatenate([answers[shard] for shard in range(len(listed))])
                order = np.argsort(grams)
                grams, surprise = grams[order], surprise[order]
                for first, gram, offsets in _grams(column):
                    sums = np.concatenate(([0.0], np.cumsum(surprise[np.searchsorted(grams, gram)], dtype=np.float64)))
                    total[first : first + len(offsets) - 1] = sums[offsets[1:]] - sums[offsets[:-1]]
            yield pa.RecordBatch.from_arrays(
                [docs.field("doc_id"), docs.field("lang"), pa.array(trusted), pa.array(total), docs.field("n_bytes")],
                ["doc_id", "lang", "trusted", "surprise", "n_bytes"],
            )


def score_surprise(docs: DataFrame, trusted_ids: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, lang, trusted, surprise, n_bytes): each text's summed surprise to a model of the trusted ones."""
    packed = docs.select("doc_id", "lang", "text").mapInArrow(_pack(chunk_bytes), f"docs {_DOCS}, packed binary")
    # texts stay where they are: what is known of a chunk goes to its bucket
    chunks = store_by_key(packed.withColumn("chunk", F.monotonically_increasing_id()), "chunk", "text_chunks")
    placed = chunks.select("chunk", F.posexplode("docs.doc_id").alias("place", "doc_id")).join(trusted_ids.select("doc_id").distinct(), "doc_id")
    trusted = placed.groupBy("chunk").agg(
        F.collect_list("place").alias("trusted"), F.collect_list(F.when(~held_back(F.col("doc_id")), F.col("place"))).alias("learned")
    )
    runs = chunks.join(trusted, "chunk", "left").select("chunk", "docs", "packed", "trusted", "learned").mapInArrow(
        _list_runs, f"chunk long, trusted array<int>, parts {_PARTS}"
    )
    runs = store(runs, "chunk_runs")
    parts = runs.select("chunk", F.posexplode("parts").alias("shard", "part")).select("chunk", "shard", "part.*")
    known = surprises(parts, runs.count()).groupBy("chunk").agg(F.collect_list(F.struct("shard", "answers")).alias("known"))
    # both sides grow with the corpus, so neither is broadcast, however small it is
    answered = runs.hint("merge").join(known, "chunk", "left")
    return chunks.hint("merge").join(answered, "chunk").select("docs", "packed", "trusted", "parts", "known").mapInArrow(
        _score, "doc_id long, lang string, trusted boolean, surprise double, n_bytes long"
    )


def classify_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, limit, kept) for every row (doc_id, lang, text) of ``docs``.

    trusted_ids: (doc_id) of the documents whose text is trusted.
    """
    scored = store(score_surprise(docs, trusted_ids), "perplexities")

    usual = F.col("trusted") & held_back(F.col("doc_id"))
    mean = lambda rows: F.try_divide(F.sum(F.when(rows, F.col("surprise"))), F.sum(F.when(rows, F.col("n_bytes"))))
    means = scored.groupBy(F.col("lang").alias("_lang")).agg(F.coalesce(mean(usual), mean(F.lit(True))).alias("mean"))
    drawn = (F.col("surprise") + PRIOR_BYTES * F.col("mean")) / (F.col("n_bytes") + PRIOR_BYTES)
    drawn = scored.join(means, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang").withColumn("level", F.when(F.col("n_bytes") > 0, drawn))
    quantile = lambda q: F.percentile_approx("level", q, 10_000)
    within = lambda name: (quantile(0.5) + F.greatest(2 * (quantile(QUANTILE) - quantile(0.5)), F.lit(LEAST_MARGIN))).alias(name)
    known = drawn.where(usual)
    limits = known.groupBy(F.col("lang").alias("_lang")).agg(within("limit"))
    return (
        drawn.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .join(F.broadcast(known.agg(within("any_limit"))))
        .withColumn("limit", F.coalesce("limit", "any_limit"))
        .select(
            "doc_id", "lang", F.exp(F.try_divide("surprise", "n_bytes")).alias("perplexity"), F.exp("limit").alias("limit"),
            F.coalesce(F.col("level") <= F.col("limit"), F.lit(True)).alias("kept"),
        )
    )


def perplexity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its perplexity under a model of good documents, and whether it is kept."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return classify_quality(read_table(spark, folder, "documents"), good)
