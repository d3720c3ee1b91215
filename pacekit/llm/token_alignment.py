"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes.

Tokenizer A is a byte-level one (``tokenizers``), B one of pieces (``sentencepiece``), which puts a
space before each text; A gets that space too.  Where tokens of both end at the same byte, a group
ends; each A token of a group is linked with each of its B tokens.  An id pair's count is the number
of documents that hold it linked, over all documents.

Both tokenizers always start a token at a single space between two characters that are not blanks,
so a text is the sequence of its words at such spaces, and a block of documents needs each of its
different words tokenized and aligned once.  Counts go the same way: a block sends each of its
different id pairs once, with the number of its documents that hold it, and gets back the pair's
count over all blocks.

A text is taken as untokenized (zeros, and an empty digest) if it is NULL or empty, or if the bytes
of its tokens are not those of the space and the text, as where B replaces characters.  Every row is
a document of its own, repeated rows and rows with a NULL doc_id included.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pacekit.llm import text_arrays as A
from pacekit.llm.steps import read_table, store

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Documents are worked on in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 22
#: Different words that the byte-level tokenizer gets as one text.
_LINE_WORDS = 256

_ENCODED = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.int64()), ("groups_sha256", pa.string())]
    + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32()))]
    + [(c, pa.binary()) for c in ("words", "word_counts", "links", "link_counts", "link_ends")]
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class _Tokenizers:
    """Both tokenizers with the bytes of each of their ids."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings inside a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_path)
        code = _byte_characters()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        a_bytes = [bytes(code.get(c, 0) for c in t) for t in tokens]
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.bytes = [pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(x) for x in table], dtype=np.int64) for table in (a_bytes, b_bytes)]
        self.n_ids = max(len(a_bytes), len(b_bytes))
        #: Each id in decimal, before a comma, a bar and a semicolon.
        self.numbers = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.n_ids)], pa.large_binary())

    def encode(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and of B, with the number of ids of each word; words start with their space."""
        data, offsets = A.text_buffers(words)
        # A gets many words at once, as one text where they can stand side by side; its tokens have all bytes
        alone = ~_cuts(data)[offsets[:-1]]
        alone[::_LINE_WORDS] = True
        lines = _strings(data, np.append(offsets[:-1][alone], offsets[-1]))
        a = np.fromiter(chain.from_iterable(x.ids for x in self.a.encode_batch(lines.to_pylist(), add_special_tokens=False)), np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.sizes[0][a]), offsets, side="right"))
        b = self.b.encode(pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1)
        return [(a, n_a), (np.fromiter(chain.from_iterable(b), np.int64), np.fromiter(map(len, b), np.int64, len(b)))]


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, all others, in order, for the characters from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> _Tokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return _Tokenizers(byte_path, piece_path)


def _cuts(data: np.ndarray) -> np.ndarray:
    """The bytes that are a single space between two characters that are not blanks."""
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    before = [padded[3 - k : 3 - k + len(data)] for k in range(4)]
    after = padded[4:]
    # characters from U+0080 on that begin like a blank count as one
    cut = (data == 0x20) & (before[1] > 0x20) & (after > 0x20) & (before[2] != 0xC2) & (after != 0xC2)
    for first in (0xE1, 0xE2, 0xE3):
        cut &= (before[3] != first) & (after != first)
    return cut


def _strings(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the space before it, and the n + 1 offsets of each text's."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = A.text_buffers(pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()), space))
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    cut = np.append(_cuts(data), False)
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return _strings(data, starts), np.searchsorted(starts, offsets)


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; groups are the longest runs that overlaps hold together."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), dtype=np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``counts`` values."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class _AlignedWords:
    """Token groups and links of different words."""

    def __init__(self, words: pa.Array, tools: _Tokenizers):
        encoded = tools.encode(words)
        text, offsets = A.text_buffers(words)
        sizes = np.diff(offsets)
        self.whole = np.logical_and(*(_sums(tools.sizes[k][ids], n) == sizes for k, (ids, n) in enumerate(encoded)))
        for k, (ids, n) in enumerate(encoded):  # where lengths agree, so must the bytes
            kept = np.repeat(self.whole, n)
            joined, _ = A.text_buffers(tools.bytes[k].take(pa.array(ids[kept])))
            places = A.ranges(offsets[:-1][self.whole], sizes[self.whole])
            wrong = np.flatnonzero(joined[: len(places)] != text[places])
            self.whole[np.searchsorted(offsets, places[wrong], side="right") - 1] = False
        (a, self.n_a), (b, self.n_b) = ((ids[np.repeat(self.whole, n)], np.where(self.whole, n, 0)) for ids, n in encoded)

        end = np.concatenate((np.cumsum(tools.sizes[0][a]), np.cumsum(tools.sizes[1][b])))
        ids, side = np.concatenate((a, b)), np.repeat((0, 1), (len(a), len(b)))
        group = coalesced(end - np.concatenate((tools.sizes[0][a], tools.sizes[1][b])), end)
        word = np.concatenate((np.repeat(np.arange(len(words)), self.n_a), np.repeat(np.arange(len(words)), self.n_b)))
        order = np.lexsort((end, side, group))
        ids, side, group, word = ids[order], side[order], group[order], word[order]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(ids)]
        numbers = tools.numbers.take(pa.array(ids + tools.n_ids * np.where(last, 1 + side, 0)))
        data, number_offsets = A.text_buffers(numbers)
        tokens = np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))
        #: The groups of each word in writing, each with a semicolon after it.
        self.written = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(number_offsets[tokens].astype(np.int64)), pa.py_buffer(data)])
        self.n_groups = np.bincount(word[last & (side == 1)], minlength=len(words))
        self._link(ids, side, group, word, len(words), tools.n_ids)

    def _link(self, ids, side, group, word, n_words, n_ids):
        """All A with all B ids of each group; an id that a group holds more than once is taken once, with its count."""
        each, first, count = np.unique((group * 2 + side) * n_ids + ids, return_index=True, return_counts=True)
        group, side, id_ = group[first], side[first], each % n_ids
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        begin, end = np.searchsorted(group[b], group[a]), np.searchsorted(group[b], group[a], side="right")
        left, right = np.repeat(a, end - begin), b[A.ranges(begin, end - begin)]
        weight = count[left] * count[right]
        word = word[first][left]
        self.pairs, pair = np.unique(id_[left] << 32 | id_[right], return_inverse=True)
        each, where = np.unique(word * max(1, len(self.pairs)) + pair, return_inverse=True)
        link_word, self.links = np.divmod(each, max(1, len(self.pairs)))
        self.link_counts = np.bincount(where, weight, len(each)).astype(np.int64)
        self.link_ends = np.searchsorted(link_word, np.arange(n_words), side="right")
        self.n_links = np.bincount(word, weight, n_words).astype(np.int64)


def _encode_block(ids: pa.Array, texts: pa.Array, block: int, tools: _Tokenizers):
    """Rows of a block: one for each document, and one for the words and pairs they share."""
    words, offsets = _words(texts)
    coded = words.dictionary_encode()
    aligned, code = _AlignedWords(coded.dictionary, tools), coded.indices.to_numpy().astype(np.int64)
    n = np.diff(offsets)
    usable = (_sums((~aligned.whole[code]).astype(np.int64), n) == 0) & (pc.binary_length(texts).fill_null(0).to_numpy() > 0)
    code, n = code[np.repeat(usable, n)], np.where(usable, n, 0)
    doc = np.repeat(np.arange(len(ids)), n)

    written, ends = A.text_buffers(aligned.written.take(pa.array(code)))
    ends = ends[np.cumsum(n)]
    view = memoryview(written)
    digests = [sha256(view[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist())]

    different, counts = np.unique(doc * len(aligned.whole) + code, return_counts=True)
    doc_of, word = np.divmod(different, max(1, len(aligned.whole)))
    begin = np.concatenate(([0], aligned.link_ends[:-1]))
    spread = (aligned.link_ends - begin)[word]
    held = np.unique(np.repeat(doc_of, spread) * max(1, len(aligned.pairs)) + aligned.links[A.ranges(begin[word], spread)])
    holders = np.bincount(held % max(1, len(aligned.pairs)), minlength=len(aligned.pairs))
    cuts = np.searchsorted(doc_of, np.arange(len(ids) + 1)) * 4
    packed = lambda x: memoryview(x.astype(np.int32)).cast("B")
    word_bytes, count_bytes = packed(word), packed(counts)
    per_doc = {f"n_{c}": pa.array(_sums(getattr(aligned, f"n_{c}")[code], n)) for c in ("a", "b", "groups", "links")}
    per_doc |= {
        "block": pa.array(np.full(len(ids), block)), "doc_id": ids, "groups_sha256": pa.array(digests),
        "words": pa.array([bytes(word_bytes[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "word_counts": pa.array([bytes(count_bytes[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
    }
    shared = {
        "block": pa.array([block]), "pairs": pa.array([aligned.pairs], pa.list_(pa.int64())), "holders": pa.array([holders.astype(np.int32)], pa.list_(pa.int32())),
        "links": pa.array([bytes(packed(aligned.links))]), "link_counts": pa.array([aligned.link_counts.tobytes()]), "link_ends": pa.array([aligned.link_ends.astype(np.int64).tobytes()]),
    }
    return per_doc, shared


def _encode(byte_path: str, piece_path: str):
    def encode(batches):
        tools, block = _tokenizers(byte_path, piece_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            text = batch.column("text")
            _, offsets = A.text_buffers(text)
            first = 0
            while first < len(batch):
                end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
                end = min(max(end, first + 1), len(batch))
                for rows in _encode_block(batch.column("doc_id")[first:end], text[first:end], block, tools):
                    n = len(rows["block"])
                    columns = [rows[f.name].cast(f.type) if f.name in rows else pa.nulls(n, f.type) for f in _ENCODED]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ENCODED)
                first, block = end, block + 1

    return encode


def _scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Add to the documents of a block what the counts of their pairs over all blocks make."""
    shared = pc.is_valid(rows.column("links"))
    docs, block = rows.filter(pc.invert(shared)), rows.filter(shared).to_pylist()[0]
    links, link_counts = np.frombuffer(block["links"], np.int32), np.frombuffer(block["link_counts"], np.int64)
    link_ends = np.frombuffer(block["link_ends"], np.int64)
    place = answers.column("place").to_numpy()
    out = {}
    for name, column in (("count_sum", "documents"), ("n_best", "best")):
        value = np.zeros(len(place), np.int64)
        value[place] = answers.column(column).to_numpy()
        of_word = _sums(value[links] * link_counts, np.diff(link_ends, prepend=0))
        words, word_counts = (docs.column(c).combine_chunks() for c in ("words", "word_counts"))
        word, times = (np.frombuffer(b"".join(x.to_pylist()), np.int32) for x in (words, word_counts))
        out[name] = pa.array(_sums(of_word[word] * times, pc.binary_length(words).to_numpy() // 4))
    return pa.table({c: out[c] if c in out else docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})


def token_alignment(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per row (doc_id, text), its tokens, groups and links, and how usual the links are.

    n_best counts the links whose id pair has the highest count of all pairs with its A id, ties
    included; count_sum adds up the counts of all links.  groups_sha256 is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.
    """
    encoded = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(byte_path, piece_path), from_arrow_schema(_ENCODED)), "token_blocks")
    blocks = encoded.where("pairs IS NOT NULL")
    pairs = blocks.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("holders").alias("n")))).groupBy("pair").agg(F.sum("n").alias("documents"))
    pairs = store(pairs, "token_pairs")
    highest = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("highest"))  # a row for each id of A
    known = pairs.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    answers = blocks.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).join(known, "pair").select("of_block", "place", "documents", "best")
    return encoded.drop("pairs", "holders").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_scored, _RESULT)


def token_alignment_table(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of the documents' tokens under a byte-level and a piece tokenizer.

    ``tokenizer_dir`` holds both files; by default it is the folder that TOKENIZER_DIR names.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, folder, "documents"), f"{tokenizer_dir}/{BYTE_TOKENIZER}", f"{tokenizer_dir}/{PIECE_TOKENIZER}")
