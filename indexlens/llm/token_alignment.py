"""Links between the tokens of two tokenizers, scored by how common they are.

Each text is encoded by a byte-level BPE (A) and by a piece BPE (B).  Places where
tokens of both end cut the text into groups, and a group links each of its A tokens
with each of its B tokens.

How common a pair of ids is comes from an inverted index.  Documents are numbered
within blocks of bounded size.  For each pair, a block stores a compressed bitmap
of the documents that hold it: the bytes that aren't zero, with their places.
Further bitmaps, the planes, hold the binary digits of how often a document repeats
the pair.  Summed over blocks, the ones of the first bitmap count a pair's
documents.  The scores then return to the documents through the same bitmaps, so
no row per document and pair is ever shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlens.llm.byte_bpe import SPLIT_PATTERN, slices
from indexlens.llm.shipping import ship_package
from indexlens.session import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same byte-level tokenizer for another library, which reads any run of white space.
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: A block is closed at the first slice of texts that brings it to so many (document, pair) entries.
BLOCK_ENTRIES = 1 << 21
#: Characters of distinct words that a worker remembers.
REMEMBERED_CHARS = 1 << 22

_SLICE_CHARS = 1 << 19
_BLOCK_TEXTS = 1 << 20
_ROWS = 1 << 16
#: Groups with more links are expanded from distinct ids.
_SMALL_GROUP = 64
_PIECE_BITS = 15
_DOC_BITS = 24
_ENTRIES = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()),
    ("b", pa.int32()), ("plane", pa.int32()), ("ones", pa.int64()), ("bitmap", pa.list_(pa.int32()))])
_ENTRIES_DDL = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                "groups_sha256 string, a int, b int, plane int, ones long, bitmap array<int>")


class TokenizerPair:
    """Both tokenizers, and the length in bytes of each of their tokens."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken

        self._folder = folder
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        ids = range(self._pieces.get_piece_size())
        self.piece_bytes = [self._piece_bytes(i) for i in ids]
        self.b_sizes = np.array(list(map(len, self.piece_bytes)), np.int64)
        self._known: dict[str, bytes] = {}
        self._known_chars = 0
        # an id in decimal with the mark that follows it: within a side of a group, or at its end
        self.a_texts = np.array([f"{i}{mark}" for i in range(len(self.a_sizes)) for mark in ",|"], object)
        self.b_texts = np.array([f"{i}{mark}" for i in ids for mark in ",;"], object)

    def _piece_bytes(self, piece: int) -> bytes:
        if self._pieces.is_control(piece) or self._pieces.is_unknown(piece):
            return b""
        text = self._pieces.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self._pieces.is_byte(piece) else text.replace("▁", " ").encode()

    @cached_property
    def _any_white_space(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self._folder, BYTE_FILE))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_a(self, text: str) -> np.ndarray:
        """Ids of a space and the text."""
        try:
            return self._bytes.encode_to_numpy(" " + text).astype(np.int64)
        except ValueError:  # the pattern needs too much stack on very long runs of white space
            return np.array(self._any_white_space.encode(" " + text, add_special_tokens=False).ids, np.int64)

    def encode_b(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text; None where their bytes aren't those of a space and the text.

        No piece has a space after another character, so a text's ids are those of
        its words with the spaces before them, and each distinct one is encoded once.
        """
        words = [_words(text) for text in texts]
        known = self._known
        new = list(set().union(*words).difference(known))
        if self._known_chars > REMEMBERED_CHARS:
            known.clear()
            self._known_chars = 0
            new = list(set().union(*words))
        self._known_chars += sum(map(len, new)) + 32 * len(new)
        for word, ids in zip(new, self._pieces.encode(new, num_threads=1)):
            same = b"".join([self.piece_bytes[i] for i in ids]) == b" " + word.encode()
            known[word] = np.array(ids if same else [-1], np.int32).tobytes()
        found = [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32).astype(np.int64) for own in words]
        return [None if len(ids) == 0 or ids.min() < 0 else ids for ids in found]


def _words(text: str) -> list[str]:
    """A text's words with all but one of the spaces before each; spaces at the end go with the last."""
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ")
    return [x[1:] for x in re.findall(r" *[^ ]+(?: +\Z)?| +\Z", " " + text)]


@cache
def load_pair(folder: str) -> TokenizerPair:
    return TokenizerPair(folder)


class Alignment:
    """Groups and links of several texts, from the ids of their tokens on both sides."""

    def __init__(self, pair: TokenizerPair, a: list[np.ndarray], b: list[np.ndarray]) -> None:
        self._pair = pair
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        none = [np.zeros(0, np.int64)]
        self.a, self.b = np.concatenate(none + a), np.concatenate(none + b)
        a_ends, b_ends = np.cumsum(pair.a_sizes[self.a]), np.cumsum(pair.b_sizes[self.b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        # whether a token ends its group, and the group's number
        self._a_last, self._b_last = ends[1, a_ends], ends[0, b_ends]
        self._a_group = np.cumsum(self._a_last) - self._a_last
        self._b_group = np.cumsum(self._b_last) - self._b_last
        groups = int(self._a_last.sum())
        self._a_in, self._b_in = np.bincount(self._a_group, minlength=groups), np.bincount(self._b_group, minlength=groups)
        self.text_of = np.repeat(np.arange(len(a)), self.n_a)[np.flatnonzero(self._a_last)]
        self.n_groups = np.bincount(self.text_of, minlength=len(a))
        links = np.concatenate([[0], np.cumsum(self._a_in * self._b_in)])
        self.n_links = np.diff(links[np.concatenate([[0], np.cumsum(self.n_groups)])])

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_before, b_before = np.cumsum(self._a_in), np.cumsum(self._b_in) - self._b_in
        written = np.empty(len(self.a) + len(self.b), object)
        written[np.arange(len(self.a)) + b_before[self._a_group]] = self._pair.a_texts[2 * self.a + self._a_last]
        written[np.arange(len(self.b)) + a_before[self._b_group]] = self._pair.b_texts[2 * self.b + self._b_last]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return [hashlib.sha256("".join(written[start:end].tolist())[:-1].encode()).hexdigest()
                for start, end in zip([0, *ends], ends)]

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (a, b, text) as one number each, and how often the text has that link."""
        links = self._a_in * self._b_in
        small = np.flatnonzero(links <= _SMALL_GROUP)
        a_first, b_first = np.cumsum(self._a_in) - self._a_in, np.cumsum(self._b_in) - self._b_in
        group = np.repeat(small, links[small])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        a = self.a[a_first[group] + nth // self._b_in[group]]
        b = self.b[b_first[group] + nth % self._b_in[group]]
        keys, times = np.unique(self._key(a, b, self.text_of[group]), return_counts=True)
        large = np.flatnonzero(links > _SMALL_GROUP)
        if not len(large):
            return keys, times
        keys_all, times_all = [keys], [times]
        for g in large.tolist():
            ids_a, times_a = np.unique(self.a[a_first[g]:a_first[g] + self._a_in[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[b_first[g]:b_first[g] + self._b_in[g]], return_counts=True)
            keys_all.append(self._key(ids_a[:, None], ids_b[None, :], self.text_of[g]).ravel())
            times_all.append((times_a[:, None] * times_b[None, :]).ravel())
        keys, which = np.unique(np.concatenate(keys_all), return_inverse=True)
        summed = np.zeros(len(keys), np.int64)
        np.add.at(summed, which, np.concatenate(times_all))
        return keys, summed

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray, text: np.ndarray) -> np.ndarray:
        return ((a << _PIECE_BITS | b) << _DOC_BITS) | text


def bitmaps(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compressed bitmaps of sorted (a, b, text) numbers.

    Returns the pairs, the number of ones of each pair, the bounds of its bytes, and
    all bytes: the place of a byte in the upper 24 bits, its value in the lower 8.
    """
    cells = keys >> 3
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.bitwise_or.reduceat(np.left_shift(1, keys & 7), first)
    places = cells[first] & ((1 << (_DOC_BITS - 3)) - 1)
    pairs = cells[first] >> (_DOC_BITS - 3)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ones = np.add.reduceat(np.bitwise_count(values).astype(np.int64), starts)
    return pairs[starts], ones, np.append(starts, len(pairs)), (places << 8 | values).astype(np.int32)


def members(stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ones of stored bitmap bytes, and the byte that each comes from."""
    byte, bit = np.nonzero((stored[:, None] >> np.arange(8)) & 1)
    return (stored[byte] >> 8) * 8 + bit, byte


def _filled(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(rows, field.type)) for field in _ENTRIES],
                                      schema=_ENTRIES)


def _planes(keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Plane 0 with all keys; plane k with those whose times - 1 have the binary digit k - 1."""
    more, plane = times - 1, 1
    if len(keys):
        yield 0, keys
    while more.any():
        yield plane, keys[(more & 1) == 1]
        more, plane = more >> 1, plane + 1


def _postings(block: int, keys: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per pair and plane of a block."""
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    for plane, held in _planes(every[order], np.concatenate(times)[order]):
        if not len(held):
            continue
        pairs, ones, bounds, stored = bitmaps(held)
        for at in range(0, len(pairs), _ROWS):
            own, low = pairs[at:at + _ROWS], bounds[at:at + _ROWS + 1]
            yield _filled(
                len(own), block=pa.array(np.full(len(own), block)), plane=pa.array(np.full(len(own), plane, np.int32)),
                a=pa.array((own >> _PIECE_BITS).astype(np.int32)),
                b=pa.array((own & ((1 << _PIECE_BITS) - 1)).astype(np.int32)), ones=pa.array(ones[at:at + _ROWS]),
                bitmap=pa.ListArray.from_arrays(pa.array((low - low[0]).astype(np.int32)), pa.array(stored[low[0]:low[-1]])))


def _index(docs: DataFrame, folder: str) -> DataFrame:
    """Rows of documents (``a`` is null) and rows of postings, from one pass over the texts."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(folder)
        block, place, size = TaskContext.get().partitionId() << 32, 0, 0
        keys: list[np.ndarray] = []
        times: list[np.ndarray] = []
        none = np.zeros(0, np.int64)
        for batch in batches:
            at = 0
            for run in slices([x or "" for x in batch.column(1).to_pylist()], _SLICE_CHARS):
                b = pair.encode_b(run)
                a = [none if found is None else pair.encode_a(text) for text, found in zip(run, b)]
                aligned = Alignment(pair, a, [none if found is None else found for found in b])
                yield _filled(
                    len(run), block=pa.array(np.full(len(run), block)),
                    place=pa.array(np.arange(place, place + len(run), dtype=np.int32)),
                    doc_id=batch.column(0).slice(at, len(run)), n_a=pa.array(aligned.n_a), n_b=pa.array(aligned.n_b),
                    n_groups=pa.array(aligned.n_groups), n_links=pa.array(aligned.n_links),
                    groups_sha256=pa.array([x if n else "" for x, n in zip(aligned.digests(), aligned.n_a.tolist())]))
                found, often = aligned.entries()
                keys.append(found + place)
                times.append(often)
                at, place, size = at + len(run), place + len(run), size + len(found)
                if size >= BLOCK_ENTRIES or place >= _BLOCK_TEXTS:
                    yield from _postings(block, keys, times)
                    block, place, size, keys, times = block + 1, 0, 0, [], []
        if keys:
            yield from _postings(block, keys, times)

    return docs.mapInArrow(build, _ENTRIES_DDL)


def pair_counts(postings: DataFrame) -> DataFrame:
    """(a, b, count, best): documents of each pair, and whether no pair of its A id has more."""
    counts = postings.where("plane = 0").groupBy("a", "b").agg(F.sum("ones").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the scores of rows (block, plane, count, best, bitmap) by document; rows of a block are adjacent."""
    block, sums = None, [np.zeros(0, np.int64)] * 2

    def total() -> pa.RecordBatch:
        held = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held), block or 0)), pa.array(held.astype(np.int32)), pa.array(sums[0][held]),
             pa.array(sums[1][held])], names=["block", "place", "count_sum", "n_best"])

    for batch in batches:
        blocks, weights = batch.column(0).to_numpy(), np.left_shift(1, np.maximum(batch.column(1).to_numpy() - 1, 0)).astype(np.int64)
        scores = batch.column(2).to_numpy() * weights, batch.column(3).to_numpy(zero_copy_only=False) * weights
        sizes = batch.column(4).value_lengths().to_numpy()
        stored, row_of = batch.column(4).flatten().to_numpy(), np.repeat(np.arange(len(blocks)), sizes)
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if blocks[start] != block:
                if block is not None:
                    yield total()
                block, sums = int(blocks[start]), [np.zeros(0, np.int64)] * 2
            low, high = np.searchsorted(row_of, [start, end])
            places, byte = members(stored[low:high])
            rows = row_of[low:high][byte]
            size = max(len(sums[0]), int(places.max()) + 1)
            sums = [np.bincount(places, score[rows], size).astype(np.int64) + np.pad(own, (0, size - len(own)))
                    for own, score in zip(sums, scores)]
    if block is not None:
        yield total()


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Align both tokenizers on every text and score its links.

    Returns one row per document: ``id_col``; ``n_a`` and ``n_b``, tokens of either
    side; ``n_groups``; ``n_links``; ``n_best``, links whose pair of ids is in as
    many documents as any pair of the same A id; ``count_sum``, over the links, of
    the documents that hold each one's pair; and ``groups_sha256``.

    A null or empty text has no tokens, nor has one that the piece tokenizer can't
    give back byte by byte: its counts are 0 and the digest is empty.  Repeated or
    null ids are kept as rows of their own; other columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = materialize(_index(texts, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    postings = index.where("a IS NOT NULL")
    sums = (postings.join(pair_counts(postings), ["a", "b"])
            .select("block", "plane", "count", "best", "bitmap")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_return_scores, "block long, place int, count_sum long, n_best long"))
    zero = F.lit(0).cast("long")
    return index.where("a IS NULL").join(sums, ["block", "place"], "left").select(
        F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of every document."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
