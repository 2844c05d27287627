"""Byte-level BPE encoding and decoding of documents.

Texts are split into pre-tokens and each is encoded by merge ranks, as the
tiktoken library does.  There are two tiers.  A minimal perfect hash over the
vocabulary resolves, for all pre-tokens of a batch at once, those that are whole
tokens.  Each distinct other one is merged with a heap over its linked bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.hashing import SpanHasher, mix
from indexlens.llm.shipping import ship_package

#: How texts are split before merging: the pattern that the ranks were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Memory of a worker for encoded pre-tokens.
REMEMBERED_BYTES = 1 << 27

#: Memory of a remembered pre-token besides its own text and ids.
_ENTRY_BYTES = 200
_SLICE_CHARS = 1 << 19


class PerfectHash:
    """Minimal perfect hash of 64-bit keys: every key has a slot of its own in 0 to n - 1.

    Keys are dealt into buckets.  For each bucket, largest first, a seed is
    searched that sends its keys to free slots.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.size = len(keys)
        self._buckets = max(1, self.size // 4)
        self._seeds = np.zeros(self._buckets, np.uint64)
        self.keys = np.zeros(self.size, np.uint64)
        free = np.ones(self.size, bool)
        order = np.argsort(keys % np.uint64(self._buckets), kind="stable")
        groups = np.split(keys[order], np.cumsum(np.bincount(
            (keys % np.uint64(self._buckets)).astype(np.int64), minlength=self._buckets))[:-1])
        for bucket in sorted(range(self._buckets), key=lambda b: -len(groups[b])):
            group = groups[bucket]
            if not len(group):
                break
            seeds = np.arange(1, 65, dtype=np.uint64)
            while True:
                slots = self._slots(group[None, :], seeds[:, None])
                ok = free[slots].all(1)
                if len(group) > 1:
                    ok &= (np.diff(np.sort(slots, 1), axis=1) > 0).all(1)
                if ok.any():
                    break
                seeds = np.arange(seeds[-1] + 1, seeds[-1] + 1 + min(2 * len(seeds), 1 << 16), dtype=np.uint64)
            found = int(np.argmax(ok))
            self._seeds[bucket] = seeds[found]
            free[slots[found]] = False
            self.keys[slots[found]] = group

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 for keys that aren't in the table."""
        slots = self._slots(keys, self._seeds[(keys % np.uint64(self._buckets)).astype(np.int64)])
        return np.where(self.keys[slots] == keys, slots, -1)


class ByteBpe:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN)
        self._hasher = SpanHasher()
        tokens = list(self.ranks)
        ends = np.cumsum([len(token) for token in tokens])
        hashes = self._hash(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        self._whole = PerfectHash(hashes)
        ids = np.zeros(len(tokens), "<u4")
        ids[self._whole.find(hashes)] = list(self.ranks.values())
        self._packed = [x.tobytes() for x in ids]
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hasher.spans(self._hasher.sums(data), starts, ends)

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked, then leftmost pair until no pair has a rank; packed ids."""
        ranks, size = self.ranks, len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        ends = after[:]
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if middle >= size or not middle or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, 0
            if end < size:
                before[end] = i
                if (rank := ranks.get(piece[i:ends[end]])) is not None:
                    heapq.heappush(heap, (rank, i, ends[end]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, pieces: set[str]) -> None:
        """Find the ids of pre-tokens that aren't remembered: whole tokens all at once, others by merging."""
        new = list(pieces.difference(self._known))
        if self._known_bytes > REMEMBERED_BYTES:
            self._known.clear()
            self._known_bytes, new = 0, list(pieces)
        data = [piece.encode("utf-8", "replace") for piece in new]
        if not data:
            return
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
        hashes = self._hash(np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        for piece, own, slot in zip(new, data, self._whole.find(hashes).tolist()):
            self._known[piece] = found = self._packed[slot] if slot >= 0 else self._merge(own)
            self._known_bytes += _ENTRY_BYTES + 2 * len(own) + len(found)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        pieces = [self._split.findall(text) for text in texts]
        self._learn(set().union(*pieces))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, own)), "<u4") for own in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def load_bpe(ranks_path: str) -> ByteBpe:
    return ByteBpe(ranks_path)


def slices(texts: list[str], most_chars: int = _SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of texts with about so many characters, or a single longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token ids of a text column as an array of ints.

    A null text counts as empty and gives an empty array.  A column named
    ``ids_col`` is replaced.  ``tokenizer_dir`` holds the rank file and defaults
    to the environment variable TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = [x for run in slices(texts.to_pylist()) for x in load_bpe(path).encode_batch(run)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))

    tokens = F.arrow_udf(encode, "array<int>")
    return docs.withColumn(ids_col, tokens(F.coalesce(F.col(text_col), F.lit(""))))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return counts and digests of both."""
    ship_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bpe, rows = load_bpe(path), []
            for run in slices([text or "" for text in batch.column(1).to_pylist()]):
                rows += [(len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                         for ids in bpe.encode_batch(run)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.string(), pa.string())))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
