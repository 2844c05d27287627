"""Token ids in patched frame-of-reference blocks.

Documents are encoded in ascending order of their ids and stored as a Parquet
folder.  Each row is a shard: a run of whole documents with their token counts,
the packed blocks of their ids, and the byte at which each block starts.  Spark
commits and reads the folder on any file system.

A block holds up to ``BLOCK`` ids.  Its smallest id is subtracted, and the rest
are packed at the bit width that fits ``FITTING`` per cent of them.  The upper
bits of the others, the outliers, follow in an exception list.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package
from indexlens.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK = 1024
FITTING = 90
#: A shard is closed at the first document that brings it to so many ids.
SHARD_IDS = 1 << 18
#: Distinct words that a worker remembers.
REMEMBERED = 1 << 20

#: Mark of the vocabulary for a token that ends a word.
WORD_END = "</w>"
#: Texts of white space, Latin letters without combining marks, digits and usual punctuation.
COMMON = re.compile("[\t\n\r\x20-\x7e\xa0-\u017f\u2010-\u2027\u20ac]*+")
#: The tokenizer's split pattern for these characters in lower case, of which the first class has the letters.
WORD = re.compile("[a-zªµºß-öø-ſ]+|'(?:[stmd]|re|ve|ll)|[0-9²³¹¼½¾]|[^\\sa-zªµºß-öø-ſ0-9²³¹¼½¾]+")

_HEADER = struct.Struct("<IHHB")
_SHARD = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                    ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())])
_SHARD_DDL = ("part long, shard long, doc_ids array<long>, lengths array<long>, n_ids long, "
              "block_starts array<long>, blocks binary")


def pack_block(ids: np.ndarray) -> bytes:
    """Pack 1 to ``BLOCK`` unsigned 32-bit ids."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint32)
    width = int(np.partition(rest, k := (len(rest) - 1) * FITTING // 100)[k]).bit_length()
    upper = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    outliers = np.flatnonzero(upper)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return b"".join([_HEADER.pack(least, len(ids), len(outliers), width), np.packbits(bits.astype(np.uint8)).tobytes(),
                     outliers.astype("<u2").tobytes(), upper[outliers].astype("<u4").tobytes()])


def unpack_block(data: memoryview) -> np.ndarray:
    """Ids of the block that ``data`` starts with."""
    least, count, outliers, width = _HEADER.unpack_from(data)
    at = _HEADER.size
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width).reshape(count, width)
    ids = (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)
    at += size
    places = np.frombuffer(data, "<u2", outliers, at)
    if outliers:
        ids[places] |= np.frombuffer(data, "<u4", outliers, at + 2 * outliers) << np.uint32(width)
    return ids + np.uint32(least)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class WordEncoder:
    """Document encoder with the ids of the tokenizer file.

    Texts of common characters, which the tokenizer's normalizer only puts in lower
    case, are cut into words here.  The merges run in a byte-level encoder that reads
    the vocabulary's mark for a word's end as a zero byte.  Other texts go to the
    tokenizer itself, which is asked for each distinct word once.  It drops white
    space and never joins characters across it, so a text's ids are those of its
    words in a row.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        byte_of, ranks = _byte_of(), {}
        # Merges are numbered in their order, so an id is also a rank.
        for token, rank in self._tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix(WORD_END)
            ranks[bytes(map(byte_of.__getitem__, word)) + b"\0" * (word != token)] = rank
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text with the end id after them."""
        if COMMON.fullmatch(text) and not any(token in text for token in self._special):
            words = WORD.findall(text.lower())
            ids = self._merges.encode_to_numpy("\0".join([*words, ""])) if words else np.zeros(0, np.uint32)
            return np.append(ids, np.uint32(END_ID))
        words = text.replace("\n", " ").split(" ")
        known = self._known
        new = list(set(words).difference(known))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set(words))
        for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = struct.pack(f"<{len(found)}I", *found.ids)
        return np.frombuffer(b"".join([*map(known.__getitem__, words), struct.pack("<I", END_ID)]), np.uint32)


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _shard_row(shard: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    blocks = [pack_block(flat[at:at + BLOCK]) for at in range(0, len(flat), BLOCK)]
    row = {"part": TaskContext.get().partitionId(), "shard": shard, "doc_ids": doc_ids, "lengths": [len(x) for x in ids],
           "n_ids": len(flat), "block_starts": np.cumsum([0] + [len(x) for x in blocks[:-1]]).tolist(),
           "blocks": b"".join(blocks)}
    return pa.RecordBatch.from_pylist([row], schema=_SHARD)


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None) -> None:
    """Encode a text column and store the ids at ``path``, which must not exist.

    A null text counts as empty; every document gets the end id.  Rows with an
    equal id are stored next to each other.
    """
    ship_package(docs.sparkSession)
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, doc_ids, ids, size = 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(_encoder(tokenizer).encode(text.as_py() or ""))
                size += len(ids[-1])
                if size >= SHARD_IDS:
                    yield _shard_row(shard, doc_ids, ids)
                    shard, doc_ids, ids, size = shard + 1, [], [], 0
        if doc_ids:
            yield _shard_row(shard, doc_ids, ids)

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _SHARD_DDL).write.parquet(path))


def shard_ids(blocks: bytes, block_starts: list[int]) -> np.ndarray:
    """All ids of a shard.  A block can be read alone from its start."""
    view = memoryview(blocks)
    return np.concatenate([unpack_block(view[at:]) for at in block_starts])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with its place and checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own,
    and ``ids_crc32`` is the checksum of those as little-endian 32-bit integers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                ends = np.cumsum(row["lengths"])
                docs = np.split(shard_ids(row["blocks"], row["block_starts"]), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), row["part"])), pa.array(np.full(len(docs), row["shard"])),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()),
                     pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in docs], pa.int64())],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("earlier"))
    within = shards.select("part", "shard", (F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")).alias("inner"))
    offsets = within.join(before, "part").select("part", "shard", (F.col("earlier") + F.col("inner")).alias("before"))
    # Shards are read before the join, which then moves a few numbers per document and no packed ids.
    docs = shards.select("part", "shard", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        read, "part long, shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of every document and return the index read from the files."""
    path = new_work_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_token_index(spark, path)
