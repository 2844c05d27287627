"""Token counts that follow edits without encoding a whole text again.

A text is cut where white space begins, which is always the edge of a pre-token,
into segments whose token counts and lengths lie in a tree of sums.  An edit
re-encodes the segments that it touches, and neighbours until both edges are
safe again, and updates the sums above them.  The segments can be stored with the
edited texts, so that later edits don't need the rest of a text encoded either.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN
from indexlens.llm.quality_rules import failed_line
from indexlens.llm.shipping import ship_package

#: Characters from which a segment ends at the next white space.
SEGMENT_CHARS = 256

#: White space to the tokenizer; Python's own has four separators more.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

#: Characters of white space in a row that count as a very long run.
LONG_RUN = 1000

_RUN = re.compile(f"[{SPACES}]{{{LONG_RUN},}}+")
_BREAK = re.compile(f"(?<=[^{SPACES}])[{SPACES}]")
_EDITS = "array<struct<start: int, end: int, text: string>>"
_SEGMENTS = "array<struct<chars: int, tokens: int>>"
_SEGMENTS_TYPE = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))


@cache
def load_encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _unsplit(encoding):
    """The same merges for a text that is a single pre-token."""
    import tiktoken

    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, encoding) -> int:
    """Tokens of a text.

    The split pattern can't read very long runs of white space.  Such a run is one
    pre-token, without its last character if more text follows.
    """
    if len(text) < LONG_RUN or not (runs := list(_RUN.finditer(text))):
        return len(encoding.encode_ordinary(text))
    total, at = 0, 0
    for run in runs:
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(_unsplit(encoding).encode_ordinary(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def _cuts(text: str) -> list[int]:
    """Bounds of the segments of a text."""
    cuts = [0]
    while found := _BREAK.search(text, cuts[-1] + SEGMENT_CHARS):
        cuts.append(found.start())
    return [*cuts, len(text)] if text else cuts


class CountTree:
    """Token count of one text that can be edited."""

    def __init__(self, text: str, encoding, segments: list[dict[str, int]] | None = None) -> None:
        """``segments`` are those of an earlier tree of the same text; without them all of it is encoded."""
        self._encoding = encoding
        self.encoded_chars = 0
        cuts = _cuts(text) if segments is None else [0, *accumulate(x["chars"] for x in segments)]
        if cuts[-1] != len(text):
            raise ValueError(f"the stored segments hold {cuts[-1]} characters and the text {len(text)}")
        self._segments = [text[a:b] for a, b in zip(cuts, cuts[1:])] or [""]
        self._size = 1 << (len(self._segments) - 1).bit_length()
        self._tokens, self._chars = [0] * (2 * self._size), [0] * (2 * self._size)
        for i, segment in enumerate(self._segments):
            self._tokens[self._size + i] = segments[i]["tokens"] if segments else self._count(segment)
            self._chars[self._size + i] = len(segment)
        for node in range(self._size - 1, 0, -1):
            self._add_up(node)

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return count_tokens(text, self._encoding)

    def _add_up(self, node: int) -> None:
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def segments(self) -> list[dict[str, int]]:
        """Characters and tokens of the segments with text."""
        leaves = range(self._size, self._size + len(self._segments))
        return [{"chars": self._chars[i], "tokens": self._tokens[i]} for i in leaves if self._chars[i]]

    @property
    def text(self) -> str:
        return "".join(self._segments)

    def _find(self, place: int) -> tuple[int, int]:
        """Segment that holds a position, or the last one with text, and the place within it."""
        node = 1
        place = min(place, max(0, self._chars[1] - 1)) if place >= self._chars[1] else place
        while node < self._size:
            node *= 2
            if place >= self._chars[node] and self._chars[node + 1]:
                place -= self._chars[node]
                node += 1
        return node - self._size, place

    def _neighbour(self, segment: int, step: int) -> int | None:
        """Nearest segment with text before or after."""
        segment += step
        while 0 <= segment < len(self._segments) and not self._segments[segment]:
            segment += step
        return segment if 0 <= segment < len(self._segments) else None

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace the code points from ``start`` up to ``end`` of the current text."""
        first, offset = self._find(start)
        last, _ = self._find(max(start, end - 1))
        region = "".join(self._segments[first:last + 1])
        offset += start - min(start, max(0, self._chars[1] - 1)) if start >= self._chars[1] else 0
        region = region[:offset] + text + region[offset + end - start:]
        while (before := self._neighbour(first, -1)) is not None and not (
                region and region[0] in SPACES and self._segments[before][-1] not in SPACES):
            first, region = before, self._segments[before] + region
        while (after := self._neighbour(last, 1)) is not None and (not region or region[-1] in SPACES):
            last, region = after, region + self._segments[after]
        changed = {first: region} | {i: "" for i in range(first + 1, last + 1) if self._segments[i]}
        for i, segment in changed.items():
            self._segments[i] = segment
            node = self._size + i
            self._tokens[node], self._chars[node] = self._count(segment), len(segment)
            while node > 1:
                node //= 2
                self._add_up(node)


def count_after_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits",
                      tokenizer_dir: str | None = None, segments_col: str | None = None,
                      keep_segments: bool = False) -> DataFrame:
    """Token counts of texts before and after edits.

    ``edits_col`` holds structs of ``start``, ``end`` and ``text`` in code points
    of the original text, ascending and apart from each other.  Returns
    ``id_col``, ``n_tokens_before``, ``n_edits``, ``n_tokens`` and
    ``recounted_chars``, the characters encoded for the edits.  Null texts count
    as empty and null edits as none.

    With ``keep_segments`` the edited ``text`` and its ``segments`` follow.  Store
    them, and pass the segments as ``segments_col`` with the next edits: then only
    the edited regions are encoded.  A text whose segments are null is encoded whole.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for text, edits, segments in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                tree = CountTree(text.as_py() or "", load_encoding(path), segments)
                before, encoded = tree.tokens, tree.encoded_chars
                for edit in reversed(edits or []):
                    tree.edit(edit["start"], edit["end"], edit["text"] or "")
                rows.append((before, len(edits or []), tree.tokens, tree.encoded_chars - encoded))
                if keep_segments:
                    kept.append((tree.text, tree.segments))
            columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(4)]
            if keep_segments:
                columns += [pa.array([text for text, _ in kept], pa.string()), pa.array([x for _, x in kept], _SEGMENTS_TYPE)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = [id_col, "n_tokens_before", "n_edits", "n_tokens", "recounted_chars"]
    schema = ", ".join(f"`{name}` long" for name in names)
    if keep_segments:
        names += ["text", "segments"]
        schema += f", text string, segments {_SEGMENTS}"
    segments = F.col(segments_col) if segments_col else F.lit(None)
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"),
                       F.col(edits_col).cast(_EDITS).alias("edits"), segments.cast(_SEGMENTS).alias("segments")).mapInArrow(
        count, schema)


def line_removals(text: str, failed: list[bool]) -> list[dict]:
    """Edits that remove the marked lines with the line breaks after them."""
    edits, at = [], 0
    for line, drop in zip(text.split("\n"), failed):
        end = min(at + len(line) + 1, len(text))
        if drop and end > at:
            edits.append({"start": at, "end": end, "text": ""})
        at = end
    return edits


def document_cleaned_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document before and after the removal of lines that fail the quality rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ship_package(spark)
    edit_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))

    def removals(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, failed in batches:
            yield pa.array([line_removals(text.as_py() or "", flags) if flags and any(flags) else []
                            for text, flags in zip(texts, failed.to_pylist())], edit_type)

    flags = F.transform(F.split("text", "\n"), failed_line)
    return count_after_edits(docs.withColumn("edits", F.arrow_udf(removals, _EDITS)("text", flags)))
