"""Secrets in texts: known forms, and strings that look randomly generated.

Known forms are assignments to a password-like name, access keys and long
hexadecimal numbers.  Other long strings go through a battery of randomness
tests for the encoding that their characters suggest:

* chi-squared: are the characters spread evenly over the alphabet?
* runs: do letters and digits, or cases, alternate as often as in random text?
* serial correlation: do neighbouring characters depend on each other?

A string must pass for random, and it must be unlikely that ordinary text looks
so even.  The second probability is held against a false-discovery limit within
each class of lengths, over all strings of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package
from indexlens.session import materialize

#: Kinds in the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Shortest match of each form; of an assignment, shortest value.
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 8, 16, 32
HEX = re.compile(r"[0-9a-f]{%d,}" % MIN_HEX)

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: A word, a run of capitals or a number: never a candidate.
PLAIN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|(.)\1*")
#: A string that fails a randomness test at this level isn't random.
RANDOM_LEVEL = 0.001
#: Share of false discoveries allowed among the strings reported as random.
FALSE_DISCOVERIES = 0.001
#: Chance that two characters of ordinary text are equal, and that neighbours differ in class.
TEXT_COLLISION, TEXT_CHANGES = 0.065, 0.15

_FOUND = "id long, found array<struct<start: int, kind: int, end: int, bits: int>>"
_FOUND_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("bits", pa.int32())]))


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _char_class(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def randomness_bits(value: str) -> int:
    """How unlikely ordinary text is to look as random as ``value``, as -log2 of a probability.

    0 if the string fails a test of randomness.
    """
    size = len(value)
    lower = value.lower()
    alphabet = 16 if set(lower) <= set("0123456789abcdef") else 36 if value in (lower, value.upper()) else 62
    equal = sum(n * (n - 1) for n in Counter(value).values()) / (size * (size - 1))
    # Chi-squared for evenness is a linear function of the share of equal pairs.
    spread = math.sqrt(2 / alphabet / (size * (size - 1)))
    classes = [_char_class(x) for x in value]
    changes = sum(a != b for a, b in zip(classes, classes[1:])) / (size - 1)
    sizes = {16: (10, 6), 36: (10, 26), 62: (10, 26, 26)}[alphabet]
    expected = 1 - sum((n / alphabet) ** 2 for n in sizes)
    codes = [ord(x) for x in value]
    mean = sum(codes) / size
    variance = sum((x - mean) ** 2 for x in codes) or 1
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / variance
    random = min(_upper_tail((equal - 1 / alphabet) / spread),
                 2 * _upper_tail(abs(changes - expected) / math.sqrt(expected * (1 - expected) / (size - 1))),
                 2 * _upper_tail(abs(serial) * math.sqrt(size)))
    if random < RANDOM_LEVEL:
        return 0
    even = (TEXT_COLLISION - equal) / math.sqrt(2 * TEXT_COLLISION / (size * (size - 1)))
    mixed = (changes - TEXT_CHANGES) / math.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) / (size - 1))
    return max(0, int(-math.log2(max(_upper_tail((even + mixed) / math.sqrt(2)), 1e-300))))


def scan(text: str) -> list[dict[str, int]]:
    """Spans of known forms, and the candidates for random strings outside them."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found = [{"start": a, "kind": kind, "end": b, "bits": -1} for a, kind, b in spans]
    by_end = sorted((b, a) for a, _, b in spans)
    # Of the spans that end after a place, the first to start.
    first_start = list(accumulate((a for _, a in reversed(by_end)), min))[::-1]
    passed = 0
    for m in CANDIDATE.finditer(text):
        while passed < len(by_end) and by_end[passed][0] <= m.start():
            passed += 1
        if not PLAIN.fullmatch(m[0]) and (passed == len(by_end) or m.end() <= first_start[passed]):
            found.append({"start": m.start(), "kind": 3, "end": m.end(), "bits": randomness_bits(m[0])})
    return sorted(found, key=lambda x: (x["start"], x["kind"]))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [scan(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FOUND_TYPE)], names=["id", "found"])


def _length_class(span: Column) -> Column:
    return F.floor(F.log2(span["end"] - span["start"])).cast("int")


def _least_bits(found: DataFrame) -> dict[int, int]:
    """By class of lengths, the least bits that keep false discoveries within the limit.

    The counts that reach the driver have at most 31 classes times 1,000 values.
    """
    span = F.explode(F.filter("found", lambda x: x["kind"] == 3)).alias("span")
    counts = found.select(span).groupBy(_length_class(F.col("span")).alias("size"), "span.bits").count().collect()
    limits = {}
    for size in {row["size"] for row in counts}:
        own = {row["bits"]: row["count"] for row in counts if row["size"] == size}
        total = sum(own.values())
        fitting = [bits for bits in own if bits > 0 and total * 2.0 ** -bits <= FALSE_DISCOVERIES * sum(
            n for other, n in own.items() if other >= bits)]
        if fitting:
            limits[size] = min(fitting)
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets: ``id_col`` and ``spans``, an array of (start, kind, end).

    Positions are code points; the end is exclusive; ``kind`` is an index into
    ``KINDS``.  A null text counts as empty.  Every row gives one row.
    """
    ship_package(docs.sparkSession)
    found = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                        .mapInArrow(_scan_batches, _FOUND))
    limits = _least_bits(found)
    least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def stays(span: Column) -> Column:
        known = span["kind"] < 3
        return known if least is None else known | F.coalesce(span["bits"] >= least[_length_class(span)], F.lit(False))

    return found.select(F.col("id").alias(id_col), F.transform(F.filter("found", stays), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    # a second parameter of the function would be the position in the array
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    spans = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [_count(kind).alias(f"n_{KINDS[kind]}") for kind in range(3)]
    return spans.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda x: x["kind"] < 3)), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
