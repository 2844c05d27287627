"""Personal data in texts, and the terms that would reveal it after its removal.

Addresses, card and phone numbers have known forms.  Masking them isn't enough if
the words around them point to the same person.  How much a term reveals is measured
in bits over the whole corpus.  An entity's information is the less, the more documents
name it.  What a term leaves of it is the less, the more of the term's documents show
the two together.  A term that takes away at least the share ``REVEALED`` is

* removed if it leaves less than ``REMOVE_BITS``,
* replaced by what kind of term it is if it leaves less than ``GENERALISE_BITS``.

Both happen in all places of the documents that name the entity.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package
from indexlens.session import materialize

#: Kinds in the order in which spans with an equal start are listed.  The last two are terms.
KINDS = ("email", "ip", "card", "phone", "general", "removed")
#: Terms on either side of an entity that count as occurring with it.
CONTEXT_TERMS = 10
#: Documents that must show a term with an entity before it counts as revealing.
MIN_DOCUMENTS = 3
#: Uncertainty about the entity, in bits, below which a term is removed or generalised.
REMOVE_BITS, GENERALISE_BITS = 1.0, 3.0
#: Share of an entity's information that a revealing term takes away.
REVEALED = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match that starts within a number would also start at its first digit
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_TERM = re.compile(r"\w+")

#: Distinct terms counted before they are passed on.
_COUNTED = 1 << 18
_SPAN = "array<struct<start: int, kind: int, end: int>>"
_ROWS = pa.schema([
    ("row", pa.int64()), ("id", pa.int64()), ("text", pa.string()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
    ("near", pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string())]))), ("term", pa.string()), ("n", pa.int64())])
_ROWS_DDL = f"row long, id long, text string, spans {_SPAN}, near array<struct<entity: long, term: string>>, term string, n long"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """(start, kind, end) of addresses and numbers, in code points, the end exclusive."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _terms_outside(text: str, spans: list[Span]) -> list[tuple[int, int, str]]:
    """(start, end, folded term) of the terms that don't touch a span."""
    found, ahead, reach = [], 0, 0
    for m in _TERM.finditer(text):
        while ahead < len(spans) and spans[ahead][0] < m.end():
            reach = max(reach, spans[ahead][2])
            ahead += 1
        if m.start() >= reach:
            found.append((m.start(), m.end(), m[0].lower()))
    return found


def _near(text: str, spans: list[Span]) -> list[dict]:
    """Distinct pairs of an entity and a term close to it."""
    terms = _terms_outside(text, spans)
    starts = [x[0] for x in terms]
    pairs = set()
    for start, kind, end in spans:
        value = text[start:end].lower() if kind < 2 else _NOT_DIGITS.sub("", text[start:end])
        entity = int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "big", signed=True)
        at = bisect_left(starts, start)
        pairs.update((entity, term) for _, _, term in terms[max(0, at - CONTEXT_TERMS):at + CONTEXT_TERMS])
    return [{"entity": entity, "term": term} for entity, term in sorted(pairs)]


def _filled(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(rows, field.type)) for field in _ROWS], schema=_ROWS)


def _scan(docs: DataFrame, keep_texts: bool) -> DataFrame:
    """Rows of documents, with the terms near their entities, and rows that count documents by term."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, counts = TaskContext.get().partitionId() << 33, Counter()

        def counted() -> pa.RecordBatch:
            return _filled(len(counts), term=pa.array(list(counts), pa.string()), n=pa.array(list(counts.values()), pa.int64()))

        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            spans = [known_forms(text) for text in texts]
            yield _filled(
                len(texts), row=pa.array(range(row, row + len(texts)), pa.int64()), id=batch.column(0),
                text=pa.array([text if found or keep_texts else None for text, found in zip(texts, spans)], pa.string()),
                spans=_span_array(spans), near=pa.array([_near(*x) if x[1] else [] for x in zip(texts, spans)],
                                                        _ROWS.field("near").type))
            row += len(texts)
            for text in texts:
                counts.update({term.lower() for term in set(_TERM.findall(text))})
                if len(counts) > _COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.mapInArrow(scan, _ROWS_DDL)


def _span_array(spans: list[list[Span]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": kind, "end": b} for a, kind, b in own] for own in spans], _ROWS.field("spans").type)


def revealing_terms(near: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """(entity, term, removed): terms that leave little uncertainty about an entity.

    ``near`` has a row per document, entity and term near it (columns ``row``, ``entity``
    and ``term``); ``counts`` the documents of each ``term`` in parts ``n``.
    """
    together = near.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= MIN_DOCUMENTS)
    totals = counts.join(together.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    left = F.log2(F.col("n") / F.col("together"))
    known = near.select("row", "entity").distinct().groupBy("entity").agg(
        F.log2(documents / F.count("*")).alias("information"))
    return (together.join(totals, "term").join(known, "entity")
            .where((left < GENERALISE_BITS) & (left <= (1 - REVEALED) * F.col("information")))
            .select("entity", "term", (left < REMOVE_BITS).alias("removed")))


def _rewritten(text: str, spans: list[Span]) -> str:
    """The text with entities masked, revealing terms removed and others generalised."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start < at:
            at = max(at, end)
            continue
        parts.append(text[at:start])
        term = text[start:end]
        parts.append("" if kind == 5 else f"[{KINDS[kind]}]" if kind < 4 else
                     "[number]" if term.isdigit() else "[name]" if term[:1].isupper() else "[term]")
        at = end
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sanitised: bool = False) -> DataFrame:
    """Spans of personal data and of terms that reveal it.

    Returns one row per document: ``id_col`` and ``spans``, an array of (start, kind,
    end).  Positions are code points, the end is exclusive, and ``kind`` is an index
    into ``KINDS``.  With ``sanitised`` the column ``text`` holds the text with entities
    masked and revealing terms generalised or removed.

    A null text counts as empty.  Null or repeated ids are kept as rows of their own,
    and other columns are ignored.  Texts without known forms have no spans.
    """
    ship_package(docs.sparkSession)
    scanned = materialize(_scan(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), sanitised))
    own = scanned.where("row IS NOT NULL")
    near = own.select("row", F.explode("near").alias("pair")).select("row", "pair.entity", "pair.term")
    revealing = materialize(revealing_terms(near, scanned.where("term IS NOT NULL").select("term", "n"),
                                            own.count()))
    # at most the terms near a document's own entities
    per_row = (near.join(revealing, ["entity", "term"]).groupBy("row", "term").agg(F.max("removed").alias("removed"))
               .groupBy("row").agg(F.collect_list(F.struct("term", "removed")).alias("terms")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], batch.column(1).to_pylist()
            for text, found, terms in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                all_spans = [(x["start"], x["kind"], x["end"]) for x in found]
                if terms:
                    kinds = {x["term"]: 5 if x["removed"] else 4 for x in terms}
                    all_spans += [(a, kinds[term], b) for a, b, term in _terms_outside(text, all_spans) if term in kinds]
                spans.append(sorted(all_spans))
            rewritten = [_rewritten(text, own) if sanitised else None for text, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _span_array(spans), pa.array(rewritten, pa.string())],
                                             names=["id", "spans", "text"])

    text = F.col("text") if sanitised else F.when(F.col("terms").isNotNull(), F.col("text"))
    placed = own.join(per_row, "row", "left").select("id", text.alias("text"), "spans", "terms").mapInArrow(
        place, f"id long, spans {_SPAN}, text string")
    return placed.select(F.col("id").alias(id_col), "spans", *["text"] * sanitised)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    # a second parameter of the function would be the position in the array
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [_count(kind).alias(f"n_{KINDS[kind]}") for kind in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda x: x["kind"] < 4)), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
