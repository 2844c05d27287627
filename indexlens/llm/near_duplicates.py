"""Near-duplicate documents by an inverted join over MinHash signatures.

A document's set holds its distinct 5-word shingles.  Two documents are linked
if their sets have a Jaccard similarity of at least 0.75.

1. Documents with equal sets form a class, which one of them stands for.
2. Every class is posted under each (coordinate, value) pair of its signature.
   Two sets of the wanted similarity agree in at least ``MIN_MATCHES`` of the
   ``COORDINATES`` (missed with a probability of about 1 in 20,000 at exactly
   0.75, and less above).  So it is enough to post a class under its rarest
   pairs, all but ``MIN_MATCHES - 1``: two classes that agree often enough meet
   there.  Pairs that no other class has are never posted.
3. Postings with the same members as another are skipped.
4. The members of a posting are compared on their full sets in blocks of bounded
   size.  A block alone returns a spanning forest of its links.  Two blocks return
   only links that join a group of one with a group of the other, so n near copies
   give about n rows in all and one more per pair of blocks.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.components import connected_components
from indexlens.llm.hashing import hash_words, mix
from indexlens.llm.shipping import ship_package
from indexlens.session import materialize

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
COORDINATES = 32
MIN_MATCHES = 14
#: Bounds of one block of a posting: documents, and shingles in all.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18

_SLICE = 256
_WORD_FACTORS = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_COORDINATE_FACTORS = mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_COORDINATE_MASKS = mix(np.arange(2001, 2001 + COORDINATES, dtype=np.uint64)).astype(np.uint32)
_SKETCH = "id long, n_shingles long, digest_a long, digest_b long, signature array<long>"


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A-Z are folded to lower case.  A text of fewer than five words has one
    shingle, the whole sequence; a text without words has none.
    """
    for at in range(0, len(texts), _SLICE):
        words = hash_words(texts[at:at + _SLICE])
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            hashes = words.hashes[first:last]
            size = min(len(hashes), SHINGLE_WORDS)
            if not size:
                yield hashes
                continue
            shingles = np.full(len(hashes) - size + 1, size, np.uint64)
            for k in range(size):
                shingles += hashes[k:len(hashes) - size + 1 + k] * _WORD_FACTORS[k]
            yield np.unique(mix(shingles))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of each coordinate's hash over each set (none empty)."""
    firsts = np.cumsum([0] + [len(x) for x in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((values ^ mask) * factor, firsts)
                     for mask, factor in zip(_COORDINATE_MASKS, _COORDINATE_FACTORS)], axis=1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, _SLICE):
            batch = whole.slice(at, _SLICE)
            sets = list(shingle_sets(batch.column(1).to_pylist()))
            digests = np.array([(len(x), x.sum(dtype=np.uint64).astype(np.int64),
                                 (x * (x >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64)) for x in sets])
            signatures = np.zeros((len(sets), COORDINATES), np.int64)
            filled = digests[:, 0] > 0
            if filled.any():
                signatures[filled] = _signatures([x for x in sets if len(x)])
            offsets = np.arange(0, signatures.size + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(digests[:, k]) for k in range(3)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures.ravel()))],
                names=["id", "n_shingles", "digest_a", "digest_b", "signature"])


def _postings(classes: DataFrame) -> DataFrame:
    """(posting, id, n_shingles): each class under its rarest shared coordinate values."""
    posted = classes.select("id", "n_shingles", F.posexplode("signature").alias("coordinate", "value"))
    posted = posted.select("id", "n_shingles", F.xxhash64("coordinate", "value").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    ranked = (posted.join(shared, "posting").groupBy("id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("members", "posting"))).alias("found"))
              .where(F.size("found") >= MIN_MATCHES))
    return ranked.select("id", "n_shingles", F.explode(
        F.slice("found", F.lit(1), F.size("found") - (MIN_MATCHES - 1))).alias("pair")).select(
            F.col("pair.posting").alias("posting"), "id", "n_shingles")


def _blocks(postings: DataFrame) -> DataFrame:
    """(posting, x, y, block, id): every class in each pair of blocks that it takes part in.

    A posting is dealt into as many blocks as keep each within the bounds.  Of
    several postings with the same members one is kept.
    """
    member = F.xxhash64("id")
    sized = (postings.groupBy("posting")
             .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
                  F.bit_xor(member).alias("members_a"), F.bit_xor(F.xxhash64(member)).alias("members_b"))
             .where("members > 1")
             .groupBy("members", "shingles", "members_a", "members_b").agg(F.min("posting").alias("posting"))
             .select("posting", F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS,
                                                  F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", "posting"), F.col("blocks")).cast("int")
    return (postings.join(sized, "posting").withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("posting", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                    "block", "id"))


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the links between sets, from exact intersection sizes."""
    sizes = np.array([len(x) for x in sets], np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    keep = common[column]
    owners, column = owners[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    columns = int(common.sum())
    width = max(1, min(columns, (1 << 22) // len(sets)))
    both = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, columns, width):
        low, high = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owners[low:high], column[low:high] - first] = 1
        both += held @ held.T
    union = sizes[:, None] + sizes[None, :] - both
    return (100 * both >= SIMILARITY * union) & (union > 0)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """A forest with the same connected components as a symmetric matrix of links."""
    unseen, forest = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root], reached = False, [root]
        while reached:
            at = reached.pop()
            for found in np.flatnonzero(linked[at] & unseen):
                unseen[found] = False
                forest.append((at, int(found)))
                reached.append(int(found))
    return forest


def joining_links(linked: np.ndarray, second: np.ndarray) -> list[tuple[int, int]]:
    """Links between two blocks that join the groups that each has by itself.

    ``second`` marks the members of the second block.  The groups come from the links
    within a block; of all links between two groups one is enough.
    """
    group = np.arange(len(linked))
    for side in (np.flatnonzero(~second), np.flatnonzero(second)):
        for a, b in spanning_links(linked[np.ix_(side, side)]):
            group[side[b]] = group[side[a]]  # a forest lists a node after the one that it hangs on
    a, b = np.nonzero(linked & ~second[:, None] & second[None, :])
    _, first = np.unique(group[a] * len(linked) + group[b], return_index=True)
    found = []
    for i, j in zip(a[first].tolist(), b[first].tolist()):
        if group[i] != group[j]:
            group[group == group[j]] = group[i]
            found.append((i, j))
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with an equal (posting, x, y)."""
    key, ids, blocks, sets = None, [], [], []
    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
        found: list[tuple[int, int]] = []
        for own, block, doc, shingles in zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist(),
                                             shingle_sets(batch.column(5).to_pylist())):
            if own != key:
                found += _links(key, ids, blocks, sets)
                key, ids, blocks, sets = own, [], [], []
            ids.append(doc)
            blocks.append(block)
            sets.append(shingles)
        yield _link_batch(found)
    yield _link_batch(_links(key, ids, blocks, sets))


def _links(key: tuple | None, ids: list[int], blocks: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    if len(ids) < 2:
        return []
    _, x, y = key
    linked = _similar(sets)
    found = spanning_links(linked) if x == y else joining_links(linked, np.array(blocks) == y)
    return [(ids[i], ids[j]) for i, j in found]


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate texts.

    Returns one row per document: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (true
    for the document that a group keeps).  Null, empty and blank texts have no
    shingles and form groups of their own.  Ids must be unique and not null.
    Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(_sketches, _SKETCH))
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*digest)
                          .agg(F.min_by("signature", "id").alias("signature"), F.min("id").alias("id")))
    blocks = _blocks(materialize(_postings(classes)))
    key = ["posting", "x", "y"]
    links = (blocks.join(texts, "id").select(*key, "block", "id", "text")
             .repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare, "a long, b long"))
    components = connected_components(links)
    grouped = (classes.select(*digest, "id").join(components, F.col("id") == F.col("node"), "left")
               .select(*digest, F.coalesce("component", "id").alias("component")))
    component: Column = F.coalesce("component", "id")
    return sketches.join(grouped, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
