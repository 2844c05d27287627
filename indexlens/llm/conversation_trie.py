"""Prefix trie of conversations, for sharing the work on common beginnings.

The trie isn't walked.  Identical conversations collapse into one weighted sequence
with the list of those that end there.  A sequence that is a proper prefix of
another isn't a leaf, which an anti-join finds.  What a node needs to know about its
subtree is then a sum over the sequences that run through it.

A prefix is known by its length and the exclusive or of a hash of each of its turns
with the turn's depth.  So the prefixes of a conversation are running aggregates,
and a long conversation can be dealt into blocks of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlens.session import materialize

#: Turns of one conversation that a task sorts at a time, if their numbers are distinct.
BLOCK_TURNS = 4096
#: Range of conversation ids whose part of an end list is written at once.
BLOCK_ENDS = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_KEY = ["depth", "key_a", "key_b"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, group: str, order: list[str], block: Column,
             totals: dict[str, tuple[Column, object]]) -> DataFrame:
    """Add the running aggregate of the rows of a group before each row.

    ``totals`` maps a new column to a value and its aggregate function, such as a sum.
    Running values within a block of rows are combined with those of the blocks before
    it, so no task needs all rows of a group.
    """
    blocked = rows.withColumn("_block", block)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    blocks = blocked.groupBy(group, "_block").agg(*(f(value).alias(f"_{name}") for name, (value, f) in totals.items()))
    over = earlier(Window.partitionBy(group).orderBy("_block"))
    before = blocks.select(group, "_block", *(f(f"_{name}").over(over).alias(f"_{name}") for name, (_, f) in totals.items()))
    inner = earlier(Window.partitionBy(group, "_block").orderBy(*order))
    local = blocked.select("*", *(f(value).over(inner).alias(name) for name, (value, f) in totals.items()))
    keep = before.select(F.col(group).alias("_group"), F.col("_block").alias("_of"), *(f"_{name}" for name in totals))
    zero = F.lit(0).cast("long")

    def combined(name: str) -> Column:
        parts = [F.coalesce(x, zero) for x in (name, f"_{name}")]
        return parts[0].bitwiseXOR(parts[1]) if totals[name][1] is F.bit_xor else parts[0] + parts[1]

    joined = local.join(keep, (F.col(group) == F.col("_group")) & F.col("_block").eqNullSafe(F.col("_of")))
    return joined.select(*rows.columns, *(combined(name).alias(name) for name in totals))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): turns in order from 1; a null role or text becomes empty.

    A null turn number comes first; equal ones are ordered by role, then text.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = _running(turns, "conv_id", ["turn", "role", "text"], F.floor(F.col("turn") / BLOCK_TURNS),
                        {"before": (F.lit(1), F.sum)})
    return numbered.select("conv_id", (F.col("before") + 1).alias("depth"), "role", "text")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of conversations.

    ``turns`` has ``conv_id``, ``depth`` (1, 2, ... without gaps), ``role`` and
    ``text``; ``conversations`` has every distinct ``conv_id``, also those without
    turns.  Returns one row per distinct sequence of first turns, from the empty one:

    * ``conv_id``, the smallest conversation that starts with it, and ``depth``;
    * ``parent_conv_id``, the same of the sequence without its last turn;
    * ``n_convs``, ``n_children`` and ``n_leaves``: conversations that start with it,
      longer sequences by one turn, and childless nodes in its subtree;
    * ``saved_tokens``: words that needn't be read again in its subtree when each
      node is read once;
    * ``ends_sha256``, of the ids of conversations that end there, ascending.

    Without conversations there are no nodes.
    """
    digest = F.sha2(F.concat_ws("\x00", F.col("depth").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    part = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    hashed = materialize(turns.select("conv_id", "depth", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"),
                                      part(1).alias("a"), part(16).alias("b")))
    zero = F.lit(0).cast("long")
    whole = (conversations.join(hashed.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.bit_xor("a").alias("key_a"), F.bit_xor("b").alias("key_b")), "conv_id", "left")
        .select("conv_id", *(F.coalesce(k, zero).alias(k) for k in _KEY)))
    whole = materialize(whole)
    sequences = whole.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = materialize(sequences.join(_end_lists(whole), _KEY))

    # one conversation stands for each sequence; its prefixes, the empty one included
    inner = _running(hashed.join(sequences.select("conv_id", "weight"), "conv_id"), "conv_id", ["depth"],
                     F.floor(F.col("depth") / BLOCK_TURNS), {"before_a": (F.col("a"), F.bit_xor), "before_b": (F.col("b"), F.bit_xor)})
    prefixes = materialize(inner.select(
        "conv_id", "weight", "words", "depth", F.col("before_a").bitwiseXOR(F.col("a")).alias("key_a"),
        F.col("before_b").bitwiseXOR(F.col("b")).alias("key_b"), F.col("before_a").alias("parent_a"),
        F.col("before_b").alias("parent_b")).unionByName(sequences.select(
            "conv_id", "weight", *(zero.alias(x) for x in ("words", *_KEY, "parent_a", "parent_b")))))
    nodes = materialize(prefixes.groupBy(*_KEY, "parent_a", "parent_b").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("words").alias("words"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))

    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(
            F.count("*").alias("n_children"))
    leaves = sequences.join(children, _KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Every node belongs to its smallest conversation.  A subtree's sum is that of all nodes
    # of the conversations through its top, less those above the top.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"))
    below = (prefixes.join(owned.join(leaves, "conv_id", "left"), "conv_id", "left").groupBy(*_KEY)
             .agg(F.sum(F.coalesce("saved", zero)).alias("through"), F.sum(F.coalesce("leaf", zero)).alias("n_leaves")))
    placed = _running(nodes, "conv_id", ["depth"], F.floor(F.col("depth") / BLOCK_TURNS), {"above": (F.col("saved"), F.sum)})
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (placed.join(below, _KEY).join(children, _KEY, "left").join(sequences.select(*_KEY, "ends_sha256"), _KEY, "left")
            .join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", (F.col("through") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")))


def _end_lists(whole: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversation ids, ascending and joined by commas.

    A digest has to be fed in order.  The ids of a range are joined first, so a
    sequence with very many conversations sends few rows to the task that feeds it.
    """
    ranges = whole.groupBy(*_KEY, F.floor(F.col("conv_id") / BLOCK_ENDS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ends"))

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *own, ends in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
                if own == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                digest.update(ends.encode())
            yield _ends_batch(done)
        if key is not None:
            yield _ends_batch([(*key, digest.hexdigest())])

    def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], t) for k, t in enumerate(types)],
                                          names=[*_KEY, "ends_sha256"])

    return (ranges.repartition(*_KEY).sortWithinPartitions(*_KEY, "range").select(*_KEY, "range", "ends")
            .mapInArrow(feed, "depth long, key_a long, key_b long, ends_sha256 string"))


def share_beginnings(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Give conversations of a family the same first turns.

    A family has ``family`` ids, from a multiple of it.  Conversation c begins with
    the first h turns of its family's first conversation (all if there are fewer),
    then goes on with its own turns after its first h; h is the CRC-32 of the decimal
    id, modulo ``most``.
    """
    share = lambda c: F.crc32(c.cast("string").cast("binary")) % most
    ids = turns.select("conv_id").distinct().select("conv_id", share(F.col("conv_id")).alias("h"), (
        F.col("conv_id") - F.col("conv_id") % family).alias("first"))
    heads = turns.where(F.col("depth") < most).where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("first"), "depth", "role", "text")
    begun = ids.join(heads, "first").where("depth <= h").select("conv_id", "depth", "role", "text")
    had = ids.join(heads.groupBy("first").agg(F.max("depth").alias("had")), "first", "left").select(
        F.col("conv_id").alias("own"), "h", F.least("h", F.coalesce("had", F.lit(0))).alias("had"))
    rest = turns.join(had, F.col("conv_id") == F.col("own")).where("depth > h").select(
        "conv_id", (F.col("depth") - F.col("h") + F.col("had")).alias("depth"), "role", "text")
    return begun.unionByName(rest)


def conversation_prefix_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of the ``conversations`` table after families of them were given common beginnings."""
    turns = materialize(numbered_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
    return build_trie(share_beginnings(turns), turns.select("conv_id").distinct())
