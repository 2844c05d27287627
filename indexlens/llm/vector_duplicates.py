"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of one label are linked if their cosine is at least 0.93, which for unit
vectors is a distance of at most ``EPSILON``.  They are projected on the leading
principal axes, sorted by the cells of a grid of that width, and cut into blocks.
Projection never lengthens a distance, so two blocks whose projected boxes lie
further apart than ``EPSILON`` hold no links.  Pairs of long intervals of the
sequence are split again and again, and such pairs are skipped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlens.llm.components import connected_components
from indexlens.llm.near_duplicates import spanning_links
from indexlens.llm.shipping import ship_package
from indexlens.session import materialize

MIN_COSINE = 0.93
EPSILON = (2 - 2 * MIN_COSINE) ** 0.5
#: Principal axes of the grid, vectors in a block, and blocks or intervals in a longer interval.
AXES = 4
BLOCK = 1024
FANOUT = 16

_BLOCKS = ("label int, size int, part long, number long, ids array<long>, copies array<long>, vectors binary, "
           "low array<double>, high array<double>")


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as unit rows in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(classes: DataFrame, size: int) -> np.ndarray:
    """Leading axes of all vectors with ``size`` components, from the sum of their outer products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _unit_rows(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total.tolist())], names=["row", "sums"])

    rows = (classes.where(F.size("embedding") == size).select("embedding").mapInArrow(products, "row int, sums array<double>")
            .groupBy("row").agg(*(F.sum(F.get("sums", F.lit(k))).alias(f"c{k}") for k in range(size))).orderBy("row").toArrow())
    moments = np.stack([rows.column(k + 1).to_numpy() for k in range(size)], axis=1)
    return np.linalg.eigh(moments)[1][:, ::-1][:, :AXES]


def _make_blocks(classes: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Blocks of the vectors in grid order, numbered within each label and vector size."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            found = np.zeros((batch.num_rows, AXES), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                places = _unit_rows(batch.column(2).take(pa.array(own))) @ axes[int(size)]
                found[own, :places.shape[1]] = np.floor(places / EPSILON)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             names=["label", "id", "embedding", "copies", "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, key, rows = 0, None, []

        def block() -> pa.RecordBatch:
            vectors = _unit_rows(pa.array([row["embedding"] for row in rows]))
            places = vectors @ axes[key[1]]
            return pa.RecordBatch.from_pylist([{
                "label": key[0], "size": key[1], "part": TaskContext.get().partitionId(), "number": number,
                "ids": [row["id"] for row in rows], "copies": [row["copies"] for row in rows],
                "vectors": vectors.tobytes(), "low": places.min(0).tolist(), "high": places.max(0).tolist()}], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                own = (row["label"], len(row["embedding"]))
                if rows and (own != key or len(rows) == BLOCK):
                    yield block()
                    number, rows = number + 1, []
                key = own
                rows.append(row)
        if rows:
            yield block()

    schema = pa.schema([("label", pa.int32()), ("size", pa.int32()), ("part", pa.int64()), ("number", pa.int64()),
                        ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary()),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])
    order = ["label", F.size("embedding"), "cell", "id"]
    blocks = materialize(
        classes.select("label", "id", "embedding", "copies")
        .mapInArrow(cells, "label int, id long, embedding array<float>, copies long, cell array<long>")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _BLOCKS))
    places = blocks.select("label", "size", "part", "number", (F.row_number().over(
        Window.partitionBy("label", "size").orderBy("part", "number")) - 1).alias("block"))
    return blocks.join(places, ["label", "size", "part", "number"]).drop("part", "number")


def _near(x: str, y: str) -> Column:
    """Whether two boxes may hold points within ``EPSILON`` of each other."""
    gaps = [F.greatest(F.lit(0.0), F.get(f"{x}.low", F.lit(k)) - F.get(f"{y}.high", F.lit(k)),
                       F.get(f"{y}.low", F.lit(k)) - F.get(f"{x}.high", F.lit(k))) for k in range(AXES)]
    return F.coalesce(sum(F.coalesce(gap * gap, F.lit(0.0)) for gap in gaps), F.lit(0.0)) <= EPSILON**2 + 1e-9


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """(label, size, x, y) for x <= y: the pairs of blocks that can hold links."""
    key = ["label", "size"]
    levels = [materialize(blocks.select(*key, F.col("block").alias("at"), F.struct("low", "high").alias("box")))]
    edges = [F.min(F.get("box.low", F.lit(k))) for k in range(AXES)], [F.max(F.get("box.high", F.lit(k))) for k in range(AXES)]
    while (levels[-1].agg(F.max("at")).first()[0] or 0) >= FANOUT:
        levels.append(materialize(levels[-1].groupBy(*key, F.floor(F.col("at") / FANOUT).alias("at")).agg(
            F.struct(F.array(*edges[0]).alias("low"), F.array(*edges[1]).alias("high")).alias("box"))))
    pairs = None
    for level in reversed(levels):
        left = level.select(*key, F.col("at").alias("x"), F.col("box").alias("x_box"))
        right = level.select(*key, F.col("at").alias("y"), F.col("box").alias("y_box"))
        if pairs is None:
            joined = left.join(right, key)
        else:
            above = lambda side: F.floor(F.col(side) / FANOUT).alias(f"{side}_above")
            joined = (pairs.withColumnsRenamed({"x": "x_above", "y": "y_above"})
                      .join(left.select("*", above("x")), [*key, "x_above"]).join(right.select("*", above("y")), [*key, "y_above"]))
        pairs = joined.where((F.col("x") <= F.col("y")) & _near("x_box", "y_box")).select(*key, "x", "y")
    return pairs


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector of a pair of blocks: how many others it is linked with, and one link of a spanning forest."""
    for batch in batches:
        for row in batch.to_pylist():
            x, y = (np.frombuffer(row[f"{side}_vectors"]).reshape(-1, row["size"]) for side in "xy")
            linked = x @ y.T >= MIN_COSINE
            same = row["x"] == row["y"]
            if same:
                np.fill_diagonal(linked, False)
                ids, counts = np.array(row["x_ids"]), linked @ np.array(row["x_copies"])
                whole = linked | linked.T
            else:
                ids = np.array(row["x_ids"] + row["y_ids"])
                counts = np.concatenate([linked @ np.array(row["y_copies"]), linked.T @ np.array(row["x_copies"])])
                whole = np.block([[np.zeros((len(x), len(x)), bool), linked], [linked.T, np.zeros((len(y), len(y)), bool)]])
            forest = dict((j, i) for i, j in spanning_links(whole))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[seen]), pa.array(counts[seen].astype(np.int64)),
                 pa.array([int(ids[forest[i]]) if i in forest else None for i in seen.tolist()], pa.int64())],
                names=["id", "links", "other"])


def vector_duplicate_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                            label_col: str = "label") -> DataFrame:
    """Group near-duplicate vectors of each label.

    Returns one row per vector: ``id_col``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable over links) and ``kept``
    (true for the vector that a group keeps).  Vectors that are null, empty or
    zero, or hold null or non-finite components, and vectors without a label are
    linked with nothing, as are vectors of different sizes.  Ids must be unique.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("embedding"),
                          F.col(label_col).cast("int").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = materialize(usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = [row[0] for row in classes.select(F.size("embedding")).distinct().collect()]
    blocks = materialize(_make_blocks(classes, {size: principal_axes(classes, size) for size in sizes}))
    side = lambda name: blocks.select("label", "size", F.col("block").alias(name), *(
        F.col(column).alias(f"{name}_{column}") for column in ("ids", "copies", "vectors")))
    found = materialize(_block_pairs(blocks).join(side("x"), ["label", "size", "x"]).join(side("y"), ["label", "size", "y"])
                        .mapInArrow(_compare, "id long, links long, other long"))
    components = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (classes.join(linked, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return rows.join(groups, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return vector_duplicate_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
