"""Mix documents to target shares of domains, with soft membership.

A classifier fitted on a labelled table gives each document its probabilities of
belonging to the domains.  Every document gets a rate, the expected number of
times that it is used.  The rates are fitted by least squares so that the
domains' expected token totals match the targets, and no rate is negative.

The fit is distributed.  Besides the squared misses, changing a rate has a small
price.  The best rate of a document is then 1 plus a weighted sum of its
probabilities, or 0 if that is negative, with one weight per domain for the whole
table.  Newton's method finds the weights; a step needs a few sums over the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package
from indexlens.llm.text_classifier import fit_on_table, sample_labelled
from indexlens.session import materialize

#: Wanted share of tokens of each domain; the domains are the classes of the labelled table.
TARGETS = {"clean": 0.97, "low_quality": 0.01, "toxic": 0.02}
#: Largest difference between a domain's share and its target at which the targets count as reached.
TOLERANCE = 0.0005
#: Prices of changing rates, tried in turn until the targets are reached.
PRICES = (1e-3, 1e-5, 1e-7)
#: Sums over the documents that finding the best rates for one price may take; it takes about ten.
MAX_SUMS = 200


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: int, id_col: str = "doc_id",
                      text_col: str = "text", key_col: str | None = None) -> DataFrame:
    """``key_col``, ``tokens`` (words of the text) and ``posteriors``, one probability per domain.

    ``labels`` has the columns ``id_col`` and ``label``, a number below ``domains``,
    for some of the documents.  Null texts count as empty.  ``key_col`` is the number
    that names a row in the result, ``id_col`` by default.
    """
    key_col = key_col or id_col
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(
        fit_on_table(sample_labelled(docs, labels, id_col, text_col), domains))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                posteriors = model.value.predict(part.column(2).to_pylist())
                offsets = np.arange(0, posteriors.size + 1, domains, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(posteriors.ravel()))],
                    names=[key_col, "tokens", "posteriors"])

    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    return docs.select(F.col(key_col).cast("long").alias(key_col), tokens.alias("tokens"), text_col).mapInArrow(
        predict, f"`{key_col}` long, tokens long, posteriors array<double>")


def fit_rates(members: DataFrame, targets: list[float], at_most: tuple[int, ...] = ()) -> DataFrame:
    """Add ``rate`` to the rows of ``domain_posteriors``.

    For the domains in ``at_most`` a target is an upper limit: if they hold less,
    their share stays as it is.

    The wanted total is the largest that needs no repeats of the main domain,
    the one with the largest target.  If no rates reach the targets, as with an
    empty domain, they come as near as they can, but documents aren't repeated to
    gain less than ``TOLERANCE``.  An error is raised if the best rates aren't found.
    """
    members = materialize(members)
    wanted, size = np.array(targets) / sum(targets), len(targets)
    chance = [F.get("posteriors", F.lit(k)) for k in range(size)]
    tokens, *held = members.agg(F.sum("tokens"), *(F.sum(F.col("tokens") * p) for p in chance)).first()
    if not tokens:
        return members.withColumn("rate", F.lit(1.0))
    for domain in at_most:
        wanted[domain] = min(wanted[domain], held[domain] / tokens)
    wanted = wanted / wanted.sum()
    main = int(np.argmax(wanted))
    goal = wanted * (held[main] / tokens / wanted[main] or 1.0)
    # Misses count relative to each domain's goal; then no domain is too small to matter.
    scale = np.maximum(goal, TOLERANCE * goal.sum())

    def rate(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((p * float(x) for p, x in zip(chance, weights)), F.lit(1.0)))

    def measure(weights: np.ndarray, price: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Value, slope and curvature of the convex function that the best weights minimize, and the domains' totals."""
        used = members.select((F.col("tokens") / float(tokens)).alias("part"), rate(weights).alias("rate"), "posteriors")
        part, at = F.col("part"), F.col("rate")
        found = used.where("rate > 0").agg(
            F.sum(part * at * at), *(F.sum(part * at * p) for p in chance),
            *(F.sum(part * p * q) for p in chance for q in chance)).first()
        sums = np.array([x or 0.0 for x in found])
        totals, curves = sums[1:size + 1], sums[size + 1:].reshape(size, size)
        value = sums[0] / 2 - weights @ goal + price * (weights**2 @ scale) / 2
        return value, totals - goal + price * weights * scale, curves + np.diag(price * scale), totals

    weights = np.zeros(size)
    tried: list[tuple[float, np.ndarray]] = []
    for price in PRICES:
        value, slope, curves, totals = measure(weights, price)
        move, sums = -np.linalg.solve(curves, slope), 1
        while np.abs(slope).max() > TOLERANCE / 1000 * goal.sum():
            if sums == MAX_SUMS:
                raise RuntimeError(f"no best rates found after {sums} sums over the documents")
            found = measure(weights + move, price)
            sums += 1
            if found[0] > value + 1e-4 * (slope @ move) + 1e-12 * abs(value):
                move = move / 2
                continue
            weights = weights + move
            value, slope, curves, totals = found
            move = -np.linalg.solve(curves, slope)
        miss = np.abs(totals / max(totals.sum(), 1e-9) - wanted).max()
        if miss <= TOLERANCE:
            return members.withColumn("rate", rate(weights))
        tried.append((miss, weights))
    least = min(miss for miss, _ in tried)
    return members.withColumn("rate", rate(next(found for miss, found in tried if miss <= least + TOLERANCE)))


def domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled ids with their domain: 0 clean, 1 low quality, 2 toxic."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", domain.alias("label"))


def mixing_rates(spark: SparkSession, docs: DataFrame, tables_dir: str, key_col: str = "doc_id",
                 at_most: tuple[str, ...] = ()) -> DataFrame:
    """Rates of documents for ``TARGETS``, with ``key_col`` to name the rows.

    The domains in ``at_most`` are never raised to their targets.
    """
    members = domain_posteriors(docs, domain_labels(spark, tables_dir), len(TARGETS), key_col=key_col)
    return fit_rates(members, list(TARGETS.values()), tuple(map(list(TARGETS).index, at_most)))


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities, token count and rate of every document."""
    return mixing_rates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir)
