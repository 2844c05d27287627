"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Returns ``node`` and ``component`` for the nodes
    that occur in it.

    In each step a node takes the smallest label among itself and its
    neighbours, then the label of that label.  The second move doubles the
    distance that labels travel, so long chains need few steps.  Every step is
    stored in the shared folder, which keeps lineage short.
    """
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(links.where("a IS NOT NULL AND b IS NOT NULL")
                       .select(F.explode(directions).alias("link")).select("link.a", "link.b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.col("node"), F.min("b")).alias("component"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        offered = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        near = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = materialize(near.join(far, "component").select(
            "node", F.least("component", "further").alias("component"),
            (F.least("component", "further") < F.col("before")).alias("moved")))
    return labels.select("node", "component")
