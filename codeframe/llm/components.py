"""Connected components of a link table by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    Each round an id takes the smallest component among its neighbours and then
    the component of that component, so the number of rounds follows the
    logarithm of the longest path.  Only counts reach Spark's driver; both sides
    of the joins are written tables, so the partition of a hub with very many
    neighbours can be split.
    """
    both = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    both = materialize(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")),
                         "labels")
    while True:
        heard = (both.join(labels, F.col("b") == F.col("id")).groupBy("a")
                 .agg(F.min("component").alias("offer")))
        near = materialize(labels.join(heard, F.col("id") == F.col("a"))
                           .select("id", F.least("component", "offer").alias("component"),
                                   (F.col("offer") < F.col("component")).alias("moved")), "labels")
        if not near.where("moved").limit(1).count():
            return near.select("id", "component")
        roots = near.select(F.col("id").alias("root"), F.col("component").alias("next"))
        labels = materialize(near.join(roots, F.col("component") == F.col("root"))
                             .select("id", F.least("component", "next").alias("component")), "labels")
