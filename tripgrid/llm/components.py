"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripgrid.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``: the smallest node that links lead to.

    Each round takes over the smallest component of the neighbours and then that
    component's own, which halves the way to go.  It ends when nothing changes.
    """
    ways = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), "components")
    while True:
        heard = (ways.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("of")).agg(F.min("component").alias("heard")))
        lower = (labels.join(heard, F.col("node") == F.col("of"))
                 .select("node", F.col("component").alias("before"), F.least("component", "heard").alias("near")))
        above = labels.select(F.col("node").alias("at"), F.col("component").alias("above"))
        step = stored(lower.join(above, F.col("near") == F.col("at")).select("node", "before", F.least("near", "above").alias("component")), "components")
        labels = step.select("node", "component")
        if step.filter("before <> component").isEmpty():
            return labels
