"""Connected components of a link table, by label propagation with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpay.sources.staging import materialize


def components(links: DataFrame) -> DataFrame:
    """`node`, `component` (its smallest reachable node) for every end of the links `a`, `b`.

    Each round takes the smallest label among a node and its neighbours, then that label's own
    label, so the number of rounds grows with the logarithm of the longest path. Labels are
    written to the checkpoint folder each round; nothing but a change count reaches the driver.
    """
    ends = materialize(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct())
    labels = materialize(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = ends.join(labels.toDF("other", "component"), "other").select("node", "component")
        best = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        onward = labels.toDF("component", "further")
        new = best.join(onward, "component", "left").select("node", F.least("component", "further").alias("component"))
        new = materialize(new)
        changed = new.exceptAll(labels).limit(1).count()
        labels = new
        if not changed:
            return labels
