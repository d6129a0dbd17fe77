"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each end of the links (a, b): member, component.

    Every round takes the least label among the neighbours and then the label
    of that label, until nothing changes.
    """
    ends = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = ends.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("b")).select("member", F.least("member", "b").alias("component")).checkpoint()
    while True:
        near = ends.join(labels, ends["b"] == labels["member"]).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, labels["member"] == near["a"]).select("member", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("member").alias("component"), F.col("component").alias("above"))
        labels = stepped.join(above, "component").select("member", "old", F.least("component", "above").alias("component")).checkpoint()
        if labels.where("component < old").isEmpty():
            return labels.select("member", "component")
        labels = labels.drop("old")
