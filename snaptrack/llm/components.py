"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrack.llm.storage import stored


def connected_components(edges: DataFrame,
                         store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``id, component`` for the ids in ``edges`` (``a``, ``b``); a component is its smallest id.

    Every id takes the smallest component among its neighbours and then that component's own,
    so the distance covered doubles with each step. ``store`` keeps the tables between steps.
    """
    edges = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store(edges.groupBy(F.col("a").alias("id"))
                   .agg(F.least("a", F.min("b")).alias("component")), "components")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        taken = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("component"))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        moved = store(taken.join(above, "component")
                      .select("id", F.col("above").alias("component"),
                              (F.col("above") != F.col("old")).alias("moved")), "components")
        labels = moved.select("id", "component")
        if moved.filter("moved").isEmpty():
            return labels
