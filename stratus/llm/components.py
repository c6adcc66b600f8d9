"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id that occurs in ``links`` with the smallest id it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter, rows with a null end are ignored.  Returns ``id`` and
    ``component``.  Every round takes the smallest label among an id's
    neighbours, then the label of that label, so chains shorten by more than
    half; it ends when no label moves.  An empty table gives an empty table.
    """
    both = links.select("a", "b").where("a is not null and b is not null and a <> b")
    both = store(both.union(both.select("b", "a")).distinct(), "links")
    labels = store(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("step")
        )
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("beyond"))
        moved = store(
            moved.join(jump, "step", "left").select(
                "id", "old", F.least("step", F.coalesce("beyond", "step")).alias("component")
            ),
            "labels",
        )
        discard(labels)
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            discard(both)
            return labels
