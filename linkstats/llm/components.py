"""Connected components of large graphs, and of the small ones met inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest id it can reach.

    Returns ``id``, ``component``.  Each round hooks every remaining root onto
    its smallest smaller neighbour, shortens the chains to stars by pointer
    jumping, and keeps only links between different stars.  Minima are partial
    before their shuffle and lookups read stored tables, so a node with many
    links loads no single task.  Nulls and links of a node to itself count as
    no links.
    """
    links = store(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    labels = None
    while not links.isEmpty():
        roots = store(
            links.select(F.col("b").alias("id"), F.col("a").alias("component"))
            .unionByName(links.select(F.col("a").alias("id"), F.col("a").alias("component")))
            .groupBy("id")
            .agg(F.min("component").alias("component")),
            "roots",
        )
        while True:
            ahead = roots.select(F.col("id").alias("component"), F.col("component").alias("next"))
            jumped = store(roots.join(ahead, "component").select("id", "component", "next"), "jumps")
            roots = jumped.select("id", F.col("next").alias("component"))
            if jumped.where("next <> component").isEmpty():
                break
        if labels is None:
            labels = roots
        else:
            moved = roots.select(F.col("id").alias("component"), F.col("component").alias("next"))
            labels = store(
                labels.join(moved, "component", "left").select(
                    "id", F.coalesce("next", "component").alias("component")
                ),
                "labels",
            )
        at_a = roots.select(F.col("id").alias("a"), F.col("component").alias("ra"))
        at_b = roots.select(F.col("id").alias("b"), F.col("component").alias("rb"))
        links = store(
            links.join(at_a, "a")
            .join(at_b, "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups in ``labels`` that the links ``a[i]``-``b[i]`` connect.

    ``labels[i]`` is the smallest index of i's group, before and after.
    """
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels = nearer
    return labels
