"""Groups of linked keys, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``key, root`` for every key in ``links`` (``a``, ``b``): the smallest key that a path of links reaches.

    In every pass each key is merged into its smallest neighbour, that one into
    its own, and so on to the end. Only links between different remaining keys
    go into the next pass, so they quickly become few. What a pass finds is
    written to the shared checkpoint folder.
    """
    groups = None
    while groups is None or not links.isEmpty():
        both = links.select(F.col("a").alias("key"), F.col("b").alias("near")).union(links.select("b", "a"))
        merged = chain_ends(both.groupBy("key").agg(F.least("key", F.min("near")).alias("root")))
        if groups is None:
            groups = merged
        else:
            later = merged.select(F.col("key").alias("root"), F.col("root").alias("end"))
            groups = groups.join(later, "root", "left").select("key", F.coalesce("end", "root").alias("root"))
        a = merged.select(F.col("key").alias("a"), F.col("root").alias("root_a"))
        b = merged.select(F.col("key").alias("b"), F.col("root").alias("root_b"))
        links = (
            links.join(a, "a").join(b, "b").where("root_a != root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint()
        )
    return groups.checkpoint()


def chain_ends(steps: DataFrame) -> DataFrame:
    """Follow ``key`` to ``root`` until it leads no further; every pass doubles the distance."""
    steps = steps.checkpoint()
    while True:
        onward = steps.select(F.col("key").alias("root"), F.col("root").alias("end"))
        followed = steps.join(onward, "root").select("key", "root", "end").checkpoint()
        steps = followed.select("key", F.col("end").alias("root"))
        if followed.where("root != end").isEmpty():
            return steps
