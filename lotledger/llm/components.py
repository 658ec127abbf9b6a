"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.storage import written


def least_reachable(ids: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row the smallest id that links between `rows` and `others` (indices) lead to, itself included."""
    tops = ids.copy()
    while True:
        new = tops.copy()
        np.minimum.at(new, rows, tops[others])
        np.minimum.at(new, others, tops[rows])
        if (new == tops).all():
            return tops
        tops = new


def _stars(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest node next to it: larger neighbours first, then smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = (
        both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where("a != b").distinct()
    )
    # Every row now leads from a node to a smaller one.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
    return small.select(F.col("x.a").alias("a"), F.col("x.m").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b: long), component being its smallest node.

    Nodes without links aren't returned. Steps repeat until every node hangs directly on the
    smallest node of its component, which takes a number of steps that grows with the logarithm of
    the number of nodes. Each step works on rows of two numbers; no component is gathered anywhere.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Done when no node has two parents and no parent has a parent.
        twice = links.groupBy("a").count().where("count > 1").select("a")
        deep = links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi")
        if twice.unionByName(deep).isEmpty():
            break
        links = written(_stars(links))
    tops = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
