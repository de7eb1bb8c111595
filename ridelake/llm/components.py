"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint), root being the
    smallest node that can be reached from it.

    Alternates two steps until no link changes: each node sends its larger
    neighbours to the smallest of its neighbourhood, then its smaller ones.
    Links end as stars around the roots, after a number of steps that grows
    with the logarithm of the longest chain. Each step sees a node's smallest
    neighbour by an aggregate and a join, so a node with very many links isn't
    collected anywhere.
    """
    current = scratch.store(_ordered(links))
    state = _state(current)
    while True:
        for larger in (True, False):
            following = _hook(current, larger, scratch)
            scratch.drop(current)
            current = following
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def _hook(links: DataFrame, larger: bool, scratch: Scratch) -> DataFrame:
    """Link each node's larger neighbours, or its smaller ones and the node, to
    the smallest of the node and its neighbours.

    The smallest neighbours are written first: a join of two tables can be
    split where one node has many links."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = scratch.store(near.groupBy("a").agg(F.min("b").alias("least"))
                          .select(F.col("a").alias("centre"), F.least("a", "least").alias("least")))
    moved = near.join(least, near.a == least.centre).filter("b > a" if larger else "b < a") \
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("centre").alias("a"), F.col("least").alias("b")))
    hooked = scratch.store(_ordered(moved))
    scratch.drop(least)
    return hooked
