"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links`` that is not a root.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, self
    links and rows with a null are of no account. ``root`` is the smallest node
    reachable. Rounds alternate two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones. Only
    minima are taken per node, so a node with very many links is never gathered
    in one place, and each round's edges are stored in the shared folder.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(
            F.inline(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        )
        edges = stored(smaller.where("u <> v").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal when two rounds hold the same edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
