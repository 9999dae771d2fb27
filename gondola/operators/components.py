"""Connected components, and the EANs linked by shared descriptions.

Components are found by alternating two kinds of star contraction until no edge
changes: every node hands its larger neighbours, then its smaller ones, to the
least node it knows.  The edges shrink to one star per component in a number of
rounds that grows with the logarithm of the longest path, without a limit on
rounds.  Each round is two aggregations that combine map-side and a join that
Spark can split, so a node with very many neighbours is no hot spot; rounds are
checkpointed to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.text import fold_description

EAN = "productos_ean"


def _contract(links: DataFrame) -> DataFrame:
    """From directed links (node, near), link each node's neighbours to its least one."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node of ``edges`` (columns a, b): node, component."""
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        large = _contract(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        down = large.checkpoint().select(F.col("a").alias("node"), F.col("b").alias("near"))
        small = _contract(down)
        edges = (
            small.select(F.col("near").alias("a"), F.col("least").alias("b"))
            .union(small.select("node", "least"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def description_edges(prices: DataFrame) -> DataFrame:
    """Distinct (EAN, folded description) pairs; folding runs once per distinct spelling."""
    lines = prices.where(F.col(EAN).isNotNull() & F.col("productos_descripcion").isNotNull())
    pairs = lines.select(EAN, "productos_descripcion").distinct()
    spellings = pairs.select("productos_descripcion").distinct().withColumn(
        "folded", fold_description("productos_descripcion")
    )
    return pairs.join(spellings, "productos_descripcion").select(EAN, "folded").distinct()


def ean_description_components(prices: DataFrame) -> DataFrame:
    """One row per EAN: the least EAN reachable through shared descriptions, and how many EANs share it.

    Every EAN is linked to the least EAN of each of its descriptions, which
    joins the same EANs as linking all pairs would.
    """
    pairs = description_edges(prices).checkpoint()
    least = pairs.groupBy("folded").agg(F.min(EAN).alias("least"))
    linked = connected_components(pairs.join(least, "folded").select(EAN, "least"))
    labels = (
        pairs.select(EAN).distinct()
        .join(linked, F.col(EAN) == F.col("node"), "left")
        .select(EAN, F.coalesce("component", EAN).alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(EAN, "component", "component_size")
