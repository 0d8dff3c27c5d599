"""Connected components by star contraction.

Each round hangs the neighbours of every node on the smallest node among them, first the
larger neighbours, then the smaller ones. That keeps the components and at least halves
long chains, so the number of rounds grows with the logarithm of the longest path. A round
is two grouped minima and two joins over the links; a node with very many links is
pre-aggregated, and its join is split like any skewed join. Links are written to the shared
workspace between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes that ``links`` connects.

    ``links`` has two columns of one type, in any order and number; links with a null end or
    from a node to itself connect nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == before:
            break
        before = seen
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        hung = larger.join(least, "node").select(
            F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other")).alias("high"), F.col("least").alias("low")
        )
        links = stored(hung.distinct(), "links")
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of nodes that share keys, from ``(key, node)`` incidences.

    Returns ``(node, component, size)`` for nodes in components of two or more nodes;
    ``component`` is the smallest node of the component (code point order). Each node is
    linked to the smallest node of its key, so a key shared by many nodes gives one link
    for each, never pairs.
    """
    edges = edges.where("key is not null and node is not null")
    hubs = edges.groupBy("key").agg(F.min("node").alias("hub"))
    found = stored(components(edges.join(hubs, "key").select("node", "hub")), "components")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select("node", "component", "size")
