"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each linked id.

    ``links`` has two columns of ids; direction, repeats and self-links
    don't matter, and links with a null are ignored. Alternates two steps
    until the links are stars around their smallest id: hang every larger
    neighbour on an id's smallest neighbour, then every smaller one. Both are
    a grouped minimum and a join, so an id with very many links never has to
    fit in one task, and each round's links are written once.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a > b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", "m").union(small.select("b", "m")).where("a > m")
        edges = stored(small.distinct().toDF("a", "b"), "links")
        once = edges.agg(F.count("a") == F.count_distinct("a")).first()[0]
        if once and edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )
