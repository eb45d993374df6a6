"""Connected components of a graph of links, by repeated star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripflow.llm.tables import in_few_files, written


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of `links` (a, b); a component is named by its smallest node.

    Each round ties the neighbours of a node to the smallest of them, first the larger neighbours, then the
    smaller ones, until every component is a star. That takes about as many rounds as the number of nodes
    has binary digits, whatever the shape. Every round is written to shared storage.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(in_few_files(edges.distinct()), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # In a star, a node has larger neighbours only, or a smaller one and no other.
        if not both.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most")).where("least < a AND least != most").count():
            break
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = written(in_few_files(small.select("e.*").where("a != b").distinct()), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
