"""Connected components of a link table, found by rounds of joins.

Each round links every node's neighbours to the smallest node around it (first
the larger neighbours, then the smaller ones), until the links are stars whose
centre is the smallest node of the component.  A node with very many links needs no
task of its own: its smallest neighbour is found by pre-aggregation and then broadcast,
or copied to several tasks if there are too many nodes.  Each round's links are stored
in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import stored
from drawlake.operators.skew import lookup_join


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace every node's links to its larger (or smaller) neighbours by links to its smallest one."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Links read (a, b) with a > b when ``larger`` is false.
    smallest = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("links")))
    joined = lookup_join(links, smallest.drop("links"), ["a"], smallest, "links", ["b"])
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of every linked ``node``, itself excepted.

    ``links`` has two long columns a and b; direction, repeats and self-links do
    not matter.  Nodes without links, and each component's smallest node, have no row.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False))
        # The links have settled once their number and their ends stay the same.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
