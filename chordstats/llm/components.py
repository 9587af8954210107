"""Connected components of an edge table, by alternating star operations.

Each pass replaces every node's links by links to the smallest node around it, first towards
larger neighbours and then towards smaller ones, until the graph is a set of stars.  No pass
holds a node's links in one task: the smallest neighbour is an aggregate, and attaching it to
the links is a join that adaptive execution splits where a node has very many.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chordstats.llm.common import spanning_edges, stored

EDGES = "node long, root long"


def _contract(batches):
    """Replace the edges of each Arrow batch by the stars that connect the same nodes."""
    for batch in batches:
        if batch.num_rows:
            node, root = spanning_edges(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of a node (or only the larger ones) to the smallest one around it."""
    smallest = links.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    joined = links.join(smallest, "node")
    if only_larger:
        joined = joined.where("root > node")
    return joined.select(F.col("root").alias("node"), F.col("least").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node that is not the smallest of its component.

    ``edges`` has two long columns; nulls, loops and repeated edges are ignored.
    """
    first, second = edges.columns[:2]
    stars = edges.select(F.col(first).alias("node"), F.col(second).alias("root")).where("node <> root")
    stars = stored(stars.mapInArrow(_contract, EDGES), "components")
    state = None
    while True:
        both = stars.union(stars.select("root", "node"))
        large = _towards_smallest(both, only_larger=True).where("node <> root").distinct()
        down = large.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        small = _towards_smallest(down, only_larger=False).union(
            down.groupBy("node").agg(F.min("root").alias("root")))
        stars = stored(small.where("node <> root").distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
