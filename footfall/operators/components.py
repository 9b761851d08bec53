"""Connected components of a graph given as an edge list.

The graph is contracted iteratively, following Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). In each iteration, every task reduces its edges to star graphs, and only
the star centres carry over. Centres are chosen by a newly seeded hash each time, so a path loses a
constant fraction of its nodes per iteration however its node IDs are ordered. The number of
iterations is logarithmic in the size of the largest component rather than linear in its diameter.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from footfall.functions.columns import column
from footfall.operators.joins import join_lookup
from footfall.operators.skew import HotKeys
from footfall.workspace import checkpoint

# Approximate number of edges a task holds in memory at once, regardless of partition size.
EDGES_PER_CHUNK = 500_000


def connected_components(
    df: DataFrame, source: str, target: str, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per ``node`` with its ``component``, identified by one member's node ID.

    Edges are undirected and may include duplicates, cycles and self-loops. Edges with a null
    endpoint are ignored.
    """
    edges = df.select(
        column(source).alias("node"), column(target).alias("centre")
    ).dropna()
    mappings = []
    for iteration in itertools.count():
        # Chunk boundaries may change when a task is retried, so checkpoint the stars before
        # shuffling them.
        stars = checkpoint(_local_stars(edges, iteration, links_per_chunk))
        # Even a high-degree node has at most one row per chunk.
        min_centre = F.min("centre").over(Window.partitionBy("node"))
        labelled = checkpoint(
            stars.repartition("node").distinct().withColumn("component", min_centre)
        )
        is_min_centre = col("centre") == col("component")
        mappings.append(labelled.filter(is_min_centre).select("node", "component"))
        # Stars that share a node are connected, so their centres form the next iteration's edges.
        edges = labelled.filter(~is_min_centre).select(
            col("component").alias("node"), "centre"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    # Propagate the final component IDs backwards, from the last iteration to the first.
    resolved = mappings.pop()
    while mappings:
        final_ids = resolved.toDF("component", "final")
        nodes = join_lookup(
            mappings.pop(), final_ids, "component", "left", is_stored=True
        )
        component = coalesce("final", "component").alias("component")
        resolved = checkpoint(nodes.select("node", component))
    return resolved


def _local_stars(edges: DataFrame, seed: int, links_per_chunk: int) -> DataFrame:
    """Partition the edges and map each node to the centre of its component within each chunk."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract(batches):
        import numpy as np
        import pyarrow as pa

        chunk = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            chunk["node"].chunks + chunk["centre"].chunks
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate([chunk["node_rank"], chunk["centre_rank"]])
        rank_order = np.argsort(ranks)
        src, dst = np.argsort(rank_order)[indices].reshape(2, -1)

        parent = np.arange(len(rank_order))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        node_ids = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": node_ids, "centre": node_ids.take(parent)})

    def contract_chunks(batches):
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= links_per_chunk:
                yield contract(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract(buffer)

    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
        for endpoint in ("node", "centre")
    }
    ranked = edges.withColumns(ranks).withColumn("owner", greatest(*ranks))
    # Co-locate all edges from a node to lower-ranked nodes, unless the node is a hot key.
    return (
        HotKeys(ranked, "owner")
        .salt(ranked)
        .repartition("owner", "_piece")
        .sortWithinPartitions("owner")
        .select(*edges.columns, *ranks)
        .mapInArrow(contract_chunks, edges.schema.toNullable())
    )
