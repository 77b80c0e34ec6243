"""Connected components of an edge list, using per-partition contraction and pointer jumping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fungo.llm.tasks import Batches, map_batches
from fungo.operators.lookup import join_lookup
from fungo.sources.workspace import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    In each iteration, every task contracts a bounded partition of edges into star graphs. Edges are partitioned by
    their larger endpoint to avoid skew on the root of a giant component.
    """
    id_cols = edges.columns
    star_edges = materialize(
        edges.select(
            F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
        )
    )
    # A node's degree is initially unbounded, but after contraction it has at most one outgoing edge per task.
    partition_key = F.xxhash64("node", "root")
    while True:
        n_partitions = max(1, math.ceil(star_edges.count() / LINKS_PER_TASK))
        partitioned = star_edges.repartitionById(
            n_partitions, F.pmod(partition_key, F.lit(n_partitions)).cast("int")
        )
        star_edges = materialize(
            map_batches(partitioned, _contract_edges, "node long, root long")
        )
        if n_partitions == 1:
            return star_edges
        min_roots = star_edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lower")
        )
        updated_edges = join_lookup(star_edges, materialize(min_roots), ["root"])
        updated_edges = updated_edges.groupBy(
            "node", F.coalesce("lower", "root").alias("root")
        )
        updated_edges = materialize(updated_edges.agg(F.count("lower").alias("moves")))
        star_edges = updated_edges.drop("moves")
        partition_key = F.xxhash64("node")
        if not updated_edges.agg(
            F.sum("moves") + F.count("*") - F.count_distinct("node")
        ).first()[0]:
            return star_edges


def add_component_root(
    rows: DataFrame, components: DataFrame, node: str, root: str = "root"
) -> DataFrame:
    """Add the component root of each row's ``node``, defaulting to the node itself if no smaller id is reachable."""
    return join_lookup(rows, components.toDF(node, root), [node]).withColumn(
        root, F.coalesce(root, node)
    )


def _contract_edges(batches: Batches) -> Batches:
    edge_batches = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    node_ids, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(node_ids))
    yield pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
    )
