"""Iterative connected components over an edge table, without collecting any component in one partition.

Each iteration hooks every node's parents to its minimum parent and halves the depth of every tree (Liu and Tarjan,
2019). Between iterations each task contracts its local edges, which resolves small components immediately.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup

LINKS_PER_TASK = 250_000


def _min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parents = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    parents = nodes[_min_reachable_nodes(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract each partition's edges so that each points from a `node` to a lower `parent`, keeping connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    return edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "node long, parent long"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` with the minimum id in its connected `component`.

    `edges` must have two columns of long ids. The minimum node of each component is omitted from the result.
    """
    edges = checkpoint_and_cleanup(edges)
    while True:
        with Workspace(edges.sparkSession) as workspace:
            # A checkpoint would inherit the size estimate, which two joins cube every iteration until planning stalls.
            contracted_edges = workspace.keep(_contract_edges(edges, links_per_task))
            endpoints = contracted_edges.union(
                contracted_edges.select("parent", F.lit(None))
            )
            degrees = endpoints.groupBy("node").agg(
                F.min("parent").alias("lowest"), F.count("*").alias("degree")
            )
            internal_nodes = checkpoint_and_cleanup(
                degrees.where("lowest IS NOT NULL AND degree > 1").drop("degree")
            )
            if internal_nodes.isEmpty():
                return checkpoint_and_cleanup(
                    contracted_edges.toDF("node", "component")
                )
            joined = contracted_edges.join(internal_nodes, "node", "left").join(
                internal_nodes.toDF("parent", "grandparent"), "parent", "left"
            )
            hooked_node = F.when(
                F.col("lowest") < F.col("parent"), F.col("lowest")
            ).otherwise(F.col("node"))
            updated_edges = joined.select(
                hooked_node.alias("node"),
                F.coalesce("grandparent", "parent").alias("parent"),
            )
            edges = checkpoint_and_cleanup(updated_edges.distinct())
