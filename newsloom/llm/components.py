"""Distributed connected components over an edge list.

Nodes are hash-partitioned across tasks. In each iteration, a task receives the edges incident to its nodes, merges
them in memory, and points each node it has seen towards its root, the smallest reachable node. Each node connects to
that root through the component's smallest node in its own partition, which avoids skew even when one component
contains most of the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from newsloom.llm.hashing import mix
from newsloom.llm.workspace import Workspace, task_count

EDGE_SCHEMA = "node long, target long"
_PARTITIONED_EDGE_SCHEMA = (
    f"{EDGE_SCHEMA}, node_task int, target_task int, component long"
)
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the smallest reachable node.

    ``edges`` must have the ``EDGE_SCHEMA`` columns and is evaluated only once. Edges are undirected, and duplicates
    are allowed.
    """
    edges = workspace.narrow_table(
        edges.select("node", "target").where("node != target")
    )
    n_edges = n_input_edges = edges.count()
    n_tasks = task_count(edges.sparkSession, 2 * n_input_edges, _EDGES_PER_TASK)
    edges = workspace.table(
        edges.mapInArrow(partial(_merge_batches, n_tasks), _PARTITIONED_EDGE_SCHEMA)
    )
    endpoint_cycle = cycle([["target"], ["node"]])
    while True:
        # Updating both endpoints converges in the fewest iterations, but can double the edge count of a long chain.
        renewed_at = (
            ["node", "target"] if n_edges <= 2 * n_input_edges else next(endpoint_cycle)
        )
        # Nodes in a partition that share a target are merged locally, so the target's partition needs only one of them.
        inbound = edges.where("node_task != target_task").groupBy(
            "target", "target_task", "node_task"
        )
        inbound = inbound.agg(F.min("node").alias("node")).select(
            "node", "target", "target_task"
        )
        shuffled = (
            edges.selectExpr("node", "target", "node_task AS task")
            .union(inbound)
            .repartitionById(n_tasks, "task")
        )
        schema = f"{_PARTITIONED_EDGE_SCHEMA}, own boolean, settled boolean"
        edges = workspace.narrow_table(
            shuffled.mapInArrow(partial(_merge_partition, n_tasks, renewed_at), schema)
        )
        n_edges, n_converged = edges.agg(count("*"), count_if("settled")).first()
        if n_edges == n_converged:
            labels = edges.where("own").select("node", "component")
            return labels.union(labels.select("component", "component").distinct())


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each zero-indexed node, using a vectorized union-find over the edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


class _Subgraph:
    """An in-memory subset of the edges, with nodes indexed in ascending order and merged into local components."""

    def __init__(self, edges: pa.RecordBatch, n_tasks: int):
        self.nodes, node_idx = np.unique(
            np.concatenate([edges["node"], edges["target"]]), return_inverse=True
        )
        self.ends = dict(zip(("node", "target"), node_idx.reshape(2, -1)))
        self.roots = find_local_roots(len(self.nodes), *self.ends.values())
        self.n_tasks = n_tasks
        self.tasks = (mix(self.nodes) % n_tasks).astype(np.int32)

    def relinked(self, members: np.ndarray) -> dict[str, np.ndarray]:
        """Return edges that connect ``members`` to their roots. Every edge points to a smaller node."""
        members = np.union1d(members, self.roots[members])
        group_keys = self.roots[members] * self.n_tasks + self.tasks[members]
        _, first_idx, group_idx = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        representatives = members[first_idx][group_idx]
        targets = np.where(
            representatives == members, self.roots[members], representatives
        )
        members, targets = members[members != targets], targets[members != targets]
        return {
            "node": self.nodes[members],
            "target": self.nodes[targets],
            "node_task": self.tasks[members],
            "target_task": self.tasks[targets],
            "component": self.nodes[self.roots[members]],
        }


def _merge_batches(
    n_tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge edges map-side before the first shuffle, which also reduces skew from high-degree nodes."""
    for batch in batches:
        graph = _Subgraph(batch, n_tasks)
        yield pa.record_batch(graph.relinked(np.arange(len(graph.nodes))))


def _merge_partition(
    n_tasks: int, renewed_at: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one merge iteration on a partition.

    The roots have converged once every cross-partition edge points to the root in both of its partitions.
    """
    input_batches = list(batches)
    if not input_batches:
        return
    graph = _Subgraph(pa.concat_batches(input_batches), n_tasks)
    task = input_batches[0]["task"][0].as_py()
    nodes, targets = graph.ends.values()
    cross_partition_targets = targets[graph.tasks[nodes] != graph.tasks[targets]]
    converged = (graph.roots[cross_partition_targets] == cross_partition_targets).all()
    to_update = np.any(
        [graph.tasks[graph.ends[endpoint]] == task for endpoint in renewed_at], axis=0
    )
    edges = graph.relinked(
        np.concatenate(
            [nodes[to_update], targets[to_update], np.flatnonzero(graph.tasks == task)]
        )
    )
    yield pa.record_batch(
        edges
        | {
            "own": edges["node_task"] == task,
            "settled": np.full(len(edges["node"]), converged),
        }
    )
