"""Connected components by partition-aware star contraction (Park, Park, Myaeng and Kang, 2016).

Nodes are hash-partitioned into buckets of bounded size. Each bucket computes the components of its
local edges and replaces them with stars. A node points to the smallest member in its own bucket,
and only that local root points to the component's minimum. This avoids high-degree nodes, even in
a giant component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import columns, extend_hashes
from hearthledger.llm.frames import get_partition_count
from hearthledger.sources.scratch import materialize

EDGES_PER_BUCKET = 500_000
EDGE_SCHEMA = "node long, bucket long, other long, other_bucket long"
LABELLED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, component long, checksum long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (node, other) with its smallest reachable node, `component`.

    `input_edges` is read more than once, so it should be materialized.
    """
    num_buckets = get_partition_count(
        input_edges.sparkSession, input_edges.count(), EDGES_PER_BUCKET
    )
    edges = input_edges.selectExpr(
        "node",
        f"pmod(xxhash64(node), {num_buckets}) AS bucket",
        "other",
        f"pmod(xxhash64(other), {num_buckets}) AS other_bucket",
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, bucket, other, other_bucket, other, other_bucket, node, bucket)"
            " AS (node, bucket, other, other_bucket)"
        )
        stars = materialize(
            symmetric_edges.groupBy("bucket").applyInArrow(
                _large_star, LABELLED_EDGE_SCHEMA
            )
        )
        if not stars.agg(F.bit_xor("checksum")).first()[0]:
            return stars.filter("component IS NOT NULL").select("node", "component")
        edges = stars.groupBy("bucket").applyInArrow(_small_star, EDGE_SCHEMA)


def update_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge materialized `new_edges` into existing components. Nodes may have any degree."""
    if new_edges.isEmpty():
        return components
    spanning_edges = new_edges.union(components).mapInArrow(
        _reduce_hub_edges, "node long, other long"
    )
    return connected_components(materialize(spanning_edges))


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `doc_id`, defaulting to the id itself if it has no edges."""
    labelled = df.join(
        components.toDF("doc_id", "component").hint("merge"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute component labels for nodes 0 to `num_nodes` - 1 within a single task."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _reduce_hub_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Root each component in a batch at its lowest-degree node, leaving hubs with one edge."""
    for batch in batches:
        endpoints = np.stack(columns(batch, "node", "other"))
        nodes, endpoints, degrees = np.unique(
            endpoints, return_inverse=True, return_counts=True
        )
        order = degrees.argsort(kind="stable")
        nodes, roots = nodes[order], label_local_components(
            len(nodes), *order.argsort()[endpoints]
        )
        edges = pa.record_batch({"node": nodes, "other": nodes[roots]})
        yield edges.filter(nodes != nodes[roots])


class _LocalGraph:
    """The subgraph of one bucket, with nodes indexed in ascending order."""

    def __init__(self, edges: pa.Table) -> None:
        endpoints = np.stack(columns(edges, "node", "other"))
        self.nodes, self.ends = np.unique(endpoints, return_inverse=True)
        self.buckets = np.empty(len(self.nodes), np.int64)
        self.buckets[self.ends] = np.stack(columns(edges, "bucket", "other_bucket"))
        self.labels = label_local_components(len(self.nodes), *self.ends)

    def stars(self, members: np.ndarray) -> dict[str, np.ndarray]:
        """Build one edge from each of the sorted `members` towards its component's minimum."""
        group_keys = self.buckets[members] * len(self.nodes) + self.labels[members]
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        local_roots = members[first_indices][group_ids]
        targets = np.where(members == local_roots, self.labels[members], local_roots)
        return {
            "node": self.nodes[members],
            "bucket": self.buckets[members],
            "other": self.nodes[targets],
            "other_bucket": self.buckets[targets],
        }


def _small_star(edges: pa.Table) -> pa.Table:
    """Contract the edges from the bucket's nodes to their smaller neighbours."""
    graph = _LocalGraph(edges)
    return pa.table(graph.stars(np.arange(len(graph.nodes))))


def _large_star(edges: pa.Table) -> pa.Table:
    """Label the bucket's local nodes, and connect them and their larger neighbours to the labels.

    Both endpoints of an edge XOR a hash of the edge and its label into the checksum, so the
    checksums cancel out across buckets at convergence, when no edge joins two different labels.
    """
    graph = _LocalGraph(edges)
    # Deduplicate edges first, since an edge listed twice would cancel out of the XOR checksum.
    num_nodes = len(graph.nodes)
    sources, neighbours = np.divmod(
        np.unique(graph.ends[0] * num_nodes + graph.ends[1]), num_nodes
    )
    members = np.union1d(sources, neighbours[neighbours > sources])
    parts = (
        np.minimum(sources, neighbours),
        np.maximum(sources, neighbours),
        graph.labels[sources],
    )
    low, high, label = (
        graph.nodes[part[sources != neighbours]].view(np.uint64) for part in parts
    )
    checksum = np.zeros(len(members), np.uint64)
    checksum[0] = np.bitwise_xor.reduce(extend_hashes(extend_hashes(low, high), label))
    components = pa.array(
        graph.nodes[graph.labels[members]], mask=~np.isin(members, sources)
    )
    return pa.table(
        {
            **graph.stars(members),
            "component": components,
            "checksum": checksum.view(np.int64),
        }
    )
