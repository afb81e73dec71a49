"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss recomputes at most one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize, create_scratch_folder, scratch_scope

EDGES_PER_TASK = 250_000
# Maximum Arrow batches a task holds in memory, regardless of skew (two million edges by default).
_BATCHES_PER_CHUNK = 200


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every `ancestor` of each `node` with its `distance`, given at most one `parent` per node.

    Uses pointer doubling: in each iteration, a node inherits the known ancestors of its farthest
    ancestor. Cycles terminate once no new pairs are found, and a node is never its own ancestor.
    """
    ancestors = edges.filter("parent != node").selectExpr(
        "node", "parent AS ancestor", "1 AS distance"
    )
    max_distance, frontier = 1, ancestors
    while not frontier.isEmpty():
        next_hops = ancestors.selectExpr(
            "node AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        new_ancestors = materialize(
            lookup_join(
                frontier.selectExpr("node", "ancestor AS via"),
                next_hops,
                "via",
                "inner",
            )
            .filter("ancestor != node")
            .join(ancestors, ["node", "ancestor"], "left_anti")
            .drop("via")
        )
        ancestors = ancestors.unionByName(new_ancestors)
        max_distance = 2 * max_distance
        frontier = new_ancestors.filter(col("distance") == max_distance)
    return ancestors


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, given materialized, undirected edges (`source`, `target`).

    Each task contracts its edges to one root per local component. When tasks assign different roots
    to the same node, those roots are connected to form a much smaller graph for the next iteration.
    Roots are chosen by a hash that is reseeded every iteration, so even a long chain shrinks by a
    constant factor. A node's edges may span any number of partitions.

    The partition count shrinks with the graph, so few iterations are needed. Only the labels are persisted.
    """
    spark = edges.sparkSession
    labels_path = create_scratch_folder(spark)
    with scratch_scope():
        _label_by_contraction(edges, edges_per_task).write.parquet(
            labels_path, "append"
        )
    return spark.read.schema("node bigint, component bigint").parquet(labels_path)


def _label_by_contraction(edges: DataFrame, edges_per_task: int) -> DataFrame:
    labels, n_edges = None, edges.count()
    for seed in count():
        by_source = edges.hint("rebalance", "source").coalesce(
            ceil(n_edges / edges_per_task) or 1
        )
        local_roots = materialize(_contract_partitions(by_source, seed))
        roots = local_roots.groupBy("node").agg(
            min_by("root", _hash_priority("root", seed)).alias("component")
        )
        if labels is None:
            labels = roots
        else:
            merged = lookup_join(labels, roots.toDF("component", "merged"), "component")
            labels = materialize(
                merged.select(
                    "node", coalesce("merged", "component").alias("component")
                )
            )
        edges = materialize(
            local_roots.join(roots, "node")
            .filter("root != component")
            .selectExpr("root AS source", "component AS target")
            .distinct()
        )
        if not (n_edges := edges.count()):
            return labels


def _hash_priority(node_col: str, seed: int) -> Column:
    return xxhash64(node_col, lit(seed))


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `root`, the lowest-priority node connected to it within a bounded chunk of edges."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield contract_chunk(chunk)

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, *priorities = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        # Index the nodes in priority order, so that the smallest index becomes the root.
        nodes, first_indices, endpoints = np.unique(
            [source, target], return_index=True, return_inverse=True
        )
        by_priority = np.argsort(
            np.concatenate(priorities)[first_indices], kind="stable"
        )
        nodes = nodes[by_priority]
        endpoints = np.argsort(by_priority)[endpoints.reshape(2, -1)]
        # Union-find: link each edge's larger root to the smaller and compress paths until no edge spans two trees.
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    prioritized = edges.select(
        "source",
        "target",
        _hash_priority("source", seed),
        _hash_priority("target", seed),
    )
    return prioritized.mapInArrow(contract_chunks, "node bigint, root bigint")
