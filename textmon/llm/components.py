"""Distributed connected components for graphs with any edge count or component size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmon.llm.scratch import Scratch
from textmon.operators.lookups import skew_safe_join

LINKS_PER_TASK = 1_000_000

_LINK_SCHEMA = "id bigint, root bigint"


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``id`` to its component's smallest id as ``root``, omitting the roots themselves.

    ``edges_df`` is a materialized table of (id, root) pairs. Two steps alternate, as in the
    small-star and large-star method of Kiveris et al. (2014): each task contracts its partition's
    edges into stars, then pointer jumping moves each node to its root's root. Neither step groups
    by component, so a giant component stays distributed across all tasks.
    """
    edges_df = edges_df.select("id", "root").filter(F.col("id") != F.col("root"))
    while (n_partitions := math.ceil(edges_df.count() / LINKS_PER_TASK)) > 1:
        stars_df = scratch.table(
            edges_df.repartition(n_partitions, "id").mapInArrow(
                _contract_partition, _LINK_SCHEMA
            )
        )
        parents_df = stars_df.groupBy(F.col("id").alias("root")).agg(
            F.min("root").alias("higher")
        )
        joined_df = scratch.table(
            skew_safe_join(stars_df, parents_df, ["root"], spread_by=["id"], how="left")
        )
        has_converged = (F.count("higher") == 0) & (
            F.count("id") == F.count_distinct("id")
        )
        if joined_df.agg(has_converged).first()[0]:
            return stars_df
        edges_df = joined_df.select("id", F.coalesce("higher", "root").alias("root"))
    return scratch.table(
        edges_df.coalesce(1).mapInArrow(_contract_partition, _LINK_SCHEMA)
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes`` - 1."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *node_indices.reshape(2, -1))]
    yield pa.record_batch({"id": nodes[nodes != roots], "root": roots[nodes != roots]})
