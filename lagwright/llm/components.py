"""Connected components of the near-duplicate graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.operators.skew import Lookup
from lagwright.session import block_rows
from lagwright.sources.scratch import materialize


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into ``roots`` in place, mapping each index to the smallest in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with ``component_id``, the smallest id in its component.

    ``edges`` has the id columns ``node`` and ``other``. Randomized contraction merges each node
    into its lowest-hash neighbour until the remaining edges fit in one task. Each round removes
    a constant fraction of the nodes, whether they form chains or stars.
    """
    edges = _deduplicate_links(edges)
    if _fits_one_task(edges):
        return _find_components_in_one_task(edges).withColumnRenamed(
            "root", "component_id"
        )
    roots = materialize(_contract_graph(edges, seed=0))
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return Lookup.of(component_ids).attach(roots, ["root"], salt_by="node").drop("root")


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return materialize(normalized.filter("node != other").distinct())


def _fits_one_task(edges: DataFrame) -> bool:
    return edges.count() <= block_rows(edges.sparkSession)


def _find_components_in_one_task(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if endpoints := [
            np.stack([batch["node"], batch["other"]]) for batch in batches
        ]:
            nodes, positions = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            union_links(roots, *positions.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    return edges.coalesce(1).mapInArrow(find_roots, "node bigint, root bigint")


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Contract the graph recursively, choosing one node of each component as its ``root``."""
    endpoints = F.array("node", "other")
    min_endpoint = F.array_min(
        F.transform(endpoints, lambda x: F.struct(F.xxhash64(x, F.lit(seed)), x))
    )
    parents = materialize(
        edges.select(
            F.explode(endpoints).alias("node"),
            min_endpoint.cast("struct<rank:long,id:long>"),
        )
        .toDF("node", "lower")
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("pick"))
    )
    parent_lookup = Lookup.of(parents)
    for _ in range(2):
        edges = parent_lookup.attach(edges, ["node"], salt_by="other")
        edges = edges.selectExpr("other AS node", "pick AS other")
    edges = _deduplicate_links(edges)
    roots = (
        _find_components_in_one_task(edges)
        if _fits_one_task(edges)
        else _contract_graph(edges, seed + 1)
    )
    return (
        Lookup.of(roots.withColumnRenamed("node", "pick"))
        .attach(parents, ["pick"], salt_by="node")
        .selectExpr("node", "coalesce(root, pick) AS root")
    )
