"""Near-duplicate detection among embeddings by PCA-ordered, tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity but
concentrates it in the leading dimensions. After a partial dot product, the remaining dimensions
contribute at most the product of the two suffix norms, so a comparison stops as soon as this upper
bound falls below the threshold. Tile pairs that are too far apart on the leading axes are pruned.

The search is exact. Its cost depends on the data: if the vectors are spread evenly over all
directions, no tile pair can be pruned, and the cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.llm.block_tree import pack_blocks, pair_blocks
from lagwright.llm.components import connected_components, union_links
from lagwright.llm.corpus import tune_for_text
from lagwright.operators.batches import to_list_array, to_matrix
from lagwright.operators.skew import GROUP_ROWS, Lookup
from lagwright.sources.scratch import materialize
from lagwright.sources.tables import create_small_dataframe

MIN_COSINE = 0.9
TILE_VECTORS = 8192

# A tile is shuffled as a single row, so it holds fewer vectors when their dimension is high.
_TILE_VALUES = 1 << 21

_BOX_AXES = 8
_STEP_AXES = 16
_PATCH_VECTORS = 512

# Bounds are computed in single precision. This margin is far wider than their rounding error.
_MARGIN = 1e-3

_LINK_SCHEMA = "node bigint, other bigint, n_links bigint"


class _Tile(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    steps: list[np.ndarray]


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Each input row (``vec_id``, ``embedding``) produces one row with ``vec_id``, ``n_links`` (the
    number of other rows linked directly) and ``component_id`` (the smallest id in its connected
    component). Duplicate rows link to each other. Vectors that are null, empty or zero, or that
    contain a null or non-finite value, have no links. Vectors of different dimensions are never
    linked to each other. A row with a null id has no links and a null component.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    spark = embeddings.sparkSession
    tune_for_text(spark)
    # Defer upcasting float32 input until it is used, which halves the size of the tiles.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        F.isnotnull("vec_id")
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    vec_id = F.col("vec_id").cast("bigint")
    vectors_df = embeddings.select(vec_id, F.when(is_valid, vector).alias("vector"))
    distinct_df = materialize(
        vectors_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias(GROUP_ROWS))
    )
    dim_counts = (
        distinct_df.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    link_dfs = [
        _find_links(
            distinct_df.filter(F.size("vector") == dim), dim, min_cosine, tile_vectors
        )
        for dim, _ in dim_counts
    ]
    # A vector in a large group is emitted once for every tile that it has links into.
    links_df = materialize(
        reduce(
            DataFrame.union, link_dfs, create_small_dataframe(spark, [], _LINK_SCHEMA)
        )
        .groupBy("node", "other")
        .agg(F.sum("n_links").alias("n_links"))
    )
    linked_nodes_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.expr(f"zeroifnull(n_links) + {GROUP_ROWS} - 1"))
        .filter("n_links > 0")
        .join(connected_components(links_df), "node", "left")
    )
    valid_df = Lookup.of(linked_nodes_df).attach(
        vectors_df.dropna(), ["vector"], salt_by="vec_id"
    )
    return valid_df.unionByName(
        vectors_df.filter("vector IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, node, vec_id) AS component_id",
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact and keeps squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_principal_axes(distinct_df: DataFrame, dim: int) -> np.ndarray:
    """Return the unit vectors' second-moment eigenvectors as columns, largest eigenvalue first."""

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(to_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    moments_df = distinct_df.select("vector").mapInArrow(
        accumulate_moments, "cell bigint, moment double"
    )
    flat_indices, sums = moments_df.groupBy("cell").sum("moment").toArrow().columns
    lower_triangle = np.bincount(flat_indices, sums, dim * dim).reshape(dim, dim)
    return np.ascontiguousarray(np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1])


def _find_links(
    distinct_df: DataFrame, dim: int, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return each linked vector's link count and local component root, per tile pair."""
    axes = _compute_principal_axes(distinct_df, dim)
    max_distance = math.sqrt(2 - 2 * (min_cosine - _MARGIN))

    def project_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading_coords = (
                _l2_normalize(to_matrix(batch["vector"])) @ axes[:, :_BOX_AXES]
            )
            yield batch.append_column("leading", to_list_array(leading_coords))

    def pack_tile(rows: pa.Table) -> dict:
        leading_coords = to_matrix(rows["leading"])
        return {
            "low": leading_coords.min(axis=0),
            "high": leading_coords.max(axis=0),
            "ids": rows["node"].to_numpy(),
            "copies": rows[GROUP_ROWS].to_numpy(),
            "values": to_matrix(rows["vector"]).ravel(),
        }

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                blocks = [left] if left["block"] == right["block"] else [left, right]
                yield _link_tiles(
                    [_unpack_tile(block, axes) for block in blocks], min_cosine
                )

    box_axes = range(min(dim, _BOX_AXES))

    def may_match(left: Column, right: Column) -> Column:
        gaps = (
            F.greatest(
                left.low[axis] - right.high[axis], right.low[axis] - left.high[axis]
            )
            for axis in box_axes
        )
        return sum(F.greatest(gap, F.lit(0.0)) ** 2 for gap in gaps) <= max_distance**2

    projected_df = distinct_df.mapInArrow(
        project_vectors, f"{distinct_df.schema.toDDL()}, leading array<double>"
    )
    projected_df = projected_df.withColumn(
        "cell", F.transform("leading", lambda x: F.floor(2 * x / max_distance))
    )
    tile_schema = (
        "low array<double>, high array<double>, ids array<bigint>, copies array<bigint>, "
        f"values {dict(distinct_df.dtypes)['vector']}"
    )
    tile_vectors = min(tile_vectors, math.ceil(_TILE_VALUES / dim))
    tiles = pack_blocks(
        projected_df, ["cell", "leading", "node"], tile_vectors, pack_tile, tile_schema
    )
    bounding_box_aggs = {
        "low": F.array(*(F.min(F.col("low")[axis]) for axis in box_axes)),
        "high": F.array(*(F.max(F.col("high")[axis]) for axis in box_axes)),
    }
    return pair_blocks(tiles, bounding_box_aggs, may_match).mapInArrow(
        compare_tiles, _LINK_SCHEMA
    )


def _unpack_tile(block: pa.StructScalar, axes: np.ndarray) -> _Tile:
    """Unpack a block into a tile, splitting its rotated vectors into steps.

    Each step holds a slice of dimensions, then the suffix norms excluding and including that slice.
    """
    ids, copies, values = (
        block[name].values.to_numpy() for name in ("ids", "copies", "values")
    )
    vectors = _rescale(values.reshape(len(ids), -1))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    rotated = (vectors @ axes / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    steps = []
    next_suffix_norm = np.zeros(len(ids), dtype=np.float32)
    for start in reversed(range(0, len(axes), _STEP_AXES)):
        coords = rotated[:, start : start + _STEP_AXES]
        suffix_norm = np.hypot(next_suffix_norm, np.linalg.norm(coords, axis=1))
        steps.insert(0, np.column_stack([coords, next_suffix_norm, suffix_norm]))
        next_suffix_norm = suffix_norm
    return _Tile(ids, copies, vectors, squared_norms, steps)


def _filter_candidates(
    left: _Tile,
    right: _Tile,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the indices that are in a pair whose cosine upper bound never falls below the threshold.

    The bound starts at 1. Each step adds its partial dot product and replaces the previous product
    of suffix norms with the new one, all in a single matrix multiplication.
    """
    bound_delta = None
    for left_step, right_step in zip(left.steps, right.steps, strict=True):
        signed_step = left_step[left_idx]
        signed_step[:, -1] *= -1
        products = signed_step @ right_step[right_idx].T
        bound_delta = (
            products
            if bound_delta is None
            else np.add(bound_delta, products, out=products)
        )
        is_candidate = bound_delta >= min_cosine - 1 - _MARGIN
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        if not row_mask.any():
            break
        if row_mask.mean() * col_mask.mean() < 0.5:
            left_idx = left_idx[row_mask]
            right_idx = right_idx[col_mask]
            bound_delta = bound_delta[row_mask][:, col_mask]
            row_mask = row_mask[row_mask]
            col_mask = col_mask[col_mask]
    return left_idx[row_mask], right_idx[col_mask]


def _link_tiles(tiles: list[_Tile], min_cosine: float) -> pa.RecordBatch:
    """Count the links within one tile or between two, without materializing the full edge list."""
    left, right = tiles[0], tiles[-1]
    ids = np.concatenate([tile.ids for tile in tiles])
    right_offset = len(ids) - len(right.ids)
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), dtype=np.int64)
    for left_idx, right_idx in product(
        _split_into_patches(left), _split_into_patches(right)
    ):
        if left is right and left_idx[0] > right_idx[0]:
            continue
        left_idx, right_idx = _filter_candidates(
            left, right, left_idx, right_idx, min_cosine
        )
        if not len(left_idx):
            continue
        norm_products = np.sqrt(
            np.outer(left.squares[left_idx], right.squares[right_idx])
        )
        is_link = (
            left.vectors[left_idx] @ right.vectors[right_idx].T / norm_products
            >= min_cosine
        )
        is_link &= left_idx[:, None] < right_idx + right_offset
        n_links[left_idx] += is_link @ right.copies[right_idx]
        n_links[right_idx + right_offset] += left.copies[left_idx] @ is_link
        rows, columns = np.nonzero(is_link)
        union_links(roots, left_idx[rows], right_idx[columns] + right_offset)
    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": ids[has_links],
            "other": ids[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _split_into_patches(tile: _Tile) -> list[np.ndarray]:
    size = len(tile.ids)
    return np.split(np.arange(size), range(_PATCH_VECTORS, size, _PATCH_VECTORS))
