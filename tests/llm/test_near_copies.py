"""Tests that SimHash and embedding near-duplicate groups match brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagwright.llm import embedding_dedup, jobs
from lagwright.llm.components import connected_components
from lagwright.llm.embedding_dedup import group_similar_embeddings
from lagwright.llm.simhash import drop_near_duplicates, gray_rank, group_by_simhash
from lagwright.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    read_texts,
    sorted_rows,
    with_conflicting_columns,
)

HEX_FINGERPRINT_COLUMNS = (
    "doc_id",
    "lower(lpad(hex(fingerprint), 16, '0'))",
    "component_id",
)


def test_connected_components_of_chains_and_stars_too_large_for_one_task(
    spark, strained
):
    random_edges = np.random.default_rng(0).integers(2000, 2500, (200, 2)).tolist()
    edges = [(n, n + 1) for n in range(-5, 400)] + [
        (1500, n) for n in range(1000, 1300)
    ]
    edges += [(a, b) for a, b in random_edges if a != b] + [(3, 2), (3, 2)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node bigint, other bigint")
    )
    assert sorted_rows(components_df) == sorted_rows(
        brute_force.components(edges).items()
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(100).selectExpr("xxhash64(id) AS rank")
    gray_code = F.expr("rank ^ shiftrightunsigned(rank, 1)")
    assert ranks_df.filter(gray_rank(gray_code) != F.col("rank")).isEmpty()


def test_simhash_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.simhash_groups(read_texts(sample_dir))
    assert sorted_rows(jobs.simhash_near_dedup(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "shingle_words", "block"), [(2, 3, 5), (9, 2, 1000)]
)
def test_simhash_handles_overlapping_texts_and_edge_case_rows(
    spark, strained, distance, shingle_words, block
):
    words = generate_text(1, 700).split()
    rows = [(1000 - n, " ".join(words[n : n + 400])) for n in range(0, 300, 2)]
    rows += [(2000 + n, "a third of all rows") for n in range(300)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one"),
        (6, "ÉTÉ x"),
        (7, "été x"),
    ]
    rows += [(8, "a\x0bb  C\r\nd"), (9, "a b c d"), (9, "a b c d"), (None, "a b c d")]
    rows += [(-1, generate_text(2, 30_000)), (10, "a b c a b c a b")]
    groups_df = group_by_simhash(documents(spark, rows), shingle_words, distance, block)
    expected = brute_force.simhash_groups(rows, distance, shingle_words)
    assert sorted_rows(groups_df.selectExpr(*HEX_FINGERPRINT_COLUMNS)) == sorted_rows(
        expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, [(3, "a b c"), (1, "A b  c"), (2, "other words"), (None, "a b c")]
    )
    assert sorted_rows(drop_near_duplicates(docs)) == sorted_rows(
        docs.filter("NOT doc_id <=> 3")
    )


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
    empty_df = create_small_dataframe(
        spark, [], "vec_id bigint, embedding array<float>"
    )
    assert group_similar_embeddings(empty_df).collect() == []


def test_embedding_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    expected = [(*row, row[0] == row[2]) for row in brute_force.embedding_groups(rows)]
    assert sorted_rows(jobs.embedding_near_dedup(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("tile_vectors", [30, 5000])
def test_groups_embeddings_near_similarity_threshold(spark, tile_vectors):
    rng = np.random.default_rng(1)
    scales = 0.9 ** np.arange(40)
    centroids = rng.normal(size=(25, 40)) * scales
    vectors = centroids[rng.integers(25, size=1200)] + 0.4 * scales * rng.normal(
        size=(1200, 40)
    )
    rows = list(
        zip(rng.permutation(1200).tolist(), vectors.astype(np.float32).tolist())
    )
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    expected = brute_force.embedding_groups(rows)
    assert sorted_rows(
        group_similar_embeddings(embeddings_df, tile_vectors=tile_vectors)
    ) == sorted_rows(expected)
    assert 25 < len({row[2] for row in expected}) < 600


def test_tile_size_is_capped_for_high_dimensional_vectors(spark, monkeypatch):
    tile_sizes = []

    def spy_pair_blocks(tiles_df, *args, original_fn=embedding_dedup.pair_blocks):
        tile_sizes.extend(
            size for (size,) in tiles_df.select(F.size("values")).collect()
        )
        return original_fn(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "pair_blocks", spy_pair_blocks)
    monkeypatch.setattr(embedding_dedup, "_TILE_VALUES", 2000)
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(10, 200)), (6, 1)) + 0.3 * rng.normal(
        size=(60, 200)
    )
    rows = list(enumerate(vectors.tolist()))
    groups_df = group_similar_embeddings(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )
    assert sorted_rows(groups_df) == sorted_rows(brute_force.embedding_groups(rows))
    assert sum(tile_sizes) == vectors.size and max(tile_sizes) <= 2000


def test_handles_edge_case_vectors_and_large_duplicate_group(spark, strained):
    matching_angle = math.acos(0.9 + 1e-12)
    non_matching_angle = math.acos(0.9 - 1e-12)
    rows = [(100 + n, [0.0, 0.0, 2.0]) for n in range(300)] + [
        (1, [1.0, 0.0, 0.0]),
        (2, [math.cos(matching_angle), math.sin(matching_angle), 0.0]),
        (3, [math.cos(non_matching_angle), -math.sin(non_matching_angle), 0.0]),
        (4, [0.0, 1e-201, 1e-200]),
        (5, [-0.0, 1e199, 1e200]),
        (6, [-1.0, 0.0, 0.0]),
        (6, [-1.0, 0.0, 0.0]),
        (7, [1.0, 0.0]),
        (8, [2.0, 0.1]),
        (None, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf] * 3,
    ]
    rows += enumerate(2 * invalid_vectors, start=10)
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )
    expected = brute_force.embedding_groups(rows)
    assert sorted_rows(group_similar_embeddings(embeddings_df)) == sorted_rows(expected)
    assert {(2, 1, 1), (3, 0, 3), (100, 301, 4), (8, 1, 7), (15, 0, 15)} <= set(
        expected
    )
