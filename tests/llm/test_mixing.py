"""Tests for source mixing: weighted targets and unbiased sampling with the cube method."""

from collections import Counter

import numpy as np
import pytest

from lagwright.llm import jobs
from lagwright.llm.mixing import (
    LANDING_DOCUMENTS,
    sample_copy_counts,
    fly,
    measure_documents,
    repeat_documents,
    compute_source_targets,
)
from lagwright.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import read_rows, sorted_rows, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("largest", [1, 1000])
def test_flight_phase_preserves_balancing_totals_and_inclusion_probabilities(largest):
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack([np.ones(60), rng.integers(0, largest, 60) + 1])
    initial_probs = rng.uniform(0.05, 0.95, 60)
    outcomes = np.tile(initial_probs, (1000, 1))
    for probs in outcomes:
        fly(probs, balancing_vars, rng)
    np.testing.assert_allclose(
        outcomes @ balancing_vars, np.tile(initial_probs @ balancing_vars, (1000, 1))
    )
    assert (outcomes % 1 > 0).sum(axis=1).max() <= LANDING_DOCUMENTS
    assert outcomes.min() == 0 and outcomes.max() == 1
    assert np.abs(outcomes.mean(axis=0) - initial_probs).max() < 4 * 0.5 / 1000**0.5


def test_job_meets_source_targets(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    doc_sizes = {row["doc_id"]: len(brute_force.words(row["text"])) for row in rows}
    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    targets = brute_force.source_targets(source_sizes)

    mix_pdf = jobs.source_mix(spark, sample_dir).toPandas()
    assert sorted(zip(mix_pdf.doc_id, mix_pdf["size"])) == sorted(doc_sizes.items())
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    for source, group in mix_pdf.groupby("source"):
        assert set(group.source_size) == {source_sizes[source]}
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert group.taken.sum() == pytest.approx(targets[source], rel=0.002)


def test_job_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, "a", "x y z")] * 3 + [(2, "b", "w " * 100)]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix_df = jobs.source_mix(spark, str(tmp_path)).where("doc_id = 1")
    assert (
        mix_df.select("size", "source_size", "target", "taken").collect()
        == [(3, 9, 18, 6)] * 3
    )


def test_blockwise_sampling_of_skewed_source_meets_targets_and_is_deterministic(
    spark, strained
):
    lengths = np.random.default_rng(0).lognormal(3, 1, 3000).astype(int)
    rows = [
        (n, "hot" if n % 3 else f"s{n % 2}", "w " * size)
        for n, size in enumerate(lengths)
    ]
    weights_df = create_small_dataframe(
        spark, [("hot", 1.0), ("s0", 0.5)], "source string, weight double"
    )

    def build_mix_plan(n_partitions: int, seed: int = 0):
        sizes_df = measure_documents(
            create_small_dataframe(spark, rows, SCHEMA).repartition(n_partitions)
        )
        targets_df = compute_source_targets(
            sizes_df, weights_df, total_share=0.7, max_repeats=3
        )
        copy_counts_df = sample_copy_counts(
            sizes_df, targets_df, seed, block_documents=100
        )
        return copy_counts_df.orderBy("doc_id").toPandas()

    mix_pdf = build_mix_plan(2)
    assert mix_pdf.equals(build_mix_plan(7)) and not mix_pdf.equals(
        build_mix_plan(2, seed=1)
    )
    for source, share in {"hot": 2 / 3, "s0": 1 / 3, "s1": 0}.items():
        group = mix_pdf[mix_pdf.source == source]
        target = 0.7 * share * lengths.sum()
        assert abs((group["size"] * group.copies).sum() - target) <= 3
        assert (
            abs(group.copies.sum() - len(group) * target / group["size"].sum())
            <= 1 + 1e-6
        )
        assert np.ptp(group.copies) <= 1


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a b c"), (2, "", None), (3, "B", " "), (4, "a", "x " * 200_000)]
    rows += [(5, "\U0001f600", "a b"), (6, "￮", "a"), (6, "￮", "a"), (None, "a", "y z")]
    docs = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    plan_df = jobs.plan_source_mix(docs)
    source_sizes = {None: 3, "": 0, "B": 0, "a": 200_002, "\U0001f600": 2, "￮": 2}
    targets = dict(plan_df.select("source", "target").collect())
    assert targets == pytest.approx(brute_force.source_targets(source_sizes))
    mixed_df = repeat_documents(docs, plan_df)
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected_counts = [(1, 2), (4, 1), (5, 2), (6, 4), (None, 2)]
    assert sorted_rows(mixed_df.groupBy("doc_id").count()) == sorted_rows(
        expected_counts
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￮", "\U0001f600", None]
    docs = create_small_dataframe(
        spark, [(n, name, "w " * 15) for n, name in enumerate(sources)], SCHEMA
    )
    plan_df = jobs.plan_source_mix(docs, total_share=0.2).orderBy("doc_id")
    assert [row.target for row in plan_df.collect()] == pytest.approx([5, 2, 1, 5, 2])
    assert jobs.plan_source_mix(docs.limit(0)).collect() == []
