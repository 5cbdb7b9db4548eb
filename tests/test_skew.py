"""Tests for lookup joins and key salting."""

import re

import pytest
from pyspark.sql import DataFrame

from lagwright.operators import skew
from lagwright.operators.labels import build_vocabulary, decode_labels, encode_labels
from lagwright.operators.skew import SALT, Lookup, join_on_keys, salt_large_groups
from lagwright.operators.target_means import all_time_means, attach_by_label
from tests.support import assert_same_rows, physical_plan, settings


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return skewed rows: one third share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(6_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def table(spark) -> DataFrame:
    return spark.range(3_000).selectExpr(
        "nullif(id, 0) AS key", "repeat('x', 100) AS value"
    )


def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_threshold(
    spark, rows, table
):
    assert "BroadcastHashJoin" in physical_plan(Lookup.of(table).attach(rows, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        assert "Broadcast" not in physical_plan(Lookup.of(table).attach(rows, ["key"]))


def test_category_means_are_broadcast_when_code_means_exceed_threshold(spark, rows):
    panel_df = rows.selectExpr(
        "id", "string(id) AS code", "string(id % 2) AS sub_category", "1D AS y_target"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        plan = physical_plan(attach_by_label(panel_df, all_time_means(panel_df)))
    assert re.findall(r"(\w+Join) \[(?:coalesce\()?(\w+)", plan) == [
        ("SortMergeJoin", "code"),
        ("BroadcastHashJoin", "sub_category"),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, strained, how):
    salted_df = Lookup.of(table).attach(rows, ["key"], how)
    assert_same_rows(salted_df, join_on_keys(rows, table, ["key"], how))


def test_salting_splits_only_large_groups(rows, strained):
    group_sizes = (
        salt_large_groups(rows, ["key"]).groupBy("key", SALT).count().toPandas()
    )
    assert group_sizes["count"].max() < 300
    assert len(group_sizes) == 1_999 + 9 + 8


def test_hottest_key_is_split_when_large_groups_exceed_limit(
    spark, table, strained, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SALTED_GROUPS", 2)
    skewed_df = spark.range(9_000).selectExpr("id", "if(id < 3000, 77, id % 20) AS key")
    group_sizes = (
        salt_large_groups(skewed_df, ["key"]).groupBy("key", SALT).count().toPandas()
    )
    assert group_sizes["count"].max() <= 300 and sum(group_sizes.key == 77) == 12
    salted_df = Lookup.of(table).attach(skewed_df, ["key"])
    assert_same_rows(salted_df, join_on_keys(skewed_df, table, ["key"], "left"))


def test_label_encoding_uses_code_point_order_and_round_trips(spark):
    labels = ["b", "b", "A", "10", "3", None, "None", "", "\U0001f600", "\uffee"]
    combined_df = spark.createDataFrame(
        [(str(i), label, "s", "c", int(i > 2)) for i, label in enumerate(labels)],
        "id string, code string, sub_code string, sub_category string, is_test int",
    )
    vocabulary = Lookup.of(build_vocabulary(combined_df))
    encoded_df = encode_labels(combined_df, vocabulary)
    assert [row.code for row in encoded_df.orderBy("id").collect()] == [
        5,
        5,
        3,
        1,
        2,
        4,
        4,
        0,
        7,
        6,
    ]
    assert_same_rows(decode_labels(encoded_df, vocabulary), combined_df.fillna("None"))
