"""Tests that group moments are pre-aggregated before the shuffle and match a direct computation."""

import numpy as np
import pytest

from lagwright.operators.moments import MAX_BUFFERED_GROUPS, Moments, moments_by_group
from tests.test_query_plans import count_shuffles_with_column

COLUMNS = ["a", "b", "c"]


def make_grouped_df(spark, key_expr: str):
    value_exprs = (
        "sin(id) AS a",
        "1e6 + cos(id) AS b",
        "3D AS c",
        "double(id % 7) AS weight",
    )
    return spark.range(16 * MAX_BUFFERED_GROUPS, numPartitions=2).selectExpr(
        "id", key_expr, *value_exprs
    )


def test_rows_are_aggregated_before_shuffle(spark):
    moments = moments_by_group(make_grouped_df(spark, "id % 3 AS k"), ["k"], COLUMNS)
    assert count_shuffles_with_column(moments, "values") == 0


@pytest.mark.parametrize(
    "key", ["if(id % 50 = 1, id % 3000, NULL) AS k", "id DIV 6 AS k"]
)
def test_moments_match_reference_for_low_and_high_cardinality_keys(spark, key):
    df = make_grouped_df(spark, key)
    actual = dict(moments_by_group(df, ["k"], COLUMNS).fillna(-1).collect())
    for k, group in df.where("weight > 0").fillna(-1).toPandas().groupby("k"):
        expected = Moments.of(group[COLUMNS].to_numpy(), group["weight"].to_numpy())
        np.testing.assert_allclose(
            actual.pop(k), expected.flatten(), rtol=1e-9, atol=1e-8
        )
    assert not actual
