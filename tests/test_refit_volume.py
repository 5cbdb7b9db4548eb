"""Tests that an online refit shuffles the stored inputs once and counts each forecast row once."""

from lagwright.schema import MODEL_INPUTS, TEXT_KEYS
from lagwright.streaming.forecasts import OnlineRefitStream
from tests.test_query_plans import count_shuffles_with_column


def test_released_rows_join_stored_inputs_in_one_shuffle(spark, tmp_path, strained):
    job = OnlineRefitStream(spark, str(tmp_path))
    forecasts = spark.range(8).selectExpr(
        "string(id DIV 2) AS id",
        *(f"'a' AS {key}" for key in TEXT_KEYS),
        "1 AS horizon",
        "id AS ts_index",
        f"array_repeat(double(id), {len(MODEL_INPUTS)}) AS given",
        "0 AS model_version",
        "double(-id) AS prediction",
    )
    job.forecasts.write(forecasts, 1)
    ground_truth = spark.createDataFrame(
        [("2", 7.0, 1.0)], "id string, y_target double, weight double"
    )
    released_df = job._released_rows(ground_truth, 2)
    assert count_shuffles_with_column(released_df, "given") == 1
    rows = released_df.select("feature_a", "lag_1", "y_target").collect()
    assert sorted(rows) == [(4.0, -3.0, 7.0), (5.0, 7.0, 7.0)]
