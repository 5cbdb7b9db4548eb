"""Train and score ridge models on precomputed feature tables from any source.

Features are selected by exclusion, so any additional numeric column is used. No features are
derived from a raw panel, and training rows with missing values are imputed instead of dropped. The
input is a Parquet path or the ``features`` folder in a feature job's output.
"""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from lagwright.functions.values import double, finite_or_null, to_double_array, quoted
from lagwright.operators.quantiles import exact_quantiles
from lagwright.operators.ridge import ALPHA, fit_ridge
from lagwright.operators.skew import Lookup
from lagwright.operators.target_means import all_time_means, with_fitted_means
from lagwright.plans.ridge import MODEL_FOLDER, submit
from lagwright.schema import ENCODED_KEYS, LABEL_COLUMNS, TEXT_KEYS, SchemaError
from lagwright.sources.feature_tables import (
    TEST_FOLDER,
    TRAIN_FOLDER,
    read_any_features,
)
from lagwright.sources.model_files import (
    load_model_with_table,
    model_to_dataframe,
    save_model_with_table,
)
from lagwright.sources.scratch import resolve_output_folder, materialize

NON_INPUT_COLUMNS = ("id", "group_id", *TEXT_KEYS, "ts_index", *LABEL_COLUMNS)

# The column in which pandas stores the index of a filtered DataFrame.
_PANDAS_INDEX_COLUMN = "__index_level_0__"

_FITTED_MEANS = ("code_mean", "sub_category_mean")
_MEANS_TABLE = "target_means"


def fit_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    exclude: Collection[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit and save a ridge model on the numeric columns of a stored training table.

    IDs, keys, the time index, labels and ``exclude`` are omitted, and target means per code and
    category are added. Missing features are imputed with the training median, or 0 if there is none.
    Scaling statistics and bounds use all rows; the fit uses rows with a target and a positive weight.
    """
    train_df = read_any_features(spark, data_dir, TRAIN_FOLDER)
    excluded_columns = {
        *NON_INPUT_COLUMNS,
        _PANDAS_INDEX_COLUMN,
        *_FITTED_MEANS,
        *exclude,
    }
    stored_features = sorted(_numeric_columns(train_df) - excluded_columns)
    value_columns = [*stored_features, *LABEL_COLUMNS]
    input_columns = [*stored_features, *_FITTED_MEANS]
    _require_columns(train_df, ENCODED_KEYS, value_columns, "the training table")

    means = all_time_means(
        train_df.selectExpr(
            *ENCODED_KEYS, f"{_to_finite_double('y_target')} AS y_target"
        )
    )
    encoded_df = _with_means(
        train_df,
        "id" if "id" in train_df.columns else "xxhash64(*)",
        value_columns,
        means,
    )
    if not means.fits_broadcast:
        encoded_df = materialize(encoded_df)
    quoted_columns = [quoted(name) for name in input_columns]
    medians = np.nan_to_num(exact_quantiles(encoded_df, quoted_columns, [0.5])[0, 0])
    imputed_df = encoded_df.selectExpr(
        *(
            f"coalesce({x}, {double(median)}) AS {x}"
            for x, median in zip(quoted_columns, medians)
        ),
        "y_target",
        "if(y_target IS NULL, NULL, weight) AS weight",
    )
    model = fit_ridge(imputed_df, input_columns, alpha)
    save_model_with_table(
        model, f"{output_dir}/{MODEL_FOLDER}", _MEANS_TABLE, means.table
    )
    return model_to_dataframe(spark, model).select(
        "term", "coefficient", "raw_coefficient"
    )


def score_stored_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score a stored test table with the model from ``fit_stored_table`` and write the submission.

    ``n_imputed`` counts each row's missing features. A missing column raises ``SchemaError``.
    """
    model, means_df = load_model_with_table(
        spark, f"{output_dir}/{MODEL_FOLDER}", _MEANS_TABLE
    )
    test_df = read_any_features(spark, data_dir, TEST_FOLDER)
    value_columns = [name for name in model.scaler.inputs if name not in _FITTED_MEANS]
    _require_columns(test_df, ["id", *ENCODED_KEYS], value_columns, "the test table")
    encoded_df = _with_means(test_df, "id", value_columns, Lookup.of(means_df))
    forecasts_df = model.predict(
        encoded_df, "id", f"{model.scaler.count_imputed()} AS n_imputed"
    )
    return submit(forecasts_df.drop("raw_prediction"), output_dir)


def stored_tables_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and score directly on the stored panels, without computing history features."""
    folder = resolve_output_folder(spark, output_dir)
    fit_stored_table(spark, f"{data_dir}/panel_train.parquet", folder)
    return score_stored_table(spark, f"{data_dir}/panel_test.parquet", folder)


def _numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def _require_columns(
    df: DataFrame,
    keys: Collection[str],
    numeric_columns: Sequence[str],
    table_name: str,
) -> None:
    missing_columns = (set(keys) - set(df.columns)) | (
        set(numeric_columns) - _numeric_columns(df)
    )
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks a usable column {', '.join(sorted(missing_columns))}"
        )


def _to_finite_double(column: str) -> str:
    return finite_or_null(f"CAST({quoted(column)} AS DOUBLE)")


def _with_means(
    df: DataFrame, id_expr: str, value_columns: Sequence[str], means: Lookup
) -> DataFrame:
    """Cast the value columns to finite doubles or null, and add the fitted target means.

    The values are packed into a single array column for the lookup.
    """
    pack_expr = f"{to_double_array(map(_to_finite_double, value_columns))} AS values"
    packed_df = df.selectExpr(
        f"CAST({id_expr} AS STRING) AS id", *ENCODED_KEYS, pack_expr
    )
    unpack_exprs = (
        f"get(values, {index}) AS {quoted(name)}"
        for index, name in enumerate(value_columns)
    )
    return with_fitted_means(packed_df, means).selectExpr(
        "id", *unpack_exprs, *_FITTED_MEANS
    )
