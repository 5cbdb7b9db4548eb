"""Resumable end-to-end forecast pipeline, from raw files to submission."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lagwright.operators.feature_sets import with_features, with_features_as_coded
from lagwright.plans.features import FEATURES_FOLDER, store_features
from lagwright.plans.ridge import (
    AS_CODED_INPUTS,
    RANGE_REPORT_FOLDER,
    SUBMISSION_FOLDER,
    submit_ridge_forecast,
    with_all_time_means,
)
from lagwright.schema import MODEL_INPUTS
from lagwright.sources.feature_tables import read_feature_tables
from lagwright.sources.files import list_names
from lagwright.sources.scratch import resolve_output_folder
from lagwright.sources.store import VersionedOutput
from lagwright.sources.submission_files import read_submission
from lagwright.sources.tables import read_panels


def _begin_run(spark: SparkSession, output_dir: str, as_coded: bool) -> int:
    """Register a new run and return its number. Fail if the folder belongs to another variant."""
    variant = "as_coded" if as_coded else "leakage_free"
    if set(list_names(spark, f"{output_dir}/runs")) - {variant}:
        raise ValueError(f"{output_dir} holds a run of the other variant")
    runs = VersionedOutput(spark, f"{output_dir}/runs/{variant}")
    run_number = max(runs.committed(), default=0) + 1
    runs.publish(lambda folder: None, run_number)
    return run_number


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_coded: bool = False,
    features_only: bool = False,
) -> DataFrame:
    """Run the pipeline stages that have no committed output in ``output_dir``.

    Stages exchange data only through files. Each output is committed under the number of the run
    that wrote it, so partial writes are never read and are recomputed on restart. Returns a
    summary of the outputs in the folder.
    """

    def is_committed(output_name: str) -> bool:
        return bool(VersionedOutput(spark, f"{output_dir}/{output_name}").committed())

    run_number = _begin_run(spark, output_dir, as_coded)
    if not is_committed(FEATURES_FOLDER):
        feature_fn = with_features_as_coded if as_coded else with_features
        store_features(
            *read_panels(spark, data_dir), output_dir, feature_fn, run_number
        )
    if not features_only and not is_committed(RANGE_REPORT_FOLDER):
        tables = read_feature_tables(spark, f"{output_dir}/{FEATURES_FOLDER}")
        input_columns = MODEL_INPUTS
        if as_coded:
            tables = with_all_time_means(tables)
            input_columns = AS_CODED_INPUTS
        submit_ridge_forecast(tables, output_dir, input_columns, number=run_number)
    return _describe_outputs(spark, output_dir)


def _describe_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    def summarize_output(
        name: str, df: DataFrame, value_column: str, run_number: int
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            f"{run_number} AS written_by_run",
            f"min({value_column}) AS value_min",
            f"max({value_column}) AS value_max",
        )

    feature_output = VersionedOutput(spark, f"{output_dir}/{FEATURES_FOLDER}")
    tables = read_feature_tables(spark, feature_output.root)
    summaries = [
        summarize_output(
            f"{split}_features", df, "y_target", max(feature_output.committed())
        )
        for split, df in tables._asdict().items()
    ]
    submission_output = VersionedOutput(spark, f"{output_dir}/{SUBMISSION_FOLDER}")
    if committed_runs := submission_output.committed():
        submission = read_submission(spark, submission_output.latest())
        summaries.append(
            summarize_output(
                "submission", submission, "prediction", max(committed_runs)
            )
        )
    return reduce(DataFrame.union, summaries)


def forecast_run_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the "as coded" forecast with an early stop and two restarts, and summarize its outputs.

    The first run stops after the feature stage, the second completes the pipeline, and the third
    skips every stage. ``written_by_run`` shows that no completed stage was rerun.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_forecast(spark, data_dir, folder, as_coded=True, features_only=True)
    run_forecast(spark, data_dir, folder, as_coded=True)
    return run_forecast(spark, data_dir, folder, as_coded=True)
