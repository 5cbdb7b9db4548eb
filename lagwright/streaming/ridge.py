"""Streaming jobs for ridge model scoring and incremental training on feature rows."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lagwright.operators.ridge import ALPHA, summarise
from lagwright.schema import FORECAST_SCHEMA
from lagwright.sources.model_files import ModelCheckpointStore, load_model
from lagwright.sources.submission_files import CSV_OPTIONS, read_submission
from lagwright.streaming.base import StreamJob, launch


class RidgeScoringStream:
    """Scores incoming feature rows with a saved model and appends the results to a CSV submission.

    Scoring is stateless, and Spark's file sink commits each batch's files exactly once.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model_root: str):
        self.spark = spark
        self.folder = output_dir
        self.model_root = model_root
        self._submission = f"{output_dir}/submission"

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Score with the latest model at ``trigger_interval``, or until caught up if it is None."""
        forecasts_df = load_model(self.spark, self.model_root).predict(stream_df, "id")
        writer = forecasts_df.select(*FORECAST_SCHEMA.names).writeStream.format("csv")
        return launch(
            writer.options(path=self._submission, **CSV_OPTIONS),
            self.folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the submission rows written so far."""
        return read_submission(self.spark, self._submission)


class RidgeUpdateStream(StreamJob):
    """Incrementally updates the ridge coefficients from complete, labelled feature rows.

    Each batch adds its moments to the stored ones, so no row is read twice and the model exactly
    matches a fit on all rows. Each input's median and scale are fixed by the initial training rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str, alpha: float = ALPHA):
        super().__init__(spark, output_dir)
        self.alpha = alpha
        self.fits = ModelCheckpointStore(spark, output_dir)

    def initialise(self, train_df: DataFrame) -> None:
        """Fit the initial model if none exists. If ``train_df`` is empty, inputs stay unscaled."""
        if self.fits.versions():
            return
        (summary,) = summarise(train_df)
        scaler = summary.scaler
        q1, median, q3 = np.nan_to_num([scaler.q1, scaler.median, scaler.q3])
        scaler = replace(scaler, q1=q1, median=median, q3=q3)
        self.fits.save(replace(summary, scaler=scaler), self.alpha, 0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fits.save(
            self.fits.load(before=batch_id).including(batch_df), self.alpha, batch_id
        )

    def read(self) -> DataFrame:
        """Return the current coefficients."""
        return self.fits.models.read().select("term", "coefficient")
