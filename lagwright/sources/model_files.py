"""Persist each ridge model as a small Parquet table of coefficients and preprocessing statistics."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from lagwright.operators.batches import to_vector
from lagwright.operators.moments import Moments
from lagwright.operators.ridge import RidgeModel, TrainingSummary
from lagwright.operators.scaling import STATISTICS, Scaler
from lagwright.schema import fields
from lagwright.sources.store import VersionedTable, VersionedOutput
from lagwright.sources.tables import read_folders, create_small_dataframe

INTERCEPT = "intercept"

MODEL_SCHEMA = StructType(
    fields(IntegerType(), "position")
    + fields(StringType(), "term")
    + fields(DoubleType(), "coefficient", "raw_coefficient", *STATISTICS, "scale")
)


def model_to_dataframe(spark: SparkSession, model: RidgeModel) -> DataFrame:
    """Return one row per feature, then an intercept row that stores the target's min and max."""
    target_bounds = {"min_value": model.target_min, "max_value": model.target_max}
    terms = [*model.scaler.inputs, INTERCEPT]
    rows = zip(
        range(len(terms)),
        terms,
        [*model.coefficients, model.intercept],
        [*model.slopes, model.raw_intercept],
        *(
            [*values, target_bounds.get(name)]
            for name, values in model.scaler.statistics().items()
        ),
    )
    return create_small_dataframe(spark, rows, MODEL_SCHEMA).coalesce(1)


def save_model(
    spark: SparkSession, model: RidgeModel, root: str, number: int | None = None
) -> DataFrame:
    """Save a model and return its table. The previous version stays current until the commit."""
    return VersionedTable(spark, root, MODEL_SCHEMA).write(
        model_to_dataframe(spark, model), number
    )


def load_model(spark: SparkSession, root: str, before: int | None = None) -> RidgeModel:
    """Load the latest model losslessly, optionally limited to versions below ``before``."""
    return _read_model(spark, VersionedOutput(spark, root).latest(before))


def save_model_with_table(
    model: RidgeModel, root: str, table_name: str, df: DataFrame
) -> None:
    """Save a model and an auxiliary table needed for scoring in a single commit."""

    def write_artifacts(folder: str) -> None:
        model_to_dataframe(df.sparkSession, model).write.parquet(f"{folder}/parameters")
        df.write.parquet(f"{folder}/{table_name}")

    VersionedOutput(df.sparkSession, root).publish(write_artifacts)


def load_model_with_table(
    spark: SparkSession, root: str, table_name: str
) -> tuple[RidgeModel, DataFrame]:
    """Load the latest model and auxiliary table saved by ``save_model_with_table``."""
    folder = VersionedOutput(spark, root).latest()
    return _read_model(spark, f"{folder}/parameters"), spark.read.parquet(
        f"{folder}/{table_name}"
    )


def _read_model(spark: SparkSession, folder: str) -> RidgeModel:
    table = read_folders(spark, [folder], MODEL_SCHEMA).toArrow().sort_by("position")
    statistics = np.array([to_vector(table[name]) for name in STATISTICS])
    coefficients = to_vector(table["coefficient"])
    scaler = Scaler(tuple(table["term"].to_pylist()[:-1]), *statistics[:, :-1])
    target_min, *_, target_max = statistics[:, -1]
    return RidgeModel(
        scaler, coefficients[:-1], coefficients[-1], target_min, target_max
    )


class ModelCheckpointStore:
    """Stores versioned models and their training moments so that training can be resumed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.models = VersionedTable(spark, f"{folder}/model", MODEL_SCHEMA)
        self._moments = VersionedTable(
            spark, f"{folder}/moments", StructType.fromDDL("flat array<double>")
        )

    def versions(self) -> list[int]:
        """Return the version numbers of the committed models."""
        return list(self.models.committed())

    def save(self, summary: TrainingSummary, alpha: float, number: int) -> None:
        """Solve and save a model, committing it last so that its moments are guaranteed to exist."""
        moments_df = create_small_dataframe(
            self.spark, [(summary.moments.flatten(),)], self._moments.schema
        )
        self._moments.write(moments_df, number)
        save_model(self.spark, summary.solve(alpha), self.models.root, number)

    def model(self, before: int | None = None) -> RidgeModel:
        """Load the latest model, optionally limited to versions below ``before``."""
        return load_model(self.spark, self.models.root, before)

    def load(self, before: int) -> TrainingSummary:
        """Load the training summary of the latest model version below ``before``."""
        model = self.model(before)
        moments = Moments.from_flat(np.array(self._moments.read(before).first().flat))
        return TrainingSummary(
            model.scaler, moments, model.target_min, model.target_max
        )
