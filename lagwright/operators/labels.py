"""Label encoding of the text keys, with one vocabulary for the training and test panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.keys import label
from lagwright.operators.ordering import OrderedGroups
from lagwright.operators.skew import Lookup
from lagwright.schema import TEXT_KEYS
from lagwright.sources.scratch import materialize


def build_vocabulary(stacked: DataFrame) -> DataFrame:
    """Index the labels of each text key from 0 in code-point order, and count rows per label.

    Null is treated as the label ``None``. The vocabulary grows with the panel, so it is kept as a
    DataFrame.
    """
    labels_df = stacked.select("is_test", *(label(key).alias(key) for key in TEXT_KEYS))
    counts_df = (
        labels_df.unpivot("is_test", list(TEXT_KEYS), "key_column", "label")
        .groupBy("key_column", "label")
        .agg(
            F.expr("count_if(is_test = 0)").alias("n_train"),
            F.expr("count_if(is_test = 1)").alias("n_test"),
        )
        .withColumn("place", F.lit(1))
    )
    ordered_labels = OrderedGroups.of(materialize(counts_df), ["key_column"], ["label"])
    return ordered_labels.accumulate({"place": F.sum}).selectExpr(
        "key_column",
        "label",
        "CAST(place - 1 AS INT) AS label_index",
        "n_train",
        "n_test",
        "n_train = 0 AS is_unseen",
    )


def _map_labels(
    df: DataFrame, vocabulary: Lookup, source_col: str, target_col: str
) -> DataFrame:
    for key in TEXT_KEYS:
        mapping = vocabulary.part(
            key, [f"{source_col} AS {key}", f"{target_col} AS _translated"]
        )
        df = (
            mapping.attach(df, [key])
            .withColumn(key, F.col("_translated"))
            .drop("_translated")
        )
    return df


def encode_labels(df: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Replace each text key with its label index, or null for out-of-vocabulary labels."""
    labeled_df = df.withColumns({key: label(key) for key in TEXT_KEYS})
    return _map_labels(labeled_df, vocabulary, "label", "label_index")


def decode_labels(df: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Replace each encoded key with its label."""
    return _map_labels(df, vocabulary, "label_index", "label")
