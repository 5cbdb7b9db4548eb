"""Target encoding: mean targets per ``sub_category`` and per ``code``.

Categories have low cardinality, so windows over their raw rows are avoided. Targets are
pre-aggregated, means are computed from the totals, and the result is joined back. Means are
unweighted, ignore missing targets, and are null for a null key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.operators.ordering import OrderedGroups
from lagwright.operators.skew import Lookup, join_on_keys
from lagwright.schema import ENCODED_KEYS

LABEL_KEYS = ("key_column", "label")
ENCODING_FOLDS = 5


def mean_of_totals() -> Column:
    """Return the mean target from ``target_sum`` and ``target_count``."""
    return F.expr("try_divide(target_sum, target_count)").alias("mean")


def compute_target_totals(df: DataFrame, *group_keys: str) -> DataFrame:
    """Sum and count targets per label and ``group_keys``, for both encoded keys in one pass."""
    return (
        df.unpivot([*group_keys, "y_target"], list(ENCODED_KEYS), *LABEL_KEYS)
        .filter("label IS NOT NULL")
        .groupBy(*LABEL_KEYS, *group_keys)
        .agg(
            F.sum("y_target").alias("target_sum"),
            F.count("y_target").alias("target_count"),
        )
    )


def sum_totals(totals: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate partial totals per label and ``group_keys``."""
    return totals.groupBy(*LABEL_KEYS, *group_keys).agg(
        F.sum("target_sum").alias("target_sum"),
        F.sum("target_count").alias("target_count"),
    )


def accumulate_prior_totals(step_totals: DataFrame) -> DataFrame:
    """Compute running totals per label, excluding the current time step."""
    steps = OrderedGroups.by_step(step_totals, LABEL_KEYS, "ts_index")
    return steps.accumulate(
        {"target_sum": F.sum, "target_count": F.sum}, inclusive=False
    )


def attach_by_label(
    df: DataFrame,
    lookup: Lookup,
    on: Sequence[str] = (),
    keys: Sequence[str] = (*ENCODED_KEYS,),
) -> DataFrame:
    """Join a lookup keyed by label and ``on`` to a panel, once for each of the encoded ``keys``.

    Value columns are prefixed per key, e.g. ``mean`` becomes ``category_mean`` and ``code_mean``.
    """
    value_columns = [
        name for name in lookup.table.columns if name not in (*LABEL_KEYS, *on)
    ]
    for key in keys:
        prefix = ENCODED_KEYS[key]
        columns = [
            f"label AS {key}",
            *on,
            *(f"{name} AS {prefix}_{name}" for name in value_columns),
        ]
        df = lookup.part(key, columns).attach(df, [key, *on])
    return df


def all_time_means(train: DataFrame) -> Lookup:
    """Compute each label's overall mean target. This leaks a row's own and future targets."""
    return Lookup.of(compute_target_totals(train).select(*LABEL_KEYS, mean_of_totals()))


def with_fitted_means(df: DataFrame, means: Lookup) -> DataFrame:
    """Set ``code_mean`` and ``sub_category_mean`` from all-time means, using 0 for unseen keys."""
    for key in ENCODED_KEYS:
        key_means = means.part(key, [f"label AS {key}", "mean"])
        df = key_means.attach(df, [key]).withColumn(
            f"{key}_mean", F.expr("coalesce(mean, 0D)")
        )
        df = df.drop("mean")
    return df


def point_in_time_means(
    step_totals: DataFrame, counts: bool = False, at: DataFrame | None = None
) -> Lookup:
    """Compute the mean, and optionally the count, of strictly earlier targets per label and step.

    ``at`` filters the result to its labels and steps, which may make it small enough to broadcast.
    """
    count_columns = [F.col("target_count").alias("count")] if counts else []
    prior_totals = accumulate_prior_totals(step_totals)
    if at is not None:
        prior_totals = join_on_keys(
            prior_totals, at, [*LABEL_KEYS, "ts_index"], "left_semi"
        )
    return Lookup.of(
        prior_totals.select(*LABEL_KEYS, "ts_index", *count_columns, mean_of_totals())
    )


def with_point_in_time_means(df: DataFrame) -> DataFrame:
    """Add target counts and means over strictly earlier steps, avoiding target leakage."""
    means = point_in_time_means(compute_target_totals(df, "ts_index"), counts=True)
    count_columns = [f"{prefix}_count" for prefix in ENCODED_KEYS.values()]
    return attach_by_label(df, means, ["ts_index"]).fillna(0, count_columns)


def with_out_of_fold_means(
    stacked: DataFrame, n_folds: int = ENCODING_FOLDS
) -> DataFrame:
    """Add each row's ``fold`` and out-of-fold means, which use both earlier and later steps.

    Training steps are assigned to folds round-robin. Test rows have a null fold and use all folds.
    """
    fold = F.expr(
        f"CASE WHEN is_test = 0 THEN CAST(pmod(ts_index, {n_folds}) AS INT) END"
    )
    rows = stacked.withColumn("fold", fold)
    other_folds = f"array_append(array_remove(sequence(0, {n_folds - 1}), fold), NULL)"
    fold_totals = compute_target_totals(rows.filter("is_test = 0"), "fold")
    oof_totals = sum_totals(
        fold_totals.withColumn("fold", F.explode(F.expr(other_folds))), "fold"
    )
    means = Lookup.of(oof_totals.select(*LABEL_KEYS, "fold", mean_of_totals()))
    return attach_by_label(rows, means, ["fold"])
