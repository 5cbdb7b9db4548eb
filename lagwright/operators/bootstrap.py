"""Confidence intervals for weighted RMSE using a Poisson cluster bootstrap.

Sampling n clusters with replacement would require collecting them in one place. Giving each cluster
an independent Poisson(1) count has nearly the same distribution unless n is tiny, and needs no
coordination between tasks. Counts are hash-based, so reruns and retries give the same result.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Poisson(1) count exceeds this cap with a probability below one in a billion.
_MAX_COPIES = 12


def _poisson_sql(uniform_bigint: str) -> str:
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_COPIES))
    when_clauses = (
        f"WHEN {uniform_bigint} < {int(cumulative_prob * 2**64) - 2**63} THEN {count}"
        for count, cumulative_prob in enumerate(cdf)
    )
    return f"CASE {' '.join(when_clauses)} ELSE {_MAX_COPIES} END"


def rmse_interval(
    clusters_df: DataFrame,
    group_col: str,
    cluster_keys: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = 1_000,
) -> DataFrame:
    """Compute the bootstrap confidence bounds ``rmse_low`` and ``rmse_high`` for each group.

    ``clusters_df`` has one row per group and cluster, with ``squared_error`` and ``weight_sum``.
    """
    seed = F.xxhash64(F.to_json(F.struct(*cluster_keys)))
    seeded_df = clusters_df.select(
        group_col, "squared_error", "weight_sum", seed.alias("seed")
    )
    # The explode multiplies the row count, so a small input must not be coalesced into one task.
    n_partitions = int(
        clusters_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    scores_df = (
        seeded_df.repartition(n_partitions, "seed")
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(seed, resample) AS draw")
        .selectExpr("*", f"{_poisson_sql('draw')} AS copies")
        .filter("copies > 0")
        .groupBy(group_col, "resample")
        .agg(
            F.expr(
                "sqrt(sum(copies * squared_error) / sum(copies * weight_sum)) AS rmse"
            )
        )
    )
    tail_prob = (1 - confidence_level) / 2
    return scores_df.groupBy(group_col).agg(
        F.expr(
            f"percentile_disc({tail_prob}D) WITHIN GROUP (ORDER BY rmse) AS rmse_low"
        ),
        F.expr(
            f"percentile_disc({1 - tail_prob}D) WITHIN GROUP (ORDER BY rmse) AS rmse_high"
        ),
    )
