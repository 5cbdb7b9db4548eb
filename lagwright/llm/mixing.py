"""Mixing sources to target weights by balanced sampling with the cube method.

If a source's target is 1.4 times its word count, each document is included once, plus a second time
with probability 0.4. Independent draws would miss the target due to sampling variance. Instead, the
flight phase runs an unbiased random walk on the inclusion probabilities, preserving the expected
word and document counts, until all but a few are 0 or 1. The landing phase rounds the remainder by
exhaustive search.

Large sources run the flight phase in parallel blocks. Undecided documents are regrouped into fewer
blocks for the next iteration, so the landing phase runs only once per source.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from lagwright.llm.expressions import word_count
from lagwright.operators.ordering import OrderedGroups
from lagwright.operators.skew import GROUP_ROWS, Lookup, join_on_keys
from lagwright.sources.scratch import materialize

BLOCK_DOCUMENTS = 5000
LANDING_DOCUMENTS = 12

_UNIT_KEY = [*DOCUMENT_KEY, "source"]
_ROUNDING_TOLERANCE = 1e-12


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each document's key, ``source``, word count (``size``) and ``n_rows``.

    Null text has size 0, and null sources and IDs are treated as regular values. Rows with the same
    ID, source and text form one document: they are counted in ``n_rows`` and sampled as a unit.
    """
    rows = select_keyed_texts(docs, "source").select(
        *_UNIT_KEY, word_count(F.col("text")).alias("size")
    )
    return materialize(
        rows.groupBy(*_UNIT_KEY, "size").agg(F.count("*").alias("n_rows"))
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.selectExpr(
        "source", "source IS NULL AS is_null", "1 AS place"
    ).distinct()
    ordered = OrderedGroups.of(materialize(sources), [], ["is_null", "source"])
    weights = F.lit([float(weight) for weight in weight_cycle])
    idx = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ordered.accumulate({"place": F.sum}).select(
        "source", weights[idx].alias("weight")
    )


def compute_source_targets(
    documents: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate ``total_share`` times the total word count across sources by ``weight``.

    Each ``target`` is capped at ``max_repeats`` times its ``source_size``. The excess is
    redistributed among the uncapped sources, or discarded if there are none. ``weights`` has one
    row per source; a source without a weight gets a target of 0.
    """
    sizes = documents.groupBy("source").agg(
        F.expr("sum(size * n_rows) AS source_size"), F.count("*").alias(GROUP_ROWS)
    )
    weighted = join_on_keys(
        sizes, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        weighted.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )

    weight = F.col("weight")
    limit = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (limit <= words_per_weight * weight)
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= words_per_weight * (
            1 + _ROUNDING_TOLERANCE
        ):
            return sources.withColumn(
                "target", F.least(limit, words_per_weight * weight)
            )
        words_per_weight = next_rate


def sample_copy_counts(
    documents: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and a sampled number of ``copies`` to each measured document.

    Within a source, copy counts differ by at most one, and the sampled word count deviates from the
    target by less than the size of the largest document. A source with no words gets no copies. The
    result is deterministic given the rows, ``seed`` and ``block_documents``.
    """
    if block_documents <= 2 * LANDING_DOCUMENTS:
        raise ValueError(
            f"a block must hold more than {2 * LANDING_DOCUMENTS} documents"
        )
    rates = targets.selectExpr(
        "source",
        "source_size",
        "target",
        GROUP_ROWS,
        "zeroifnull(try_divide(target, source_size)) AS copies",
        f"ceil({GROUP_ROWS} / {block_documents}) AS n_blocks",
    )
    rows = (
        Lookup.of(rates)
        .attach(documents, ["source"], salt_by="row_hash")
        .drop(GROUP_ROWS)
    )

    resolved_dfs = []
    is_integer = F.expr("copies = floor(copies)")
    for iteration in count():
        resolved_dfs.append(rows.filter(is_integer))
        if (rows := rows.filter(~is_integer)).isEmpty():
            break
        blocks = (
            rows.withColumn(
                "draw", F.xxhash64("row_hash", F.lit(seed), F.lit(iteration))
            )
            .withColumn("block", F.pmod("draw", "n_blocks"))
            .groupBy("source", "block")
        )
        next_n_blocks = F.expr(
            f"ceil(n_blocks * {LANDING_DOCUMENTS} / {block_documents})"
        )
        rows = materialize(blocks.applyInArrow(_sample_block, rows.schema.toNullable()))
        rows = rows.withColumn("n_blocks", next_n_blocks)
    plan = reduce(DataFrame.union, resolved_dfs).drop("n_blocks")
    return plan.withColumn("copies", F.col("copies").cast("bigint"))


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating rows per ``plan``, with a zero-based ``copy`` index."""
    copy_counts = Lookup.of(plan.filter("copies > 0").select(*_UNIT_KEY, "copies"))
    rows = select_keyed_texts(
        docs.drop("copy"), "source", F.struct("*").alias("row")
    ).drop("text")
    return join_on_keys(rows, copy_counts.hinted, _UNIT_KEY, "inner").selectExpr(
        "row.*", "explode(sequence(0, copies - 1)) AS copy"
    )


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    probs, base_copies = np.modf(block["copies"].to_numpy())
    n_rows = block["n_rows"].to_numpy()
    balancing_vars = np.column_stack(
        [n_rows, n_rows * block["size"].to_numpy()]
    ).astype(float)
    fly(probs, balancing_vars, np.random.default_rng(abs(block["draw"][0].as_py())))
    if block["n_blocks"][0].as_py() == 1:
        round_inclusion_probabilities(probs, balancing_vars)
    passthrough = block.drop_columns(["copies", "draw", "block"])
    return passthrough.append_column("copies", [base_copies + probs])


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def fly(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> None:
    """Run the flight phase in place, moving all but a few inclusion probabilities to 0 or 1.

    Preserves ``probs @ balancing_vars`` and the expected value of each probability. For any three
    units, the cross product of the two balancing variables is orthogonal to both. Each triplet
    steps forward or backward in that direction until one of its probabilities reaches 0 or 1.
    """
    while len(units := _fractional_indices(probs)) > LANDING_DOCUMENTS:
        n_triplets = min(len(units) // 3, len(units) - LANDING_DOCUMENTS)
        triplets = units[: 3 * n_triplets].reshape(n_triplets, 3)
        row_counts = balancing_vars[triplets, 0]
        word_counts = balancing_vars[triplets, 1]
        direction = np.cross(row_counts, word_counts)
        # For equal-sized documents the variables are collinear, so preserving one preserves both.
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(row_counts[is_collinear], [0, 0, 1])

        p = probs[triplets]
        with np.errstate(divide="ignore"):
            forward_step = (np.where(direction > 0, 1 - p, p) / np.abs(direction)).min(
                axis=1
            )
            backward_step = (np.where(direction > 0, p, 1 - p) / np.abs(direction)).min(
                axis=1
            )
        is_forward = (
            rng.random(n_triplets) * (forward_step + backward_step) < backward_step
        )
        p += np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        probs[triplets] = np.where(
            np.abs(p - p.round()) < _ROUNDING_TOLERANCE, p.round(), p
        )


def round_inclusion_probabilities(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> None:
    """Run the landing phase, rounding the remaining fractional ``probs`` in place.

    Minimizes the word count error while keeping the document count within one document of its
    expected value. Balancing the totals takes precedence over these units' exact probabilities.
    """
    units = _fractional_indices(probs)
    roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    doc_errors, word_errors = np.abs(
        (roundings - probs[units]) @ balancing_vars[units]
    ).T
    is_unbalanced = doc_errors > balancing_vars[units, 0].max(initial=1) + 1e-6
    probs[units] = roundings[np.lexsort([doc_errors, word_errors, is_unbalanced])[0]]
