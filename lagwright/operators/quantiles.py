"""Exact quantiles of many columns at once, without sorting the table.

Spark's ``percentile`` collects every distinct value of a column in one task. This module instead
tracks a bracket (value range) containing each target rank. Each scan builds a histogram per bracket
and narrows it to a single bin. Once a bracket is small, its values are sorted in one task to select
the rank. A million rows take one scan and a hundred billion usually three, each reading only the
unresolved columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import condition_flags, to_double_array
from lagwright.operators.batches import iter_chunks, to_matrix, to_vector
from lagwright.session import block_rows

# A task can hold far more scalar values than full rows.
_VALUES_PER_BLOCK_ROW = 20

# The first histogram spans all doubles and is very sparse, so it can use many bins. Later ones get
# eight times the bins that uniformly distributed values would need, up to a maximum.
_FIRST_BIN_BITS = 16
_SPARE_BIN_BITS = 3
_MAX_BIN_BITS = 12


class _Bracket(NamedTuple):
    """The value range ``[low, high]`` for one column and subset.

    It contains at most ``size`` values, and ``below`` is the number of values less than ``low``.
    """

    subset: int
    column: int
    low: float
    high: float
    below: int
    size: int


def _to_sortable_uints(values: np.ndarray) -> np.ndarray:
    """Encode doubles as unsigned integers with the same sort order."""
    bits = values.view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(1 << 63))


def _assign_bins(values: np.ndarray, bracket: _Bracket, limit: int) -> np.ndarray:
    low, high = _to_sortable_uints(np.array([bracket.low, bracket.high]))
    bits = min(int(bracket.size // limit).bit_length() + _SPARE_BIN_BITS, _MAX_BIN_BITS)
    if np.isinf(bracket.low):
        bits = _FIRST_BIN_BITS
    shift = max(int(high - low).bit_length() - bits, 0)
    return ((_to_sortable_uints(values) - low) >> np.uint64(shift)).astype(np.int64)


def _ranks_around(probabilities: np.ndarray, n_values: int) -> list[int]:
    """Return the ranks on either side of each quantile, plus the last rank."""
    if not n_values:
        return []
    positions = np.append(probabilities, 1.0) * (n_values - 1)
    return np.union1d(np.floor(positions), np.ceil(positions)).astype(int).tolist()


class _RankSearch:
    """Finds the order statistics on either side of each quantile.

    ``ranks`` holds the 0-based target ranks of each bracket. They depend on the non-null count, so
    for a bracket that spans a whole column they are computed after a scan has counted its values.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        probabilities: Sequence[float],
        subsets: Sequence[str],
    ):
        self.df = df
        self.columns = columns
        self.probabilities = np.array(probabilities)
        self.subsets = subsets
        self.limit = _VALUES_PER_BLOCK_ROW * block_rows(df.sparkSession)
        self.ranks: dict[_Bracket, list[int]] = defaultdict(list)
        self.found: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)

    def run(self) -> dict[tuple[int, int], dict[int, float]]:
        """Return values keyed by subset and column, then by rank. Always includes the last rank."""
        sizes = self.df.selectExpr(
            *(f"count_if({subset})" for subset in self.subsets)
        ).first()
        brackets = [
            _Bracket(subset, column, -np.inf, np.inf, 0, size)
            for subset, size in enumerate(sizes)
            for column in range(len(self.columns))
        ]
        while oversized := [
            bracket for bracket in brackets if bracket.size > self.limit
        ]:
            brackets = [bracket for bracket in brackets if bracket.size <= self.limit]
            brackets += self._narrow(oversized)
        if brackets:
            self._gather(brackets)
        return self.found

    def _scan(
        self,
        brackets: Sequence[_Bracket],
        summarise: Callable[[dict[int, np.ndarray]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``summarise`` to each chunk's sorted values, keyed by bracket index."""
        required_columns = sorted({bracket.column for bracket in brackets})
        column_positions = {
            column: position for position, column in enumerate(required_columns)
        }

        def summarise_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                # Adding zero normalises -0.0 to 0.0, so equal values have the same bit pattern.
                by_column = np.add(to_matrix(chunk["values"]).T, 0.0, order="C")
                subset_masks = to_matrix(chunk["subsets"]).T
                sorted_values = [
                    np.sort(by_column.compress(mask, axis=1)) for mask in subset_masks
                ]
                values_by_bracket = {}
                for index, bracket in enumerate(brackets):
                    values = sorted_values[bracket.subset][
                        column_positions[bracket.column]
                    ]
                    start = values.searchsorted(bracket.low, "left")
                    end = values.searchsorted(bracket.high, "right")
                    if end > start:
                        values_by_bracket[index] = values[start:end]
                if values_by_bracket:
                    yield summarise(values_by_bracket)

        array_expr = to_double_array(
            self.columns[column] for column in required_columns
        )
        values_df = self.df.selectExpr(
            f"{array_expr} AS values", f"{condition_flags(self.subsets)} AS subsets"
        )
        return values_df.mapInArrow(summarise_chunks, schema)

    def _histograms(self, brackets: Sequence[_Bracket]) -> pa.Table:
        """Return the count, min and max of each non-empty bin, sorted by bracket and bin.

        The number of bins is bounded, so the result is safe to collect.
        """
        limit = self.limit

        def count_bins(values_by_bracket: dict[int, np.ndarray]) -> pa.RecordBatch:
            histograms = []
            for index, values in values_by_bracket.items():
                bins = _assign_bins(values, brackets[index], limit)
                bins, starts, counts = np.unique(
                    bins, return_index=True, return_counts=True
                )
                low = values[starts]
                high = values[starts + counts - 1]
                histograms.append(
                    (np.full_like(counts, index), bins, counts, low, high)
                )
            columns = [np.concatenate(column) for column in zip(*histograms)]
            return pa.record_batch(
                columns, names=["bracket", "bin", "n", "low", "high"]
            )

        schema = "bracket long, bin long, n long, low double, high double"
        return (
            self._scan(brackets, count_bins, schema)
            .groupBy("bracket", "bin")
            .agg(
                F.sum("n").alias("n"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .toArrow()
            .sort_by([("bracket", "ascending"), ("bin", "ascending")])
        )

    def _narrow(self, brackets: Sequence[_Bracket]) -> list[_Bracket]:
        """Record target ranks resolved by a bin's min or max, and return the bins holding the rest."""
        bins = self._histograms(brackets)
        bracket_ids, counts, low, high = (
            to_vector(bins[name]) for name in ("bracket", "n", "low", "high")
        )
        narrowed = set()
        for index, bracket in enumerate(brackets):
            start, end = bracket_ids.searchsorted([index, index + 1])
            n_below = bracket.below + np.cumsum(counts[start:end]) - counts[start:end]
            ranks = self.ranks.pop(bracket, None)
            for rank in ranks or _ranks_around(
                self.probabilities, counts[start:end].sum()
            ):
                bin_index = n_below.searchsorted(rank, "right") - 1
                row = start + bin_index
                child = bracket._replace(
                    low=low[row],
                    high=high[row],
                    below=n_below[bin_index],
                    size=counts[row],
                )
                if rank == child.below or child.low == child.high:
                    self._record(bracket, rank, child.low)
                elif rank == child.below + child.size - 1:
                    self._record(bracket, rank, child.high)
                else:
                    self.ranks[child].append(rank)
                    narrowed.add(child)
        return sorted(narrowed)

    def _gather(self, brackets: Sequence[_Bracket]) -> None:
        """Shuffle each small bracket to one task and record the values at its target ranks."""
        target_ranks = [self.ranks[bracket] for bracket in brackets]
        probabilities = self.probabilities

        def serialise_values(
            values_by_bracket: dict[int, np.ndarray],
        ) -> pa.RecordBatch:
            buffers = [values.tobytes() for values in values_by_bracket.values()]
            return pa.record_batch(
                {"bracket": list(values_by_bracket), "values": buffers}
            )

        def select_ranks(group: pa.Table) -> pa.Table:
            index = group["bracket"][0].as_py()
            values = np.sort(np.frombuffer(b"".join(group["values"].to_pylist())))
            ranks = np.array(
                target_ranks[index] or _ranks_around(probabilities, len(values))
            )
            rank_values = values[ranks - brackets[index].below]
            return pa.table(
                {"bracket": [index] * len(ranks), "rank": ranks, "value": rank_values}
            )

        order_statistics = (
            self._scan(brackets, serialise_values, "bracket long, values binary")
            .groupBy("bracket")
            .applyInArrow(select_ranks, "bracket long, rank long, value double")
        )
        for index, rank, value in order_statistics.collect():
            self._record(brackets[index], rank, value)

    def _record(self, bracket: _Bracket, rank: int, value: float) -> None:
        self.found[bracket.subset, bracket.column][rank] = value


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    subsets: Sequence[str] = ("true",),
) -> np.ndarray:
    """Return linearly interpolated quantiles, indexed by subset, probability and column.

    ``subsets`` are SQL conditions, which may overlap; they all share the same scans. Nulls are
    ignored, other values must be finite, and a column with no values yields NaN.
    """
    order_statistics = _RankSearch(df, columns, probabilities, subsets).run()
    quantiles = np.full((len(subsets), len(probabilities), len(columns)), np.nan)
    for (subset, column), values_by_rank in order_statistics.items():
        ranks, values = zip(*sorted(values_by_rank.items()))
        positions = np.multiply(probabilities, ranks[-1])
        quantiles[subset, :, column] = np.interp(positions, ranks, values)
    return quantiles
