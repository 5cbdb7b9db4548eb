"""Window functions over ordered groups of any size.

A standard window sends an entire group to one task. This module splits oversized groups into
blocks of consecutive rows. Each block is padded with the overlap rows it needs from earlier blocks,
the window is evaluated per block, and the overlap rows are then dropped. The result is the same,
and the full rows are still read and shuffled only once.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lagwright.session import block_rows

BLOCK_COLUMN = "_block"

# More blocks than this add no parallelism, so the block size grows instead. This is safe because a
# block is streamed through its task or spilled to disk, and never held in memory.
MAX_BLOCKS = 20_000

_BORROWED_COLUMN = "_borrowed"
_NOTE_COLUMN = "_note"
_SAMPLES_PER_BLOCK = 20

# Approximate number of blocks sorted per task. At 100 columns, these still fit in task memory.
_BLOCKS_PER_TASK = 4

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the output sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows of each group.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = df.withColumn("_from_end", F.row_number().over(desc_window))
    return ranked.filter(f"_from_end <= {n}").drop("_from_end")


def repartition_for_sort(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` so that about ``n_rows`` rows can be sorted without spilling."""
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / (_BLOCKS_PER_TASK * block_rows(spark)))
    if n_tasks <= 1:
        return df.repartition(*keys)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(min(cores * math.ceil(n_tasks / cores), MAX_BLOCKS), *keys)


def _split_groups_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_size: float
) -> tuple[Column, Column]:
    """Return expressions for whether a row's group is split and for the row's block ID.

    Groups are split about every ``block_size`` rows. The boundaries (at most about ``MAX_BLOCKS``)
    are sampled once and embedded as a literal, so a block ID depends only on the row itself.
    Unlike a range partition ID, it is the same in every branch of a query plan without
    materialising the rows first. Groups are identified by a hash, since a collision only splits
    a group unnecessarily.
    """
    hash_expr = f"xxhash64({', '.join(['0', *keys])})"
    sort_keys = df.selectExpr(f"{hash_expr} AS group_hash", *order)
    row_number = F.row_number().over(Window.partitionBy("group_hash").orderBy(*order))
    boundary_rows = (
        sort_keys.sample(min(_SAMPLES_PER_BLOCK / block_size, 1.0), seed=0)
        .select(
            "group_hash",
            F.to_json(F.struct("*")).alias("place"),
            row_number.alias("number"),
        )
        .filter(F.col("number") % _SAMPLES_PER_BLOCK == 0)
        .collect()
    )
    if not boundary_rows:
        return F.lit(False), F.lit(0)
    boundaries_json = f"[{','.join(row.place for row in boundary_rows)}]"
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(sort_keys.schema))
    )
    sort_key = F.struct(F.expr(hash_expr).alias("group_hash"), *order)

    def bisect(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, acc + stride - 1) <= sort_key, acc + stride
        ).otherwise(acc)

    strides = [1 << bit for bit in reversed(range(len(boundary_rows).bit_length()))]
    split_hashes = ", ".join({f"{row.group_hash}L" for row in boundary_rows})
    return F.expr(f"{hash_expr} IN ({split_hashes})"), F.aggregate(
        F.lit(strides), F.lit(0), bisect
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered, without ties, by ``order``.

    If any group was split, all ``rows`` have a block ID and ``is_cut`` selects the split groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None = None
    n_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        split_factor: int = 2,
    ) -> "OrderedGroups":
        """Count rows per group and split large groups every ``block_rows / split_factor`` rows or so."""
        row_limit = block_rows(df.sparkSession)
        group_sizes = df.groupBy(*keys).count()
        n_rows, max_group_size = group_sizes.selectExpr(
            "sum(count)", "zeroifnull(max(count))"
        ).first()
        if max_group_size <= row_limit:
            return cls(df, keys, order, n_rows=n_rows or 0)
        block_size = max(row_limit / split_factor, n_rows / MAX_BLOCKS)
        is_split, block_id = _split_groups_into_blocks(df, keys, order, block_size)
        blocked_df = df.withColumn(
            BLOCK_COLUMN, F.when(is_split, block_id).otherwise(0)
        )
        return cls(blocked_df, keys, order, is_split, n_rows)

    @classmethod
    def by_step(cls, df: DataFrame, keys: Sequence[str], step: str) -> "OrderedGroups":
        """Split groups into fixed ranges of the integer column ``step``, which is unique per group."""
        blocked_df = df.withColumn(
            BLOCK_COLUMN, F.expr(f"{step} DIV {block_rows(df.sparkSession)}")
        )
        return cls(blocked_df, keys, [step], F.lit(True))

    @property
    def blocks(self) -> DataFrame:
        """The rows of the groups that were split."""
        return self.rows.filter(self.is_cut)

    @property
    def piece_keys(self) -> list[str]:
        """The partition keys that keep each window partition small enough for one task."""
        return [*self.keys] if self.is_cut is None else [*self.keys, BLOCK_COLUMN]

    def look_back(
        self,
        n_preceding: int,
        input_columns: Sequence[str],
        window_columns: WindowColumns,
        keep_blocks: bool = False,
        dealt_by: Sequence[str] = (),
        notes: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``window_columns`` that need only ``input_columns`` from ``n_preceding`` earlier rows.

        Groups with the same ``dealt_by`` keys are co-located in one task unless they are split.
        ``notes`` is attached as in ``with_notes``, reusing the window's shuffle, whereas a join
        would need a second one.
        """
        df = self.rows
        if self.is_cut is not None:
            overlap_df = self.rows_before_blocks(n_preceding, input_columns).withColumn(
                _BORROWED_COLUMN, F.lit(True)
            )
            df = df.unionByName(overlap_df, allowMissingColumns=True)
        if notes is not None:
            df = self._add_notes(df, notes)
        if dealt_by:
            df = repartition_for_sort(
                df, [*dealt_by, *self.piece_keys[len(self.keys) :]], self.n_rows
            )
        if notes is not None:
            df = self._read_notes(df)
        df = df.withColumns(window_columns(self.window()))
        if self.is_cut is None:
            return df
        df = df.filter(F.isnull(_BORROWED_COLUMN)).drop(_BORROWED_COLUMN)
        return df if keep_blocks else df.drop(BLOCK_COLUMN)

    def with_notes(self, notes: DataFrame) -> DataFrame:
        """Add the non-key columns of the lookup table ``notes``, keeping rows clustered by group.

        ``notes`` must cover every row's ``piece_keys`` and first order column. Lookup rows with
        the same key must be identical; unlike in a join, they do not duplicate output rows.
        """
        df = self._add_notes(self.rows, notes)
        return self._read_notes(
            repartition_for_sort(df, self.piece_keys, self.n_rows)
        ).drop(BLOCK_COLUMN)

    def accumulate(
        self, aggregates: Mapping[str, Callable[[str], Column]], inclusive: bool = True
    ) -> DataFrame:
        """Replace columns with running aggregates, including the current row if ``inclusive``.

        Each aggregate must be able to merge its own partial results, like sum, max or sketch union.
        """

        def build_running_columns(window: WindowSpec, end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            return {
                name: agg_func(name).over(frame)
                for name, agg_func in aggregates.items()
            }

        window_columns = partial(build_running_columns, end=0 if inclusive else -1)
        if self.is_cut is None:
            return self.rows.withColumns(window_columns(self.window()))
        totals = self.blocks.groupBy(*self.piece_keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )
        # Seed each block with the total of earlier blocks. Null order columns sort the seed row first.
        window = self._across_blocks()
        seed_df = totals.withColumns(
            {
                **build_running_columns(window, 0),
                BLOCK_COLUMN: F.lead(BLOCK_COLUMN).over(window),
            }
        )
        return self._with_borrowed(
            seed_df.dropna(subset=BLOCK_COLUMN), window_columns
        ).drop(BLOCK_COLUMN)

    def rows_before_blocks(
        self, n_preceding: int, input_columns: Sequence[str]
    ) -> DataFrame:
        """Return the ``n_preceding`` rows before each block in its group, tagged with its block ID."""
        tails = (
            get_last_rows(self.blocks, self.piece_keys, self.order, n_preceding)
            .groupBy(*self.piece_keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*self.order, *input_columns))
                ).alias("_tail")
            )
        )
        # A block can be shorter than the lookback, so the overlap may span several earlier blocks.
        previous_tails = F.collect_list("_tail").over(
            self._across_blocks().rowsBetween(-n_preceding, -1)
        )
        overlap = F.slice(F.reverse(F.flatten(previous_tails)), 1, n_preceding)
        return tails.withColumn("_tail", overlap).select(
            *self.piece_keys, F.inline("_tail")
        )

    def window(self) -> WindowSpec:
        """Return the window partitioned by ``piece_keys`` and ordered by ``order``."""
        return Window.partitionBy(*self.piece_keys).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        """Return a per-group window for DataFrames with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _add_notes(self, df: DataFrame, notes: DataFrame) -> DataFrame:
        join_keys = [*self.piece_keys, self.order[0]]
        lookup_df = notes.select(
            *join_keys, F.struct(*notes.drop(*join_keys).columns).alias(_NOTE_COLUMN)
        )
        return df.unionByName(lookup_df, allowMissingColumns=True)

    def _read_notes(self, df: DataFrame) -> DataFrame:
        """Forward-fill the lookup columns onto the data rows, then drop the lookup rows."""
        window = Window.partitionBy(*self.piece_keys).orderBy(
            *self.order, F.isnull(_NOTE_COLUMN)
        )
        last_lookup = F.last(_NOTE_COLUMN, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        filled_df = df.withColumn("_nearest", last_lookup).filter(
            F.isnull(_NOTE_COLUMN)
        )
        return filled_df.select("*", "_nearest.*").drop(_NOTE_COLUMN, "_nearest")

    def _with_borrowed(
        self, seed_df: DataFrame, window_columns: WindowColumns
    ) -> DataFrame:
        seed_df = seed_df.withColumn(_BORROWED_COLUMN, F.lit(True))
        df = self.rows.unionByName(seed_df, allowMissingColumns=True)
        return (
            df.withColumns(window_columns(self.window()))
            .filter(F.isnull(_BORROWED_COLUMN))
            .drop(_BORROWED_COLUMN)
        )
