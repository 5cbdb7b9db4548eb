"""Candidate block pair generation for similarity joins on a sorted table.

Blocks are the leaves of a tree whose nodes summarise their subtrees. The tree is self-joined from
the root down, and any node pair that cannot contain similar rows is pruned along with all block
pairs under it. Only the blocks in the remaining pairs are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwright.sources.scratch import materialize

_FAN_OUT = 16
_MAX_TASKS = 20_000


def pack_blocks(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    block_rows: int,
    pack_fn: Callable[[pa.Table], dict],
    packed_ddl: str,
) -> DataFrame:
    """Sort ``df`` and materialize each chunk of up to ``block_rows`` as one row via ``pack_fn``.

    Adds a ``block`` id that increases with the sort order but may have gaps.
    """
    schema = StructType.fromDDL(f"part bigint, place bigint, {packed_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(_rebatch(batches, block_rows)):
            block = {"part": partition_id, "place": chunk_idx, **pack_fn(chunk)}
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    blocks = materialize(sorted_df.mapInArrow(pack_partition, schema))
    (stride,) = blocks.selectExpr("zeroifnull(max(place)) + 1").first()
    return blocks.withColumn("block", F.expr(f"part * {stride} + place")).drop(
        "part", "place"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def pair_blocks(
    blocks: DataFrame,
    summary: Mapping[str, Column],
    may_match: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each block pair that satisfies ``may_match`` once, as ``left`` and ``right``.

    ``summary`` maps each node summary column to the aggregate that computes it for a parent node.
    ``may_match`` receives two structs of those columns. Self-pairs are included.
    """
    max_block, n_blocks = blocks.selectExpr(
        "zeroifnull(max(block))", "greatest(count(*), 1)"
    ).first()
    height = next(level for level in count(1) if max_block < _FAN_OUT**level)
    summary_agg = F.struct(
        *(aggregate.alias(name) for name, aggregate in summary.items())
    )

    pairs = blocks.sparkSession.range(1).selectExpr(
        "id AS left_node", "id AS right_node"
    )
    for level in reversed(range(height)):
        nodes = blocks.groupBy(F.expr(f"block DIV {_FAN_OUT**level}")).agg(summary_agg)
        for side in ("left", "right"):
            first_child = F.col(f"{side}_node") * _FAN_OUT
            children = F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            pairs = _join_nodes(pairs.withColumn(f"{side}_node", children), nodes, side)
        pairs = (
            pairs.where("left_node <= right_node")
            .where(may_match(F.col("left"), F.col("right")))
            .select("left_node", "right_node")
            .transform(_repartition_by_node, "left_node", n_blocks / _FAN_OUT**level)
        )

    block_data = blocks.select("block", F.struct("*")).hint("shuffle_hash")
    with_left = _join_nodes(pairs, block_data, "left").transform(
        _repartition_by_node, "right_node", n_blocks
    )
    return _join_nodes(with_left, block_data, "right").select("left", "right")


def _repartition_by_node(pairs: DataFrame, node: str, n_nodes: float) -> DataFrame:
    """Repartition to about one task per node, as Spark sizes tasks by bytes, not compute cost."""
    return pairs.repartition(min(math.ceil(n_nodes), _MAX_TASKS), node)


def _join_nodes(pairs: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    return pairs.join(nodes.toDF(f"{side}_node", side), f"{side}_node")
