"""Near-duplicate detection with SimHash fingerprints in a Gray-ordered hierarchical index.

Adjacent values in Gray order share most of their leading bits, even at boundaries where binary
order flips them all. Each index node stores the bits common to all fingerprints in its subtree: a
``mask`` of bit positions and a ``pattern`` of their values. The Hamming distance between two nodes
is a lower bound for their descendants, so a pair of subtrees is pruned once it exceeds the limit.
Spark joins the upper levels, and the lower levels are traversed within tasks. The search is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.llm.arrays import counts_to_offsets, concat_ranges
from lagwright.llm.block_tree import pack_blocks, pair_blocks
from lagwright.llm.components import connected_components, union_links
from lagwright.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from lagwright.llm.words import split_on_whitespace, iter_text_slices
from lagwright.operators.skew import GROUP_ROWS, Lookup
from lagwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_FINGERPRINTS = 65_536

_MAX_PENDING_PAIRS = 8192

IndexLevel = tuple[np.ndarray, np.ndarray]


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text shorter than a shingle counts as one
    shingle. Null, empty or whitespace-only text has fingerprint 0, which is matched normally.

    Returns one row per input row, including duplicates, with ``doc_id``, ``row_hash``,
    ``fingerprint`` (a signed long) and ``component_id``, the smallest id in the component. Rows
    with a null id are never linked and have a null ``component_id``.
    """

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            hashes = _compute_fingerprints(batch["text"], shingle_words)
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", pa.array(hashes)
            )

    schema = "doc_id bigint, row_hash bigint, fingerprint bigint"
    fingerprints = materialize(
        select_keyed_texts(docs).mapInArrow(add_fingerprints, schema)
    )
    # Index each fingerprint once under its smallest doc id, regardless of the duplicate count.
    nodes = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias(GROUP_ROWS))
        .dropna()
    )
    components = connected_components(
        _find_links(nodes, max_distance, block_fingerprints)
    )
    duplicate_groups = (
        nodes.join(components, "node", "left")
        .filter(f"{GROUP_ROWS} > 1 OR component_id != node")
        .selectExpr(
            "fingerprint", GROUP_ROWS, "coalesce(component_id, node) AS component_id"
        )
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id"))
    return (
        Lookup.of(duplicate_groups)
        .attach(fingerprints, ["fingerprint"], salt_by="doc_id")
        .select(*DOCUMENT_KEY, "fingerprint", component_id.alias("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the smallest id of each SimHash group, and those with a null id."""
    groups = group_by_simhash(docs, shingle_words, max_distance)
    duplicates = Lookup.of(
        groups.filter("doc_id != component_id").select(*DOCUMENT_KEY)
    )
    keyed_docs = select_keyed_texts(docs, F.struct("*").alias("row"))
    return keyed_docs.join(duplicates.hinted, DOCUMENT_KEY, "left_anti").select("row.*")


def gray_rank(bits: Column) -> Column:
    """Return a bit pattern's rank in reflected Gray code, as a prefix XOR from the highest bit.

    The rank is a signed long, which only rotates the cyclic order by half its length.
    """

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), bits, xor_shift)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_on_whitespace(texts)
    lengths = np.minimum(words.counts(), shingle_words)
    n_shingles = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    first_idx = concat_ranges(words.offsets[:-1], n_shingles)
    last_idx = first_idx + np.repeat(lengths, n_shingles) - 1
    spans = map(slice, words.starts[first_idx].tolist(), words.ends[last_idx].tolist())
    shingles = map(words.units.tobytes().lower().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(first_idx)
    )

    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = [
        part.sum(0, dtype=np.uint32)
        for part in np.split(bits, counts_to_offsets(n_shingles)[1:-1])
    ]
    return np.packbits(np.stack(votes) > n_shingles[:, None] // 2).view("<i8")


def _find_links(
    nodes: DataFrame, max_distance: int, block_fingerprints: int
) -> DataFrame:
    """Return a subset of the edges between distinct fingerprints that preserves connectivity."""

    def pack_block(table: pa.Table) -> dict:
        hashes = table["fingerprint"].to_numpy()
        mask, pattern = (
            part.view(np.int64).item() for part in _build_index(hashes)[-1]
        )
        return {
            "mask": mask,
            "pattern": pattern,
            "prints": hashes,
            "ids": table["node"].to_numpy(),
        }

    def may_match(left: Column, right: Column) -> Column:
        common_mask = left["mask"].bitwiseAND(right["mask"])
        diff_bits = left["pattern"].bitwiseXOR(right["pattern"]).bitwiseAND(common_mask)
        return F.bit_count(diff_bits) <= max_distance

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                yield _link_blocks(left, right, max_distance)

    block_schema = (
        "mask bigint, pattern bigint, prints array<bigint>, ids array<bigint>"
    )
    ranked = nodes.select(
        "fingerprint", "node", gray_rank(F.col("fingerprint")).alias("rank")
    )
    blocks = pack_blocks(ranked, ["rank"], block_fingerprints, pack_block, block_schema)
    shared_bits = {
        "mask": F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))"),
        "pattern": F.bit_and("pattern"),
    }
    return pair_blocks(blocks, shared_bits, may_match).mapInArrow(
        link, "node long, other long"
    )


def _build_index(fingerprints: np.ndarray) -> list[IndexLevel]:
    """Build the masks and patterns for each level of a block's index, from leaves to root."""
    patterns = fingerprints.view(np.uint64)
    masks = ~np.zeros_like(patterns)
    levels = [(masks, patterns)]
    while len(masks) > 1:
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        patterns = patterns[left]
        levels.append((masks, patterns))
    return levels


def _find_close_pairs(
    left: list[IndexLevel], right: list[IndexLevel], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``max_distance``, traversing depth-first to limit pending pairs."""
    root = np.zeros(1, dtype=np.intp)
    stack = [(max(len(left), len(right)) - 1, root, root)]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        left_masks, left_patterns = left[min(level, len(left) - 1)]
        right_masks, right_patterns = right[min(level, len(right) - 1)]
        is_valid = (left_nodes < len(left_masks)) & (right_nodes < len(right_masks))
        if left is right:
            is_valid &= left_nodes <= right_nodes
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]
        common_mask = left_masks[left_nodes] & right_masks[right_nodes]
        diff_bits = (
            left_patterns[left_nodes] ^ right_patterns[right_nodes]
        ) & common_mask
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
        if level == 0:
            yield left_nodes[matches], right_nodes[matches]
            continue
        for start in range(0, len(matches), _MAX_PENDING_PAIRS):
            chunk = matches[start : start + _MAX_PENDING_PAIRS]
            left_children = np.add.outer([0, 0, 1, 1], 2 * left_nodes[chunk]).ravel()
            right_children = np.add.outer([0, 1, 0, 1], 2 * right_nodes[chunk]).ravel()
            stack.append((level - 1, left_children, right_children))


def _link_blocks(
    left: pa.StructScalar, right: pa.StructScalar, distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the edges between two blocks, at most one row per fingerprint."""
    blocks = [left] if left["block"] == right["block"] else [left, right]
    indexes = [_build_index(block["prints"].values.to_numpy()) for block in blocks]
    ids = np.concatenate([block["ids"].values.to_numpy() for block in blocks])
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in _find_close_pairs(indexes[0], indexes[-1], distance):
        union_links(roots, left_nodes, right_nodes + len(ids) - len(right["ids"]))
    is_non_root = ids != ids[roots]
    return pa.record_batch({"node": ids[is_non_root], "other": ids[roots[is_non_root]]})
