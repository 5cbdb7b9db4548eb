"""Benchmark decontamination: retrieve candidates with BM25, then verify their n-gram overlap.

The index terms are short word n-grams, and each document is a query. An item's threshold is the
minimum score that a leak of it can have, so retrieval never misses a match that verification would
accept. Candidates are verified around each passage of the document. Passages start every
``PASSAGE_STEP`` words and overlap by half. Words are runs of letters and digits, so matching
ignores case, punctuation and layout.

The corpus is never shuffled. Executors build the index in bounded-size shards and write them to the
shared directory. Each scan reads one shard; all shards use the full benchmark's term statistics.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lagwright.llm.arrays import (
    hash_ngrams,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    sorted_distinct,
)
from lagwright.llm.bm25 import Index
from lagwright.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from lagwright.llm.words import split_into_terms, iter_text_slices
from lagwright.operators.skew import Lookup, join_on_keys
from lagwright.sources.scratch import materialize
from lagwright.sources.tables import create_small_dataframe

PASSAGE_STEP = 64
SHARD_WORDS = 1_000_000

# Serialized shards are split into rows of this size, so Spark never holds one as a single value.
_PIECE_BYTES = 1 << 18

_LEAK = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "bm25_score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a passage.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``gram_words`` (or its full length, if shorter) that also occur around the passage. A leak needs
    a minimum number of overlapping words, to rule out chance matches. ``min_words`` gives that
    minimum for when none, one or all of the item's parts reach ``min_overlap``.
    """

    gram_words: int = 4
    min_overlap: float = 0.5
    min_words: tuple[int, int, int] = (50, 13, 8)

    @property
    def term_words(self) -> int:
        """An n-gram length every leak must match, as one part has at least half of its words."""
        return max(min(self.gram_words, math.ceil(min(self.min_words) / 2)), 1)

    def fewest_terms(self, part_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum matching terms for a leak, per row of (question, answer) lengths."""
        min_covered = np.ceil(part_lengths * self.min_overlap - 1e-9)
        min_one_part = np.maximum(min_covered.min(axis=1), self.min_words[1])
        min_both_parts = np.maximum(min_covered.sum(axis=1), self.min_words[2])
        n_words = np.minimum(
            np.minimum(min_one_part, min_both_parts), self.min_words[0]
        )
        n_unindexed = (part_lengths * (part_lengths < self.term_words)).sum(axis=1)
        return np.maximum(np.ceil((n_words - n_unindexed) / self.term_words), 1)


class _BenchmarkItems(NamedTuple):
    """Flattened items. Question ``i`` is ``words[bounds[2i]:bounds[2i + 1]]``; its answer follows.

    The item's ``terms`` and their score weights (``shares``) start at ``term_bounds[i]``.
    """

    ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    term_bounds: np.ndarray


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per document row and benchmark item that has leaked into it.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. If it has a ``text``
    instead, that is treated as a completion task whose answer is the last quarter of its words.
    The result has ``doc_id``, ``row_hash`` and ``item_id``, the best passage's ``first_word``, and
    its ``bm25_score``, ``question_overlap`` and ``answer_overlap``, each between 0 and 1.

    Documents and items that are null or have no words never match. Such a question or answer has a
    null overlap and need not match. Ids are only passed through, so they may be null or duplicated.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    items = materialize(_tokenize_items(items, rule.term_words))
    stats = items.selectExpr("count(*)", "sum(size(words))", "avg(size(terms))")
    n_items, n_words, mean_length = stats.first()
    n_shards = math.ceil((n_words or 0) / shard_words)
    shard = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards))

    leaks = [create_small_dataframe(spark, [], from_arrow_schema(_LEAK))]
    if n_shards:
        folders = _write_index_shards(
            items.withColumn("shard", shard), n_items, mean_length, rule
        )
        leaks += [_scan(texts, folder, rule) for folder in folders]
    return reduce(DataFrame.union, leaks)


def build_leak_report(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Report each row's ``contaminated`` flag, distinct leaked id count and best match scores.

    Each row is evaluated on its own text, even if its id is null or duplicated. Clean rows get 0.
    """
    score_cols = ["bm25_score", "question_overlap", "answer_overlap"]
    n_items = F.count_distinct(F.struct("item_id"))
    leaks = Lookup.of(
        find_leaks(docs, items, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(n_items.alias("n_items"), F.max(F.struct(*score_cols)).alias("best"))
    )
    return (
        join_on_keys(
            select_keyed_texts(docs).drop("text"), leaks.hinted, DOCUMENT_KEY, "left"
        )
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "best.*"
        )
        .fillna(0, ["n_items", *score_cols])
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item."""
    leaked_keys = Lookup.of(find_leaks(docs, items, rule).select(*DOCUMENT_KEY))
    keyed_docs = select_keyed_texts(docs, F.struct("*").alias("row"))
    return join_on_keys(
        keyed_docs, leaked_keys.hinted, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _tokenize_items(items: DataFrame, term_words: int) -> DataFrame:
    """Tokenize distinct items into hashed ``words``; the first ``n_question`` form the question.

    ``terms`` holds the n-grams of length ``term_words`` within the question and within the answer.
    """

    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_into_terms(texts)
        return pa.ListArray.from_arrays(words.offsets, words.hashes().view(np.int64))

    @F.arrow_udf("array<bigint>")
    def extract_terms(words: pa.Array, n_question: pa.Array) -> pa.Array:
        part_lengths = _question_answer_lengths(words, n_question).ravel()
        counts = np.maximum(part_lengths - term_words + 1, 0)
        ngrams = hash_ngrams(
            pc.list_flatten(words).to_numpy().view(np.uint64), term_words
        )
        part_ngrams = ngrams[
            concat_ranges(counts_to_offsets(part_lengths)[:-1], counts)
        ]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts)[::2], part_ngrams.view(np.int64)
        )

    item_id = F.col("item_id").cast("bigint")
    if {"question", "answer"} <= set(items.columns):
        parts = (
            hash_words(F.col(part).cast("string")).alias(part)
            for part in ("question", "answer")
        )
        tokenized = items.select(item_id, *parts).selectExpr(
            "item_id",
            "concat(question, answer) AS words",
            "size(question) AS n_question",
        )
    else:
        tokenized = items.select(
            item_id, hash_words(F.col("text").cast("string")).alias("words")
        )
        tokenized = tokenized.withColumn(
            "n_question", F.expr("size(words) - size(words) DIV 4")
        )
    max_part_length = F.greatest("n_question", F.size("words") - F.col("n_question"))
    indexable_items = tokenized.where(max_part_length >= term_words).distinct()
    return indexable_items.withColumn("terms", extract_terms("words", "n_question"))


def _question_answer_lengths(words: pa.Array, n_question: pa.Array) -> np.ndarray:
    question_len = n_question.to_numpy()
    return np.column_stack(
        [question_len, pc.list_value_length(words).to_numpy() - question_len]
    )


def _compute_idf(items: DataFrame, n_items: int) -> DataFrame:
    return (
        items.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
        .selectExpr("term", f"ln(1 + ({n_items} - n + 0.5D) / (n + 0.5D)) AS idf")
    )


def _write_index_shards(
    items: DataFrame, n_items: int, mean_length: float, rule: LeakRule
) -> list[str]:
    """Build and write each ``shard``'s index in a task, and return the output directories."""

    def serialize_shard(rows: pa.Table, idf: pa.Table) -> pa.Table:
        # Pickle plain tuples, because executors cannot import the NamedTuple classes.
        payload = pickle.dumps(
            tuple(map(tuple, _build_shard(rows, idf, mean_length, rule)))
        )
        starts = range(0, len(payload), _PIECE_BYTES)
        chunks = [payload[start : start + _PIECE_BYTES] for start in starts]
        shard = pa.repeat(rows["shard"][0], len(chunks))
        return pa.table({"shard": shard, "start": starts, "piece": chunks})

    shard_terms = items.selectExpr(
        "shard AS used_in", "explode(terms) AS term"
    ).distinct()
    idf = materialize(shard_terms.join(_compute_idf(items, n_items), "term"))
    shards = items.groupBy("shard").cogroup(idf.groupBy("used_in"))
    index_df = materialize(
        shards.applyInArrow(
            serialize_shard, "shard bigint, start bigint, piece binary"
        ),
        "shard",
    )
    return sorted({file.rpartition("/")[0] for file in index_df.inputFiles()})


def _build_shard(
    rows: pa.Table, idf: pa.Table, mean_length: float, rule: LeakRule
) -> tuple[Index, _BenchmarkItems]:
    # Sort by length: similar-length items have similar impacts, which tightens block-max bounds.
    rows = rows.append_column("length", pc.list_value_length(rows["terms"]))
    rows = rows.sort_by([("length", "ascending"), ("item_id", "ascending")])
    lengths = rows["length"].to_numpy()
    part_lengths = _question_answer_lengths(rows["words"], rows["n_question"])
    words, terms = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("words", "terms")
    )
    term_idf = idf["idf"].take(pc.index_in(terms, idf["term"])).to_numpy()

    words = words.view(np.uint64)
    terms = terms.view(np.uint64)
    item_idx = counts_to_run_ids(lengths)
    index = Index.build(item_idx, terms, term_idf, mean_length)
    weights = index.shares(item_idx, terms)
    ids = rows["item_id"].to_pylist()
    bounds = counts_to_offsets(part_lengths.ravel())
    items = _BenchmarkItems(
        ids, words, bounds, terms, weights, counts_to_offsets(lengths)
    )

    # Lower-bound a leak's score by the lowest-weight terms that could form one, up to rounding.
    is_needed = concat_ranges(0, lengths) < rule.fewest_terms(part_lengths)[item_idx]
    min_scores = np.bincount(
        item_idx, weights[np.lexsort([weights, item_idx])] * is_needed
    )
    return index.relative_to(min_scores * (1 - 1e-9)), items


def _scan(texts: DataFrame, folder: str, rule: LeakRule) -> DataFrame:
    """Scan texts for one shard's leaks, broadcasting the shard only if Arrow cannot read it."""
    spark, broadcast = texts.sparkSession, None
    if not _arrow_can_open(folder):
        broadcast = spark.sparkContext.broadcast(
            spark.read.parquet(unquote(folder)).toArrow()
        )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _deserialize_shard(
            _open_dataset(folder).read(use_threads=False)
            if broadcast is None
            else broadcast.value
        )
        for rows in iter_text_slices(batches):
            if leaks := _find_shard_leaks(rows, *shard, rule):
                yield pa.RecordBatch.from_pylist(leaks, _LEAK)

    leaks_df = materialize(texts.mapInArrow(scan_partition, from_arrow_schema(_LEAK)))
    if broadcast is not None:
        broadcast.unpersist()
    return leaks_df


def _open_dataset(folder: str) -> pq.ParquetDataset:
    filesystem, path = FileSystem.from_uri(folder)
    return pq.ParquetDataset(path, filesystem=filesystem, partitioning=None)


def _arrow_can_open(folder: str) -> bool:
    try:
        _open_dataset(folder)
    except (OSError, pa.ArrowException):
        return False
    return True


def _deserialize_shard(chunks: pa.Table) -> tuple[Index, _BenchmarkItems]:
    index, items = pickle.loads(b"".join(chunks.sort_by("start")["piece"].to_pylist()))
    return Index(*index), _BenchmarkItems(*items)


def _find_shard_leaks(
    rows: pa.RecordBatch, index: Index, items: _BenchmarkItems, rule: LeakRule
) -> list[dict]:
    words = split_into_terms(rows["text"])
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, rule.term_words)
    counts = np.maximum(words.counts() - rule.term_words + 1, 0)

    terms = index.look_up(ngrams[concat_ranges(words.offsets[:-1], counts)])
    query_terms = sorted_distinct(
        (counts_to_run_ids(counts) * len(index.terms) + terms)[terms >= 0]
    )
    hits = index.search(*np.divmod(query_terms, len(index.terms)), threshold=1)

    leaks = []
    for doc_idx, item_idx in zip(hits.query, hits.entry):
        text = hashes[slice(*words.offsets[doc_idx : doc_idx + 2])]
        if match := _find_best_passage(text, items, item_idx, rule):
            key = (rows[name][doc_idx].as_py() for name in DOCUMENT_KEY)
            leaks.append(
                dict(zip(_LEAK.names, (*key, items.ids[item_idx], *match), strict=True))
            )
    return leaks


def _find_best_passage(
    text: np.ndarray, items: _BenchmarkItems, item_idx: int, rule: LeakRule
) -> tuple | None:
    """Return the start, score and overlaps of the best passage that leaks the item, or None.

    Each passage is extended on both sides by the item's length in words.
    """
    start, answer_start, end = items.bounds[2 * item_idx : 2 * item_idx + 3]
    parts = [items.words[start:answer_start], items.words[answer_start:end]]
    padding = end - start
    term_slice = slice(*items.term_bounds[item_idx : item_idx + 2])
    ngrams = hash_ngrams(text, rule.term_words)
    match_pos = np.flatnonzero(np.isin(ngrams, items.terms[term_slice]))

    starts = np.arange(max((len(text) - 1) // PASSAGE_STEP, 1)) * PASSAGE_STEP
    stops = starts + 2 * PASSAGE_STEP - rule.term_words + 1
    n_matches = np.searchsorted(match_pos, stops) - np.searchsorted(match_pos, starts)
    low, high = np.searchsorted(match_pos, [starts - padding, stops + padding])
    scores = {}
    for passage in np.flatnonzero(high > low):
        is_match = np.isin(
            items.terms[term_slice], ngrams[match_pos[low[passage] : high[passage]]]
        )
        scores[passage] = items.shares[term_slice][is_match].sum().round(9)

    for passage in sorted(
        scores, key=lambda passage: (-scores[passage], -n_matches[passage])
    ):
        offset = starts[passage]
        context = text[max(offset - padding, 0) : offset + 2 * PASSAGE_STEP + padding]
        if overlaps := _verify_leak(parts, context, rule):
            return offset, scores[passage], *overlaps
    return None


def _verify_leak(
    parts: list[np.ndarray], text: np.ndarray, rule: LeakRule
) -> list[float | None] | None:
    """Return the question and answer overlaps with ``text`` if they meet the rule, else None."""
    covered = [_count_covered_words(part, text, rule.gram_words) for part in parts]
    overlaps = [n / len(part) if len(part) else None for n, part in zip(covered, parts)]
    is_match = [
        overlap >= rule.min_overlap for overlap in overlaps if overlap is not None
    ]
    return (
        overlaps
        if sum(covered) >= rule.min_words[any(is_match) + all(is_match)]
        else None
    )


def _count_covered_words(part: np.ndarray, text: np.ndarray, gram_words: int) -> int:
    if not (length := min(gram_words, len(part))):
        return 0
    is_shared = np.isin(hash_ngrams(part, length), hash_ngrams(text, length))
    return np.count_nonzero(np.convolve(is_shared, np.ones(length)))
