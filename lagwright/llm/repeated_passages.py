"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Find candidates. A window's anchor (minimizer) is the minimum hash of its n-grams, so identical
   windows have the same anchor and adjacent windows usually share one. Only spans whose anchors
   occur in multiple documents can contain a repeated window.
2. Confirm. Deduplicate the candidate spans and count their windows across the corpus. Repeated
   windows that always occur together are merged into one passage.
3. Match. Shard the documents by a hash of their id, which spreads duplicates across all shards.
   Each shard builds an automaton from the passages that can occur in it and scans its documents.
   The cost therefore scales with corpus size, not with corpus size times passage count.

Hashes only select candidate passages. Text is removed only on an exact word-for-word match.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lagwright.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    merge_spans,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from lagwright.llm.corpus import DOCUMENT_KEY, freeing_shuffles, select_keyed_texts
from lagwright.llm.expressions import let
from lagwright.llm.words import Words, split_on_whitespace, iter_text_slices
from lagwright.operators.skew import GROUP_ROWS, Lookup
from lagwright.sources.scratch import materialize

WINDOW_WORDS = 50
SHARD_WORDS = 150_000

# Maximum windows per span. Longer spans are split with overlap so that no window is lost.
_STRETCH_WINDOWS = 2048

# An automaton uses about 70 bytes per word. Shards above this limit build several sequentially.
_AUTOMATON_WORDS = 500_000

_WORD_WITH_BLANKS = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_SPAN = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN),
    }
)
_STRETCH = pa.schema({"doc_id": pa.int64(), "shard": pa.int64(), "text": pa.string()})


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; a window is ``window_words`` words.
    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (zero-based ``first_word`` and ``n_words``).
    Retained words keep their trailing whitespace, and texts with no removals are byte-identical.

    Null text stays null and has zero words. Repeats within a single id are retained, so duplicate
    rows do not remove each other's text. Rows with a null id pass through unchanged and are
    excluded from matching.
    """
    texts = select_keyed_texts(docs)
    with freeing_shuffles(docs.sparkSession):
        runs = materialize(_find_anchor_runs(texts.dropna(), window_words))
        (n_windows,) = runs.selectExpr("zeroifnull(sum(n_windows))").first()
        n_shards = math.ceil(
            (n_windows + window_words * docs.count() + 1) / shard_words
        )
        texts = texts.withColumn("shard", F.pmod("row_hash", F.lit(n_shards)))

        candidates = materialize(_find_candidate_spans(texts, runs, window_words))
        unique_spans = materialize(_deduplicate_spans(candidates))
        windows = _windows(unique_spans, window_words)
        passages = materialize(
            _find_repeated_passages(unique_spans, windows, window_words)
        )
        patterns = materialize(_assign_to_shards(passages, windows, candidates))

    shards = texts.drop("row_hash").groupBy("shard").cogroup(patterns.groupBy("shard"))
    return shards.applyInArrow(_clean_shard, from_arrow_schema(_RESULT))


def _window_starts(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and its starting word offset within that text."""
    counts = np.maximum(words.counts() - window_words + 1, 0)
    return counts_to_run_ids(counts), concat_ranges(0, counts)


def _find_anchor_runs(texts: DataFrame, window_words: int) -> DataFrame:
    """Find runs of consecutive windows sharing an anchor, about 3 per ``window_words`` words."""
    ngram_size = math.ceil(window_words / 3)
    ngrams_per_window = window_words - ngram_size + 1

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = split_on_whitespace(batch["text"])
            min_hashes = hash_ngrams(words.hashes(), ngram_size)
            width = 1
            while step := min(width, ngrams_per_window - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            text_idx, starts = _window_starts(words, window_words)
            anchors = min_hashes[words.offsets[text_idx] + starts].view(np.int64)
            run_idx = np.flatnonzero(run_start_mask(anchors) | (starts == 0))
            keys = {name: batch[name].take(text_idx[run_idx]) for name in DOCUMENT_KEY}
            counts = np.diff(run_idx, append=len(anchors))
            yield pa.record_batch(
                keys
                | {
                    "anchor": anchors[run_idx],
                    "first": starts[run_idx],
                    "n_windows": counts,
                }
            )

    schema = (
        "doc_id bigint, row_hash bigint, anchor bigint, first bigint, n_windows bigint"
    )
    return texts.mapInArrow(find_runs, schema)


def _find_candidate_spans(
    texts: DataFrame, runs: DataFrame, window_words: int
) -> DataFrame:
    """Return whitespace-normalized spans whose anchors occur in multiple documents."""

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            spans = []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                for start, end in zip(
                    *merge_spans(row["starts"], row["ends"]), strict=True
                ):
                    for first in range(start, end, _STRETCH_WINDOWS):
                        last = min(first + _STRETCH_WINDOWS, end) - 1
                        text = b" ".join(words[first : last + window_words]).decode()
                        spans.append(row | {"text": text})
            yield pa.RecordBatch.from_pylist(spans, _STRETCH)

    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias(GROUP_ROWS),
            F.expr("min(doc_id) < max(doc_id) AS is_shared"),
        )
        .where("is_shared")
    )
    ranges = (
        Lookup.of(shared_anchors.drop("is_shared"))
        .attach(runs, ["anchor"], "left_semi", salt_by="doc_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list("first").alias("starts"),
            F.collect_list(F.expr("first + n_windows")).alias("ends"),
        )
    )
    spans = texts.join(ranges, DOCUMENT_KEY).mapInArrow(
        extract_spans, from_arrow_schema(_STRETCH)
    )
    return spans.withColumn("content", F.xxhash64("text"))


def _deduplicate_spans(candidates: DataFrame) -> DataFrame:
    """Deduplicate spans by text and assign ids, so each distinct span is processed only once."""
    return (
        candidates.groupBy("content", "text")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .withColumn("stretch", F.monotonically_increasing_id())
    )


def _windows(stretches: DataFrame, window_words: int) -> DataFrame:
    """Return each window's hash (``digest``) and position (``place``), sequential within a span."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = split_on_whitespace(batch["text"])
            text_idx, starts = _window_starts(words, window_words)
            digests = hash_ngrams(words.hashes(), window_words)[
                words.offsets[text_idx] + starts
            ]
            pos = (
                batch["stretch"].to_numpy()[text_idx] * (_STRETCH_WINDOWS + 1) + starts
            )
            rows = batch.select(passthrough_cols).take(text_idx)
            yield rows.append_column("digest", digests.view(np.int64)).append_column(
                "place", pos
            )

    passthrough_cols = ["content", "first_doc", "last_doc"]
    schema = ", ".join(
        f"{name} bigint" for name in (*passthrough_cols, "digest", "place")
    )
    return stretches.mapInArrow(hash_windows, schema)


def _find_repeated_passages(
    stretches: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``text``, ``first_doc`` and first window's ``digest`` for each repeated passage.

    A window extends a passage if its positions are exactly those of the previous window plus one,
    which is checked by comparing hashes of the two sets. An occurrence of any window in a passage
    therefore implies an occurrence of the whole passage.
    """
    repeated_windows = (
        windows.groupBy("digest")
        .agg(
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
            F.count("*").alias(GROUP_ROWS),
            F.min("place").alias("first_place"),
            F.expr("bit_xor(xxhash64(place)) AS places"),
            F.expr("bit_xor(xxhash64(place + 1)) AS successors"),
        )
        .where("first_doc < last_doc")
        .withColumn("stretch", F.expr(f"first_place DIV {_STRETCH_WINDOWS + 1}"))
        .withColumn("first", F.expr(f"INT(first_place % {_STRETCH_WINDOWS + 1})"))
    )
    window_spec = Window.partitionBy("stretch").orderBy("first")
    is_passage_start = (
        ~F.lag("successors").over(window_spec).eqNullSafe(F.col("places"))
    )
    passage_struct = F.struct("first", "last", "digest", "first_doc", GROUP_ROWS)
    by_span = (
        repeated_windows.withColumn(
            "passage", F.count_if(is_passage_start).over(window_spec)
        )
        .groupBy("stretch", "passage")
        .agg(
            F.min("first").alias("first"),
            F.expr(f"max(first) + {window_words - 1} AS last"),
            F.min_by("digest", "first").alias("digest"),
            F.min("first_doc").alias("first_doc"),
            F.min(GROUP_ROWS).alias(GROUP_ROWS),
        )
        .groupBy("stretch")
        .agg(F.collect_list(passage_struct).alias("passages"))
    )

    def add_texts(words: Column) -> Column:
        def add_text(passage: Column) -> Column:
            tokens = F.transform(
                F.sequence(passage["first"], passage["last"]), lambda i: words[i]
            )
            return passage.withField("text", F.array_join(tokens, " ")).dropFields(
                "first", "last"
            )

        return F.transform("passages", add_text)

    return stretches.join(by_span, "stretch").select(
        F.inline(let(F.split("text", " "), add_texts))
    )


def _assign_to_shards(
    passages: DataFrame, windows: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each passage to every shard where a later document contains its first window."""
    passages_by_span = (
        Lookup.of(passages.drop("text"))
        .attach(
            windows.select("digest", "content"), ["digest"], "inner", salt_by="content"
        )
        .groupBy("content")
        .agg(F.collect_set(F.struct("digest", "first_doc")).alias("passages"))
    )
    assignments = materialize(
        Lookup.of(passages_by_span)
        .attach(candidates.drop("text"), ["content"], "inner", salt_by="doc_id")
        .select("doc_id", "shard", F.inline("passages"))
        .where("doc_id > first_doc")
        .select("digest", "shard")
        .distinct()
    )
    passage_lookup = Lookup.of(passages.drop(GROUP_ROWS))
    return passage_lookup.attach(assignments, ["digest"], salt_by="shard").drop(
        "digest"
    )


def _find_occurrences(
    words: Words, patterns: pa.Table
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the text index, start and end word offsets, and ``first_doc`` of every pattern match.

    Automaton symbols are whole words, dictionary-encoded with the patterns' vocabulary. No match
    can cross an out-of-vocabulary word, so segments between them are skipped if too short to match.
    """
    pattern_words = pc.split_pattern(patterns["text"].combine_chunks(), " ")
    lengths = pc.list_value_length(pattern_words).to_numpy()
    splits = np.flatnonzero(
        run_start_mask(counts_to_offsets(lengths)[:-1] // _AUTOMATON_WORDS)
    )
    doc_words = pc.split_pattern(
        pa.array([words.units.tobytes()], pa.string()), " "
    ).values
    for first, end in pairwise([*splits, len(lengths)]):
        encoded = pattern_words[first:end].flatten().dictionary_encode()
        symbols = _encode_as_characters(encoded.indices)
        automaton = ahocorasick.Automaton()
        bounds = pairwise(counts_to_offsets(lengths[first:end]).tolist())
        for (start, stop), first_doc in zip(
            bounds, patterns["first_doc"][first:end].to_pylist()
        ):
            automaton.add_word(symbols[start:stop], (stop - start, first_doc))
        automaton.make_automaton()

        word_ids = pc.index_in(doc_words, encoded.dictionary).fill_null(-1)
        boundaries = np.sort(
            np.append(np.flatnonzero(word_ids.to_numpy() < 0), words.offsets)
        )
        symbols = _encode_as_characters(word_ids)
        for segment in np.flatnonzero(np.diff(boundaries) >= lengths.min()):
            start, stop = boundaries[segment : segment + 2].tolist()
            text_idx = words.offsets.searchsorted(start, "right") - 1
            offset = start + 1 - words.offsets[text_idx].item()
            for last, (length, first_doc) in automaton.iter(symbols[start:stop]):
                yield text_idx, offset + last - length, offset + last, first_doc


def _encode_as_characters(word_ids: pa.Array) -> str:
    """Encode each word id (-1 or greater) as one code point above the surrogate range."""
    return (word_ids.to_numpy() + 0x10001).astype("<u4").tobytes().decode("utf-32-le")


def _clean_shard(docs: pa.Table, patterns: pa.Table) -> pa.Table:
    words = split_on_whitespace(docs["text"].combine_chunks())
    doc_ids = docs["doc_id"].to_pylist()
    matches = defaultdict(list)
    for text_idx, start, end, first_doc in _find_occurrences(words, patterns):
        if doc_ids[text_idx] is not None and first_doc < doc_ids[text_idx]:
            matches[text_idx].append((start, end))

    results = []
    for text_idx, (text, n_words) in enumerate(
        zip(docs["text"].to_pylist(), words.counts())
    ):
        spans = []
        if text_idx in matches:
            starts, ends = merge_spans(*np.transpose(matches[text_idx]))
            spans = list(zip(starts.tolist(), (ends - starts).tolist(), strict=True))
            text = _remove_spans(text, starts, ends)
        values = (
            doc_ids[text_idx],
            text,
            n_words,
            sum(length for _, length in spans),
            spans,
        )
        results.append(dict(zip(_RESULT.names, values, strict=True)))
    return pa.Table.from_pylist(results, _RESULT)


def _remove_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    words = _WORD_WITH_BLANKS.findall(text)
    retained_spans = zip([0, *ends], [*starts, len(words)], strict=True)
    return "".join("".join(words[start:end]) for start, end in retained_spans)
