"""Deduplication of multi-line spans using overlapping chunks.

A chunk extends from one non-blank line through the next. A span of any length is the union of its
chunks, none of which depends on lines outside the span, so a repeated span is detected in full
regardless of its position. Hashes only identify candidates: a chunk is removed only if it matches
its first occurrence byte for byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.llm.corpus import DOCUMENT_KEY, freeing_shuffles, select_keyed_texts
from lagwright.llm.expressions import let, places
from lagwright.operators.skew import GROUP_ROWS, Lookup
from lagwright.sources.scratch import materialize


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Deduplicate multi-line spans, keeping the first occurrence by ``doc_id`` and line number.

    Returns every row with its ``text`` rewritten and three columns added or overwritten:
    ``n_lines``, ``n_removed_lines`` and ``removed_chunks`` (each with a zero-based ``first_line``
    and ``n_lines``). Lines are split on line feeds, and retained lines are preserved byte for byte.

    A span starts and ends with a non-blank line. Single repeated lines and the blank lines around a
    span are kept. Overlapping removed spans are merged. Null text stays null and has no lines, and
    text with all of its lines removed becomes empty. Duplicate rows count as one document and get
    the same result. Rows with a null ID keep their text and are excluded from deduplication.
    """
    texts = select_keyed_texts(docs).dropna()
    with freeing_shuffles(docs.sparkSession):
        chunks = materialize(
            texts.select(*DOCUMENT_KEY, F.inline(line_chunks(F.col("text"))))
        )
        removals = materialize(
            _find_duplicate_occurrences(
                materialize(_find_candidate_chunks(texts, chunks))
            )
        )

    rows = select_keyed_texts(docs, F.struct("*").alias("row")).drop("text")
    text = F.col("row.text").cast("string")
    removed = F.coalesce("chunks", F.array())
    new_columns = {
        "n_lines": F.zeroifnull(F.array_size(_split_lines(text))).cast("bigint"),
        "n_removed_lines": F.size(_line_numbers(removed)).cast("bigint"),
        "removed_chunks": removed,
    }
    deduplicated_text = F.when(F.isnull("chunks"), text).otherwise(
        _remove_chunks(text, removed)
    )
    row = F.col("row").withField("text", deduplicated_text).dropFields(*new_columns)
    return (
        _join_chunks(rows, removals, "left")
        .select(
            row.alias("row"),
            *(value.alias(name) for name, value in new_columns.items()),
        )
        .select("row.*", *new_columns)
    )


def line_chunks(text: Column) -> Column:
    """Split text into overlapping chunks, each extending from one non-blank line through the next.

    Each chunk has a ``first_line``, ``n_lines`` and a ``digest``.
    """

    def build_chunks(lines: Column, non_blank_indices: Column) -> Column:
        def build_chunk(last: Column, chunk_idx: Column) -> Column:
            first = non_blank_indices[chunk_idx]
            count = last - first + 1
            digest = F.xxhash64(_slice_lines(lines, first, count))
            return F.struct(
                first.alias("first_line"),
                count.alias("n_lines"),
                digest.alias("digest"),
            )

        return F.transform(
            F.slice(non_blank_indices, 2, F.size(non_blank_indices)), build_chunk
        )

    def chunk_lines(lines: Column) -> Column:
        non_blank_indices = places(
            lines, lambda line, _: F.btrim(line, F.lit(" \t\r")) != ""
        )
        return let(non_blank_indices, lambda indices: build_chunks(lines, indices))

    return let(_split_lines(text), chunk_lines)


def _find_candidate_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunks whose digest occurs more than once, each with its ``body``."""
    counts = chunks.groupBy("digest").agg(F.count("*").alias(GROUP_ROWS))
    repeated_digests = Lookup.of(counts.filter(f"{GROUP_ROWS} > 1"))
    candidates = _group_by_document(
        repeated_digests.attach(chunks, ["digest"], "left_semi", salt_by="doc_id")
    )

    def with_bodies(lines: Column) -> Column:
        def with_body(chunk: Column) -> Column:
            body_lines = _slice_lines(lines, chunk.first_line, chunk.n_lines)
            return chunk.withField(
                "body", F.array_join(body_lines, "\n").cast("binary")
            )

        return F.transform("chunks", with_body)

    bodies = F.inline(let(_split_lines(F.col("text")), with_bodies))
    return _join_chunks(texts, candidates, "inner").select(*DOCUMENT_KEY, bodies)


def _find_duplicate_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the candidates that start after the first occurrence of the same body ends.

    Overlapping results are merged. To avoid skew, no join uses a frequent body as its join key.
    """
    candidates = candidates.withColumn("digest", F.xxhash64("body"))
    join_keys = [*DOCUMENT_KEY, "first_line", "n_lines", "digest"]
    originals = (
        candidates.groupBy("body")
        .agg(F.min(F.struct(*join_keys)).alias("first"))
        .select("first.*")
    )
    # With three identical lines, removing the second chunk would also remove a line of the first.
    retained = originals.withColumn(
        "first_line", F.explode(F.array("first_line", _last_line(originals)))
    )
    duplicates = _group_by_document(candidates.join(retained, join_keys, "left_anti"))
    return duplicates.withColumn(
        "chunks", let(F.col("chunks"), _merge_overlapping_chunks)
    )


def _merge_overlapping_chunks(chunks: Column) -> Column:
    """Merge chunks that share a line. The input must be sorted by line number."""

    def is_span_start(chunk: Column, idx: Column) -> Column:
        return (idx == 0) | (chunk.first_line > _last_line(F.get(chunks, idx - 1)))

    def build_spans(starts: Column) -> Column:
        def build_span(start: Column, span_idx: Column) -> Column:
            first = chunks[start].first_line
            last = _last_line(
                chunks[F.coalesce(F.get(starts, span_idx + 1), F.size(chunks)) - 1]
            )
            return F.struct(
                first.alias("first_line"), (last - first + 1).alias("n_lines")
            )

        return F.transform(starts, build_span)

    return let(places(chunks, is_span_start), build_spans)


def _last_line(chunk: Column | DataFrame) -> Column:
    return chunk["first_line"] + chunk["n_lines"] - 1


def _group_by_document(chunks: DataFrame) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_set(F.struct("first_line", "n_lines")))
    return chunks.groupBy(*DOCUMENT_KEY).agg(sorted_chunks.alias("chunks"))


def _join_chunks(rows: DataFrame, chunks_by_document: DataFrame, how: str) -> DataFrame:
    """Join the per-document chunk lists to ``rows`` with a shuffle hash join.

    The lists grow with the corpus, so they are never broadcast. A hash join avoids sorting text.
    """
    return rows.join(chunks_by_document.hint("shuffle_hash"), DOCUMENT_KEY, how)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _slice_lines(lines: Column, first: Column, count: Column) -> Column:
    # Inside a higher-order function, ``slice`` would copy the whole array for every chunk.
    return F.transform(F.sequence(first, first + count - 1), lambda idx: lines[idx])


def _line_numbers(chunks: Column) -> Column:
    def expand_line_range(chunk: Column) -> Column:
        return F.sequence(chunk.first_line, chunk.first_line + chunk.n_lines - 1)

    return F.flatten(F.transform(chunks, expand_line_range))


def _remove_chunks(text: Column, chunks: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), _line_numbers(chunks)
        )
        return F.array_join(F.transform(retained, lambda idx: lines[idx]), "\n")

    return let(_split_lines(text), join_remaining_lines)
