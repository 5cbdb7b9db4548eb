"""Tests for deduplicating line chunks and passages."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lagwright.llm import jobs, line_chunks, repeated_passages
from lagwright.llm.line_chunks import remove_repeated_chunks
from lagwright.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_lines,
    generate_text,
    read_texts,
    sorted_rows,
)


def test_line_dedup_job_matches_brute_force(spark, sample_dir):
    rows = read_texts(sample_dir)
    cleaned_df = jobs.line_dedup(spark, sample_dir).select("doc_id", "text")
    assert sorted_rows(cleaned_df) == sorted_rows(
        brute_force.without_repeated_chunks(rows)
    )


def test_removes_duplicate_block_at_any_line_offset(spark, strained):
    block = generate_lines(0, 60)
    rows = [
        (n, "\n".join(generate_lines(n, n % 7) + block + generate_lines(-n, n % 3)))
        for n in range(1, 301)
    ]
    cleaned_df = remove_repeated_chunks(documents(spark, rows))
    text_by_id = dict(cleaned_df.select("doc_id", "text").collect())
    assert text_by_id == dict(brute_force.without_repeated_chunks(rows))
    assert text_by_id[1] == rows[0][1]
    for n in range(2, 301):
        assert text_by_id[n].splitlines() == generate_lines(n, n % 7) + generate_lines(
            -n, n % 3
        )


def test_fully_removes_short_duplicate_headers_and_footers(spark):
    rows, expected = [], []
    for size in range(2, 9):
        header = generate_lines(size, size)
        footer = generate_lines(10 + size, size)
        for n in range(12):
            doc_id = 100 * size + n
            body = generate_lines(doc_id, 1 + n % 4)
            rows.append((doc_id, "\n".join(header + body + footer)))
            removed_chunks = [(0, size), (size + len(body), size)]
            expected.append(
                (doc_id, "\n".join(body), 2 * size, removed_chunks)
                if n
                else (*rows[-1], 0, [])
            )
    cleaned_df = remove_repeated_chunks(documents(spark, rows))
    actual = cleaned_df.select(
        "doc_id", "text", "n_removed_lines", "removed_chunks"
    ).collect()
    assert sorted(actual) == expected


def test_handles_blank_lines_and_self_overlapping_chunks(spark):
    texts = ["x\n\ny", "p\n\nx\n\ny\n\nq", "x\ny", "z\nz\nz", "w\nw\nw\nw\nw"]
    rng = random.Random(0)
    alphabet = [*"abcdefgh", "", " "]
    texts += ["\n".join(rng.choices(alphabet, k=rng.randrange(15))) for _ in range(80)]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    actual = sorted(cleaned_df.collect())
    assert [row.text for row in actual[:5]] == [
        "x\n\ny",
        "p\n\n\nq",
        "x\ny",
        "z\nz\nz",
        "w\nw",
    ]
    assert actual == brute_force.without_repeated_chunks(rows)


def test_line_dedup_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_lines(1, 20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "x\n \n"),
        (6, "x\n \n"),
        (7, "a\nb"),
    ]
    rows += [
        (8, "a\nb"),
        (9, "a\r\nb"),
        (None, "a\nb"),
        (10, long_text),
        (11, long_text),
    ]
    rows += [(12, "\n".join(3 * generate_lines(2, 20)))]
    docs = documents(spark, [*rows, (7, "a\nb"), (8, "its\nown")])
    cleaned_df = remove_repeated_chunks(docs).cache()
    expected = [
        *brute_force.without_repeated_chunks(rows),
        (7, "a\nb"),
        (8, "its\nown"),
    ]
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == sorted_rows(expected)
    counts_df = cleaned_df.filter("doc_id IN (1, 2, 11)").select(
        "doc_id", "n_lines", "n_removed_lines"
    )
    assert sorted(counts_df.collect()) == [(1, 0, 0), (2, 1, 0), (11, 20_000, 20_000)]
    assert sorted(cleaned_df.columns) == sorted(
        [*docs.columns, "n_removed_lines", "removed_chunks"]
    )
    assert cleaned_df.select("row", "chunks", "`a.b`").distinct().collect() == [
        ("mine",) * 3
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def build_colliding_chunks(*args, original_fn=line_chunks.line_chunks):
        return F.transform(
            original_fn(*args), lambda chunk: chunk.withField("digest", F.lit(0))
        )

    monkeypatch.setattr(line_chunks, "line_chunks", build_colliding_chunks)
    cleaned_df = remove_repeated_chunks(
        documents(spark, enumerate(["a\nb", "c\nd", "c\nd"]))
    )
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (0, "a\nb"),
        (1, "c\nd"),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_substring_dedup_job_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in brute_force.remove_repeated_windows(
            read_texts(sample_dir)
        )
    ]
    assert sorted_rows(jobs.substring_dedup(spark, sample_dir)) == sorted_rows(expected)


def assert_passages_removed(spark, rows, window_words, **options):
    cleaned_rows = remove_repeated_passages(
        documents(spark, rows), window_words, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.words(row.text)) for row in cleaned_rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force.remove_repeated_windows(rows, window_words)
    )
    for row in cleaned_rows:
        assert row.n_removed == sum(span.n_words for span in row.removed_spans)
        assert row.n_removed == row.n_words - len(brute_force.words(row.text))
        assert row.n_removed > 0 or (row.doc_id, row.text) in rows


@pytest.mark.parametrize(("alphabet", "window_words"), [("ab", 12), ("abcé", 5)])
def test_deduplicates_overlapping_branching_and_periodic_passages(
    spark, monkeypatch, alphabet, window_words
):
    monkeypatch.setattr(repeated_passages, "_AUTOMATON_WORDS", 200)
    monkeypatch.setattr(repeated_passages, "_STRETCH_WINDOWS", 16)
    rng = random.Random(window_words)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(70)))) for n in range(80)
    ]
    rows += [(-2, "a " * 20), (-1, "a b " * 40), (90, "a " * 90), (91, "b a " * 9)]
    assert_passages_removed(spark, rows, window_words, shard_words=400)


def test_generates_windows_once_for_exact_duplicates(spark, monkeypatch):
    window_counts = []

    def spy_windows(*args, original_fn=repeated_passages._windows):
        windows_df = original_fn(*args)
        window_counts.append(windows_df.count())
        return windows_df

    monkeypatch.setattr(repeated_passages, "_windows", spy_windows)
    assert_passages_removed(
        spark, [(n, generate_text(0, 120)) for n in range(300)], 50, shard_words=5000
    )
    assert window_counts == [120 - 50 + 1]


def test_passage_dedup_handles_edge_case_rows_and_large_duplicate_group(
    spark, strained
):
    passage = generate_text(0, 50)
    long_text = generate_text(1, 60_000)
    truncated_passage = passage.rpartition(" ")[0]
    rows = [
        (
            100 + n,
            f"{generate_text(100 + n, n % 5)}\n{passage}\t{generate_text(-n, n % 3)}",
        )
        for n in range(400)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, truncated_passage),
        (5, passage),
        (5, passage),
    ]
    rows += [
        (6, f"x{passage}"),
        (7, f"{passage}x"),
        (8, passage.upper()),
        (None, passage),
    ]
    rows += [(9, passage.replace(" ", " \r\n")), (10, passage.replace(" ", "\xa0", 1))]
    rows += [
        (11, long_text),
        (12, f"new {long_text} end"),
        (13, 2 * f"{generate_text(2, 60)} "),
    ]
    assert_passages_removed(spark, rows, 50, shard_words=20_000)
