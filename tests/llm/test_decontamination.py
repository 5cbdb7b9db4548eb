"""Tests that retrieval matches exhaustive scoring and that verification rejects chance overlaps."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lagwright.llm import decontamination, jobs
from lagwright.llm.bm25 import Index
from lagwright.llm.decontamination import (
    LeakRule,
    _verify_leak,
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from lagwright.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    read_texts,
    sorted_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    def generate_token_ids(seed: int, n_words: int) -> list[int]:
        return [
            int(word[1:])
            for word in generate_text(seed, n_words, vocabulary=300).split()
        ]

    entries = [generate_token_ids(seed, 1 + seed % 40) for seed in range(150)]
    queries = [
        set(generate_token_ids(1000 + seed, seed) + entries[seed][: seed % 9])
        for seed in range(150)
    ]
    doc_frequency = Counter(word for entry in entries for word in set(entry))
    idf = {
        word: math.log(1 + (150 - n + 0.5) / (n + 0.5))
        for word, n in doc_frequency.items()
    }

    def compute_bm25(query: set[int], entry: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / 20)
        term_counts = Counter(word for word in entry if word in query)
        return sum(
            idf[word] * n * 2.2 / (n + length_norm) for word, n in term_counts.items()
        )

    expected = {
        (query_id, entry_id): relative_score
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
        if (
            relative_score := compute_bm25(query, entry)
            / compute_bm25(set(entry), entry)
        )
        >= threshold
    }
    entry_ids, token_ids = np.array(
        [(i, word) for i, tokens in enumerate(entries) for word in tokens]
    ).T
    index = Index.build(
        entry_ids, token_ids, np.array([idf[w] for w in token_ids]), mean_length=20
    )
    query_ids, token_ids = np.array(
        [(i, word) for i, tokens in enumerate(queries) for word in tokens]
    ).T
    term_indices = index.look_up(token_ids)
    hits = index.search(
        query_ids[term_indices >= 0], term_indices[term_indices >= 0], threshold
    )
    assert len(hits.score) == len(expected) > 50
    assert dict(zip(zip(hits.query, hits.entry), hits.score)) == pytest.approx(expected)


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    item_texts = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    expected = {
        doc_id: sum(item in text for item in item_texts)
        for doc_id, text in read_texts(sample_dir)
    }
    actual = jobs.benchmark_decontamination(spark, sample_dir).collect()
    assert {row.doc_id: row.n_items for row in actual} == expected
    assert all(row.contaminated == (row.answer_overlap == 1) for row in actual)
    assert any(expected.values())


def test_finds_leaks_across_text_variants_and_shard_sizes(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 8)
    long_question = generate_text(3, 500)
    rows = [
        (1, question, answer),
        (2, long_question, "42"),
        (3, generate_text(4, 12), None),
        (4, None, None),
    ]
    rows += [(5, "w1 w2", "w1"), (1, question, answer), (None, "", "?!")]
    rows += [
        (10 + n, generate_text(10 + n, 25), generate_text(50 + n, 5)) for n in range(40)
    ]
    items_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, ITEM_SCHEMA)
    )
    edited_words = question.split()
    edited_words[10] = "changed"
    shuffled_text = " ".join(
        random.Random(0).sample(f"{question} {answer}".split(), 38)
    )
    verbatim_text = f"{question} {answer}"
    texts = [
        (100 + n, f"{generate_text(100 + n, n)} {verbatim_text} {generate_text(0, n)}")
        for n in range(200)
    ]
    texts += [
        (1, f"Q: {question.upper().replace(' ', ', ')}?\nAnswer: “{answer}”"),
        (2, f"{' '.join(edited_words)} {answer}"),
        (3, f"{question} {generate_text(5, 40)}"),
        (4, f"{generate_text(6, 100_000)} {long_question} It is 42."),
        (5, generate_text(4, 12)),
        (11, " ".join(long_question.split()[100:200])),
        (None, f"{question} {answer}"),
        (6, f"{generate_text(7, 40)} {answer}"),
        (7, shuffled_text),
        (8, "w1 w2 w1"),
        (9, None),
        (10, ""),
        (10, ""),
    ]
    docs_df = documents(spark, texts)
    leaks_df = find_leaks(docs_df, items_df)
    expected = [(100 + n, 1, 1.0, 1.0) for n in range(200)] + [(None, 1, 1.0, 1.0)]
    expected += [
        (1, 1, 1.0, 1.0),
        (2, 1, 29 / 30, 1.0),
        (3, 1, 1.0, 0.0),
        (4, 2, 1.0, 1.0),
    ]
    expected += [(5, 3, 1.0, None), (11, 2, 0.2, 0.0)]
    overlaps_df = leaks_df.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert sorted_rows(overlaps_df) == sorted_rows(expected)
    assert sorted_rows(find_leaks(docs_df, items_df, shard_words=700)) == sorted_rows(
        leaks_df
    )
    assert sorted_rows(drop_contaminated(docs_df, items_df)) == sorted_rows(
        docs_df.filter("doc_id BETWEEN 6 AND 10")
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(gram_words=6, min_words=(20, 7, 3))]
)
def test_retrieval_matches_exhaustive_verification(spark, rule):
    def parse_token_ids(text: str) -> np.ndarray:
        return np.array([int(word[1:]) for word in text.split()], dtype=np.uint64)

    def has_leaked(item_parts: list[np.ndarray], doc_tokens: np.ndarray) -> bool:
        item_length = sum(map(len, item_parts))
        starts = range(0, max(len(doc_tokens) - 64, 1), 64)
        windows = (
            doc_tokens[max(start - item_length, 0) : start + 128 + item_length]
            for start in starts
        )
        return any(_verify_leak(item_parts, window, rule) for window in windows)

    sizes = [(45, 14), (14, 45), (20, 3), (5, 3), (2, 2), (16, 0), (300, 20)]
    rows = [
        (n, generate_text(1 + n, q_len), generate_text(50 + n, a_len))
        for n, (q_len, a_len) in enumerate(sizes)
    ]
    rows += [(7, generate_text(8, 40), "w7 w8 " * 8)]
    rng, texts = random.Random(0), []
    for _, question, answer in rows:
        tokens = f"{question} {answer}".split()
        excerpts = [[answer.split()], [tokens[:10], answer.split()]]
        excerpts += [
            [span] for n in (8, 12, 13, 20, 25) for span in (tokens[:n], tokens[-n:])
        ]
        excerpts += [
            [tokens[start : start + 4] for start in range(0, len(tokens), stride)]
            for stride in (4, 7, 20)
        ]
        for spans in excerpts:
            for gap in (5, 90):
                padded_spans = (
                    f"{generate_text(rng.random(), gap)} {' '.join(span)}"
                    for span in spans
                )
                texts.append(" ".join(padded_spans))
    expected = [
        (doc_id, item_id)
        for doc_id, doc_tokens in enumerate(map(parse_token_ids, texts))
        for item_id, *item_parts in rows
        if has_leaked(list(map(parse_token_ids, item_parts)), doc_tokens)
    ]
    items_df = create_small_dataframe(spark, rows, ITEM_SCHEMA)
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df, rule)
    assert sorted_rows(leaks_df.select("doc_id", "item_id")) == sorted_rows(expected)
    assert 50 < len(expected) < len(texts)


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_collects_shards_only_when_tasks_cannot_open_them(
    spark, monkeypatch, arrow_can_open
):
    rows = [(n, generate_text(n, 600), generate_text(50 + n, 8)) for n in range(20)]
    items_df = create_small_dataframe(spark, rows, ITEM_SCHEMA)
    docs_df = documents(
        spark, [(n, f"{question} {answer}") for n, question, answer in rows]
    )
    if arrow_can_open:
        monkeypatch.setattr(
            type(items_df), "toArrow", lambda _: pytest.fail("a table was collected")
        )
    else:
        monkeypatch.setattr(decontamination, "_arrow_can_open", lambda _: False)
    leaks_df = find_leaks(docs_df, items_df, shard_words=7000).select(
        "doc_id", "item_id", "bm25_score"
    )
    assert sorted(leaks_df.collect()) == [(n, n, 1.0) for n in range(20)]


def test_report_evaluates_rows_with_duplicate_or_null_ids_independently(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 8)
    items_df = create_small_dataframe(spark, [(None, question, answer)], ITEM_SCHEMA)
    leaked_text = f"{question} {answer}"
    clean_text = generate_text(3, 40)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, clean_text),
        (2, None),
    ]
    report_df = build_leak_report(documents(spark, rows), items_df).select(
        "doc_id", "contaminated", "n_items"
    )
    expected = [
        (doc_id, text == leaked_text, int(text == leaked_text)) for doc_id, text in rows
    ]
    assert sorted_rows(report_df) == sorted_rows(expected)


def test_finds_no_leaks_when_items_or_documents_are_empty(spark):
    items_df = create_small_dataframe(
        spark, [(1, generate_text(1, 30), "yes")], ITEM_SCHEMA
    )
    assert find_leaks(documents(spark, []), items_df).collect() == []
    assert (
        find_leaks(
            documents(spark, [(1, generate_text(1, 30))]), items_df.limit(0)
        ).collect()
        == []
    )
