"""Tests that each corpus pipeline stage removes only the expected documents and text."""

import random

import pytest

import corpus_pipeline
from lagwright.sources.scratch import materialize
from lagwright.sources.tables import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def generate_sentence(seed: int, n_words: int, alphabet: str = "aeklmnt") -> str:
    """Generate random four-letter words in a synthetic language defined by `alphabet`."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_sentence(1000, 30)
    footer = "\n".join(generate_sentence(2000 + n, 5) for n in range(40))
    texts = {n: generate_sentence(n, 60) for n in range(40)}
    texts |= {n: generate_sentence(n, 60, "iorsuvz") for n in range(40, 60)}
    texts |= {
        60: f"{generate_sentence(60, 50)}\n{footer}",
        61: f"{generate_sentence(61, 50)}\n{footer}",
    }
    texts |= {70: None, 71: "12 34", 72: texts[60], 73: texts[1].upper()}
    texts |= {74: f"{generate_sentence(74, 90)} {benchmark_text}"}
    rows = [
        (n, text, "b" if 40 <= n < 60 else "a", f"s{n % 3}", len(text or ""))
        for n, text in texts.items()
    ]
    rows += [
        (75, "это не тот язык", None, "s0", 15),
        (76, generate_sentence(76, 60), None, None, None),
    ]
    with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(run_stage(spark, docs, corpus_dir))
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id for row in docs.join(output_df, "doc_id", "anti").collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[70, 71, 75], [72], [73], [74]]

    changed_rows = {row.doc_id: row for row in docs.exceptAll(input_df).collect()}
    assert sorted(changed_rows) == [61, 76] and changed_rows[76].lang == "a"
    assert (
        changed_rows[61].text.startswith(generate_sentence(61, 50))
        and changed_rows[61].text.count("\n") < 10
    )
    assert changed_rows[61].n_chars == len(changed_rows[61].text)

    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    assert mixed_df.drop("copy").subtract(docs).isEmpty()
    assert mixed_df.count() == pytest.approx(1.5 * docs.count(), abs=3)
    assert (
        mixed_df.filter("source = 's0'").count()
        == 2 * docs.filter("source = 's0'").count()
    )


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs = create_small_dataframe(spark, [], SCHEMA)
    for _, run_stage in corpus_pipeline.STAGES:
        docs = materialize(run_stage(spark, docs, corpus_dir))
    assert docs.collect() == []
