"""Tests for language identification: held-out accuracy, scoring math, and edge cases."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagwright.llm import jobs
from lagwright.llm.language import fit_language_model
from lagwright.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, read_rows, with_conflicting_columns

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("en", "the weather is fine and the children play in the garden"),
    ("en", "she thought that nothing would change"),
    ("en", "we walked through the town with our friends"),
    ("de", "das Wetter ist schön und die Kinder spielen im Garten"),
    ("de", "sie dachte, dass sich nichts ändern würde"),
    ("de", "wir gingen mit unseren Freunden durch die Stadt"),
    ("el", "ο καιρός είναι ωραίος και τα παιδιά παίζουν"),
]


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = jobs.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_job_never_reads_held_out_labels(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = F.expr("IF(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang)")
    docs.withColumn("lang", masked_lang).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_df, masked_df = (
        jobs.language_id(spark, str(input_dir)) for input_dir in (sample_dir, tmp_path)
    )
    assert sorted(baseline_df.collect()) == sorted(masked_df.collect())


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
        ngrams = {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }
        return ngrams - {" "}

    def compute_kernel(texts: list[str]) -> np.ndarray:
        ngram_sets = map(extract_ngrams, texts)
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in ngram_sets
            ]
        )

    def compute_baseline_coverage(language: str) -> float:
        coverages = [
            len(ngrams & set.union(*train_ngrams[:i], *train_ngrams[i + 1 :]))
            / len(ngrams)
            for i, ngrams in enumerate(train_ngrams)
            if labels[i] == language
        ]
        return max(np.quantile(coverages, 0.25), 0.1)

    labels, texts = zip(*LABELLED_TEXTS)
    train_ngrams = [extract_ngrams(text) for text in texts]
    languages = sorted(set(labels))
    alpha = np.linalg.solve(
        compute_kernel(texts) + 0.01 * np.eye(7), np.equal.outer(labels, languages)
    )
    queries = [
        "The friends' garden!",
        "DIE STADT 42 ist schön",
        "τα παιδιά",
        "the Kinder",
    ]
    queries += ["the совсем другие буквы и слова"]
    expected = []
    for text, scores in zip(queries, np.maximum(compute_kernel(queries) @ alpha, 0)):
        predicted_lang = languages[scores.argmax()]
        coverage = len(extract_ngrams(text) & set.union(*train_ngrams)) / len(
            extract_ngrams(text)
        )
        coverage_factor = min(coverage / compute_baseline_coverage(predicted_lang), 1)
        expected.append(
            (
                predicted_lang,
                pytest.approx(coverage_factor * scores.max() / scores.sum(), abs=1e-5),
            )
        )
    model = fit_language_model(
        create_small_dataframe(spark, LABELLED_TEXTS, "lang string, text string")
    )
    assert predict_languages(spark, model, queries) == expected


def test_large_alphabet_does_not_lower_clean_text_score(spark):
    def generate_cjk_text(seed: int) -> str:
        """Generate synthetic CJK text in which most n-grams occur only once."""
        rng = random.Random(seed)
        return "".join(chr(0x4E00 + int(3000 ** rng.random())) for _ in range(300))

    rows = LABELLED_TEXTS + [("zh", generate_cjk_text(seed)) for seed in range(40)]
    model = fit_language_model(
        create_small_dataframe(spark, rows, "lang string, text string")
    )
    *clean_preds, unseen_script_pred = predict_languages(
        spark, model, [*map(generate_cjk_text, range(100, 120)), "не тот язык"]
    )
    assert all(lang == "zh" and score > 0.8 for lang, score in clean_preds)
    assert unseen_script_pred[1] == 0


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (None, "no label"),
        ("xx", None),
        ("yy", "123 ..."),
        *[LABELLED_TEXTS[0]] * 500,
    ]
    model = fit_language_model(
        with_conflicting_columns(
            create_small_dataframe(
                spark, LABELLED_TEXTS + edge_case_rows, "lang string, text string"
            )
        )
    )
    assert model.languages == ["de", "el", "en"]
    long_text = "1 " * 500_000 + "die Kinder spielen"
    *undetermined_preds, unseen_script_pred, long_text_pred = predict_languages(
        spark, model, [None, "", "42 ́ ²!", "你好", long_text]
    )
    assert undetermined_preds == [("und", 0.0)] * 3
    assert unseen_script_pred == ("de", 0.0)
    assert long_text_pred[0] == "de" and long_text_pred[1] > 0.8


def test_training_sample_is_capped_and_empty_training_set_predicts_undetermined(spark):
    rows = [("en", chr(0x4E00 + offset)) for offset in range(2000)]
    labelled_df = create_small_dataframe(spark, rows, "lang string, text string")
    assert len(fit_language_model(labelled_df, max_rows=30, longest_gram=1).grams) == 30
    assert predict_languages(
        spark, fit_language_model(labelled_df.limit(0)), ["text"]
    ) == [("und", 0.0)]
