"""Tests for license scanning: base phrases, rules, and resolution of overlapping detections."""

import re
from functools import cache

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from lagwright.llm import jobs
from lagwright.llm.jobs_sql import BASE_LICENSE_PHRASES
from lagwright.llm.license_rules import RULES, Rule
from lagwright.llm.licenses import scan_licenses
from tests.llm.corpus import documents, sorted_rows
from tests.support import assert_matches_sql, physical_plan

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit Lizenz und ohne Hut.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3": ["agpl-3"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivs": ["cc-by-nc-nd"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "This is not licensed under the GPL.": [],
    "TOUS DROITS RÉSERVÉS; parts GPLv2": ["all-rights-reserved", "gpl-2"],
    "Please admit licenses to the Apaches.": [],
}


def run_license_scan(spark, texts, *scan_args) -> list:
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), *scan_args).collect()
    )


@cache
def example_of(rule: Rule) -> str:
    fast_settings = settings(database=None, derandomize=True, phases=[Phase.generate])
    return find(
        st.from_regex(rule.pattern, fullmatch=True), bool, settings=fast_settings
    )


def test_job_finds_base_phrases_without_python_udfs_or_shuffle(spark, sample_dir):
    scanned_df = jobs.license_scan(spark, sample_dir)
    assert_matches_sql(
        scanned_df.drop("labels", "score"), BASE_LICENSE_PHRASES, sample_dir
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))


def test_assigns_expected_labels_to_notices(spark):
    rows = run_license_scan(spark, NOTICES)
    assert dict(zip(NOTICES, (row.labels for row in rows))) == NOTICES
    assert [rows[n].score for n in (0, 1, 3, 7)] == [0.95, 0.0, 0.7, 1.0]


def test_every_rule_requires_its_keyword_and_is_not_shadowed(spark):
    assert len(RULES) > 250
    for rule in RULES:
        top_level_pattern = rule.pattern
        while "(" in top_level_pattern:
            top_level_pattern = re.sub(r"\([^()]*\)\??", " ", top_level_pattern)
        assert rule.keyword in top_level_pattern.split(), rule
    for rule, row in zip(
        RULES, run_license_scan(spark, map(example_of, RULES), RULES, {}), strict=True
    ):
        full_match = rule.label, rule.priority, 0, row.n_words - 1
        assert row.detections == ([full_match] if rule.label else []), rule


def test_resolves_overlapping_matches_by_priority_and_containment(spark):
    rules = [
        Rule.of("inner", 1, "<b>"),
        Rule.of("outer", 1, "a <b> c"),
        Rule.of("twin", 1, "a b <c>"),
        Rule.of("shifted", 1, "<c> d"),
        Rule.of("strong", 2, "<c> e"),
        Rule.of(None, 3, "<not> a"),
    ]
    texts = ["b b", "a b c", "a b c d", "a b c e", "not a b c, b"]
    actual = [
        [(match.label, match.first_word, match.last_word) for match in row.detections]
        for row in run_license_scan(spark, texts, rules, {})
    ]
    assert actual == [
        [("inner", 0, 0), ("inner", 1, 1)],
        [("outer", 0, 2)],
        [("outer", 0, 2), ("shifted", 2, 3)],
        [("strong", 2, 3)],
        [("inner", 4, 4)],
    ]


def test_handles_edge_case_rows(spark):
    long_text = "filler " * 200_000 + "CC_BY_NC cc\0by\nnc"
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "cc by nc"),
        (3, long_text),
        (4, "cc by ncé écc by nc"),
    ]
    rows += [(5, "UNDER THE MİT LICENSE"), (6, "under the mit license " * 5000)]
    scanned_df = scan_licenses(documents(spark, rows))
    summary_df = scanned_df.selectExpr(
        "doc_id", "n_words", "size(base)", "array_max(base.first_word)"
    )
    expected = [(1, 0, 0, None), (2, 0, 0, None), (2, 0, 0, None), (None, 3, 1, 0)]
    expected += [(3, 200_006, 2, 200_003), (4, 6, 0, None), (5, 4, 0, None)]
    assert sorted_rows(summary_df) == sorted_rows(
        [*expected, (6, 20_000, 5000, 19_996)]
    )
    assert scan_licenses(documents(spark, [])).collect() == []
