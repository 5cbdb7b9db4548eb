"""License detection with ordered signature rules, using only built-in Spark SQL functions.

A keyword prefilter, costing one hash lookup per word, selects the rules to evaluate for each
document. Overlapping detections are then resolved by priority and containment. Each row is
processed independently, so the scan needs no shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.llm.expressions import let, places
from lagwright.llm.license_rules import CONFIDENCE, RULES, Evidence, Rule

# Phrases that are always reported, regardless of any overlapping rule matches.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DETECTIONS_TYPE = (
    "array<struct<label: string, priority: int, first_word: int, last_word: int>>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect license statements in the full text of each document.

    Returns one row per input row with ``doc_id``, ``n_words``, ``base`` (all matches of
    ``phrases``), ``detections`` (matches of ``rules`` after overlap resolution), the sorted,
    distinct ``labels`` of both, and ``score`` (the confidence of the strongest evidence, or 0 if
    there is none). Each match has a ``label``, a ``priority`` and zero-based ``first_word`` and
    ``last_word`` indices.

    Text is tokenized on ASCII whitespace, control characters and punctuation, with A-Z lowercased.
    Null text is treated as empty. IDs are passed through, so they may be null or duplicated.
    """
    rule_index = {max(phrase.split(), key=len): [] for phrase in phrases}
    for order, rule in enumerate(rules):
        whole_word_pattern = f"(?<= )(?:{rule.pattern})(?= )"
        entry = rule._asdict() | {"pattern": whole_word_pattern, "order": order}
        rule_index.setdefault(rule.keyword, []).append(entry)
    rule_type = "struct<label: string, priority: int, pattern: string, order: int>"
    rule_map = F.from_json(
        F.lit(json.dumps(rule_index)), f"map<string, array<{rule_type}>>"
    )
    no_matches = F.array().cast(_DETECTIONS_TYPE)

    def build_scan_result(words: Column, keywords: Column) -> Column:
        candidate_rules = F.flatten(
            F.transform(keywords, lambda keyword: rule_map[keyword])
        )
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        detections = let(
            padded_text,
            lambda text: _suppress_overlaps(_find_rule_matches(text, candidate_rules)),
        )
        phrase_matches = [
            F.when(
                F.array_contains(keywords, max(phrase.split(), key=len)),
                _find_phrase_matches(words, phrase.split(), label),
            ).otherwise(no_matches)
            for phrase, label in phrases.items()
        ]
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.concat(no_matches, *phrase_matches).alias("base"),
            F.when(F.size(keywords) > 0, detections)
            .otherwise(no_matches)
            .alias("detections"),
        )

    def scan(words: Column) -> Column:
        keywords = F.array_intersect(words, F.map_keys(rule_map))
        return let(
            keywords,
            lambda matched_keywords: build_scan_result(words, matched_keywords),
        )

    words = F.regexp_extract_all(_lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    all_matches = F.concat("base", "detections")
    confidence = F.create_map(
        *(F.lit(x) for kind, c in CONFIDENCE.items() for x in (int(kind), c))
    )
    # Using a generator evaluates the scan once, no matter how many fields are used downstream.
    return docs.select("doc_id", F.inline(F.array(let(words, scan)))).withColumns(
        {
            "labels": F.array_sort(F.array_distinct(all_matches["label"])),
            "score": F.coalesce(
                confidence[F.array_max(all_matches["priority"])], F.lit(0.0)
            ),
        }
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is faster, but is equivalent only for pure ASCII text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _build_detection(
    label: Column, priority: Column, start: Column, end: Column
) -> Column:
    return F.struct(
        label.alias("label"),
        priority.alias("priority"),
        start.alias("first_word"),
        end.alias("last_word"),
    )


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    def is_phrase_start(_: Column, idx: Column) -> Column:
        conditions = (
            F.get(words, idx + offset) == word for offset, word in enumerate(phrase)
        )
        return reduce(Column.__and__, conditions)

    def build_match(idx: Column) -> Column:
        return _build_detection(
            F.lit(label), F.lit(int(Evidence.NAME)), idx, idx + len(phrase) - 1
        )

    return F.transform(places(words, is_phrase_start), build_match)


def _find_rule_matches(text: Column, rules: Column) -> Column:
    """Return all matches, sorted by start, descending length, descending priority and rule order."""

    def find_matches(rule: Column) -> Column:
        def extract_spans(words: Column) -> Column:
            starts = places(words, lambda word, _: word.startswith("<"))
            ends = places(words, lambda word, _: word.endswith(">"))
            return F.zip_with(starts, ends, build_ranked_match)

        def build_ranked_match(start: Column, end: Column) -> Column:
            sort_key = F.array(start, -end, -rule["priority"], rule["order"])
            match = _build_detection(rule["label"], rule["priority"], start, end)
            return F.struct(sort_key.alias("rank"), match.alias("match"))

        # Words contain no ASCII punctuation, so brackets can mark matches without shifting indices.
        marked_text = F.regexp_replace(text, rule["pattern"], F.lit("<$0>"))
        return let(F.split(F.trim(marked_text), " "), extract_spans)

    matching_rules = F.filter(rules, lambda rule: F.regexp_like(text, rule["pattern"]))
    return F.sort_array(F.flatten(F.transform(matching_rules, find_matches)))["match"]


def _suppress_overlaps(matches: Column) -> Column:
    """Resolve overlaps in a single pass over the sorted matches.

    A match is dropped if it is contained in another of equal or higher priority, even if that one
    is also dropped. For other overlaps, the higher-priority match is kept, or both on a tie.
    """

    def build_state(retained: Column, frontier: Column) -> Column:
        return F.struct(retained.alias("kept"), frontier.alias("reaches"))

    def update_state(acc: Column, match: Column) -> Column:
        def dominates(a: Column, b: Column) -> Column:
            return (a["last_word"] >= b["last_word"]) & (a["priority"] >= b["priority"])

        retained, frontier = acc["kept"], acc["reaches"]
        last = F.try_element_at(retained, F.lit(-1))
        overlaps = match["first_word"] <= last["last_word"]
        without_last = F.slice(retained, 1, F.size(retained) - 1)
        when_higher = F.when(
            overlaps & (match["priority"] > last["priority"]), without_last
        )
        when_lower = F.when(overlaps & (match["priority"] < last["priority"]), retained)
        # Track only the match with the largest end index for each priority.
        pruned_frontier = F.filter(frontier, lambda earlier: ~dominates(match, earlier))
        next_state = build_state(
            when_lower.otherwise(
                F.concat(when_higher.otherwise(retained), F.array(match))
            ),
            F.concat(pruned_frontier, F.array(match)),
        )
        is_contained = F.exists(frontier, lambda earlier: dominates(earlier, match))
        return F.when(is_contained, acc).otherwise(next_state)

    no_matches = F.array().cast(_DETECTIONS_TYPE)
    final_state = F.aggregate(
        matches, build_state(no_matches, no_matches), update_state
    )
    return F.filter(final_state["kept"], lambda match: match["label"].isNotNull())
