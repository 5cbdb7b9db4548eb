"""Brute-force, in-memory reference implementations of the LLM data operators."""

import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import xxhash

Texts = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    groups = {}
    for left, right in edges:
        merged = groups.get(left, {left}) | groups.get(right, {right})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    shingles = [
        " ".join(tokens[start : start + shingle_words]).encode() for start in starts
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(
    rows: Texts, max_distance: int = 2, shingle_words: int = 3
) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows]
    pairs = combinations([row for row in fingerprints if row[0] is not None], 2)
    component_ids = components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )
    return [
        (doc_id, f"{bits:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, bits in fingerprints
    ]


def embedding_groups(rows: list[tuple], min_cosine: float = 0.9) -> list[tuple]:
    unit_vectors = {}
    for row_idx, (vec_id, vector) in enumerate(rows):
        values = np.array(vector or [], dtype=float)
        if vec_id is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[row_idx] = values / np.sqrt(values @ values)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(unit_vectors.items(), 2)
        if len(x) == len(y) and x @ y >= min_cosine
    ]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    component_ids = components((rows[a][0], rows[b][0]) for a, b in edges)
    return [
        (vec_id, degree, component_ids.get(vec_id, vec_id))
        for (vec_id, _), degree in zip(rows, degrees)
    ]


def remove_repeated_windows(rows: Texts, window_size: int = 50) -> list[tuple]:
    """Return each row's id, original word count and words remaining after window deduplication."""

    def get_windows(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        removed_indices = set()
        for start, window in enumerate(get_windows(text) if doc_id is not None else []):
            if min_doc_ids[window] < doc_id:
                removed_indices.update(range(start, start + window_size))
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        results.append((doc_id, len(words(text)), remaining_words))
    return results


def without_repeated_chunks(rows: Texts, max_lines: int = 8) -> Texts:
    """Remove duplicate multi-line chunks, keeping the first occurrence. Assumes unique ids.

    Chunks with more than ``max_lines`` non-blank lines are covered by their shorter sub-chunks.
    """
    first_end_by_chunk, cleaned_texts = {}, {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for position, start in enumerate(non_blank_indices):
            for end in non_blank_indices[position + 1 : position + max_lines]:
                chunk = tuple(lines[start : end + 1])
                if first_end_by_chunk.setdefault(chunk, (doc_id, end)) < (
                    doc_id,
                    start,
                ):
                    removed_indices.update(range(start, end + 1))
        cleaned_texts[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in rows]


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets
