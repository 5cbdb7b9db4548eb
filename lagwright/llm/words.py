"""Word tokenization for batches of texts. Null texts are treated as empty strings."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagwright.llm.arrays import run_start_mask, counts_to_offsets, hash_spans

SPACE = ord(" ")

# Slices are sized so that their intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 256

# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")


class Words(NamedTuple):
    """Word ``i`` is ``units[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hash_spans(self.units, self.starts, self.ends)


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that split a text column into cache-friendly slices."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy() + _SLICE_BYTES // _SLICE_ROWS
    )
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    )
    return pairwise([*starts.tolist(), len(texts)])


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in slices based on the byte size of the ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words.

    The resulting ``units`` are UTF-8 bytes, with a space after each word.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    raw_bytes = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    is_whitespace = (raw_bytes == SPACE) | ((raw_bytes >= 0x09) & (raw_bytes <= 0x0D))
    is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
    units = np.where(is_whitespace, SPACE, raw_bytes)[is_word_end | ~is_whitespace]
    ends = np.flatnonzero(units == SPACE)
    text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
    offsets = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
    return Words(units, np.append(0, ends + 1)[:-1], ends, offsets)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and the text offsets."""
    padded = [f" {text} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    return code_points.astype(np.intp), counts_to_offsets(
        [len(text) for text in padded]
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it once per distinct code point."""
    seen = np.zeros(code_points.max(initial=0) + 1, dtype=bool)
    seen[code_points] = True
    lookup_table = np.zeros(len(seen), dtype=dtype)
    lookup_table[seen] = [func(chr(code_point)) for code_point in np.flatnonzero(seen)]
    return lookup_table[code_points]


def _normalize_term_character(character: str) -> int:
    is_term_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.casefold()[0]) if is_term_char else 0


def _is_unspaced_script(character: str) -> bool:
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)


def split_into_terms(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric terms, one per character in unspaced scripts."""
    code_points, text_starts = to_code_points(texts)
    units = map_characters(code_points, _normalize_term_character, np.uint32)
    is_term_char = units != 0
    is_joinable = is_term_char & ~map_characters(code_points, _is_unspaced_script, bool)
    continues_term = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_term_char[1:] & ~continues_term) + 1
    ends = np.flatnonzero(is_term_char[:-1] & ~continues_term) + 1
    return Words(units, starts, ends, np.searchsorted(starts, text_starts))
