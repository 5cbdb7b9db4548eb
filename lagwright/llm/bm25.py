"""A BM25 inverted index that answers threshold queries with block-max WAND.

Posting lists are split into blocks at the same entry ids, and each block stores its maximum
impact. Because the threshold is fixed, pruning does not depend on earlier results, so cursor
updates are vectorized across all queries in a batch.
"""

from typing import NamedTuple

import numpy as np

from lagwright.llm.arrays import run_start_mask, concat_ranges

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

# Bounds and scores are summed in different orders. This tolerance keeps rounding from losing a hit.
_MARGIN = 1e-6

# Approximate number of lanes, or (query, block) pairs, in each group of queries.
_LANES = 1 << 13


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


_NO_HITS = Hits(np.zeros(0, dtype=np.intp), np.zeros(0, dtype=np.intp), np.zeros(0))


class Index(NamedTuple):
    """Postings sorted by term and entry, with each entry's impacts normalized to sum to 1.

    A score is therefore a fraction of the BM25 score that the entry would get for its own text.
    """

    terms: np.ndarray
    n_entries: int
    postings: np.ndarray
    impacts: np.ndarray
    term_blocks: np.ndarray
    block_starts: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        tokens: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ) -> "Index":
        """Build an index from parallel arrays of entry ids, tokens and IDF weights."""
        lengths = np.bincount(entries)
        terms, term_ids = np.unique(tokens, return_inverse=True)
        postings, first_idx, term_freq = np.unique(
            term_ids * len(lengths) + entries, return_index=True, return_counts=True
        )
        term, entry = np.divmod(postings, len(lengths))
        length_norm = K1 * (1 - B + B * lengths[entry] / mean_length)
        impacts = idf[first_idx] * term_freq * (K1 + 1) / (term_freq + length_norm)
        impacts /= np.bincount(entry, impacts)[entry]

        starts = np.flatnonzero(
            run_start_mask(term) | run_start_mask(entry // BLOCK_ENTRIES)
        )
        return cls(
            terms,
            len(lengths),
            postings,
            impacts,
            term_blocks=np.searchsorted(term[starts], np.arange(len(terms) + 1)),
            block_starts=np.append(starts, len(postings)),
            block_numbers=entry[starts] // BLOCK_ENTRIES,
            block_maxima=np.maximum.reduceat(impacts, starts),
        )

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's term id, or -1 if it is not in the index."""
        term_ids = np.searchsorted(self.terms[:-1], tokens)
        return np.where(self.terms[term_ids] == tokens, term_ids, -1)

    def shares(self, entries: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each indexed token's weight: its term's impact divided by the term frequency."""
        posting = np.searchsorted(
            self.postings, self.look_up(tokens) * self.n_entries + entries
        )
        return self.impacts[posting] / np.bincount(posting)[posting]

    def relative_to(self, thresholds: np.ndarray) -> "Index":
        """Return a rescaled index in which an entry that meets its threshold scores at least 1."""
        impacts = np.minimum(
            self.impacts / thresholds[self.postings % self.n_entries], 1
        )
        maxima = np.maximum.reduceat(impacts, self.block_starts[:-1])
        return self._replace(impacts=impacts, block_maxima=maxima)

    def search(self, query: np.ndarray, term: np.ndarray, threshold: float) -> Hits:
        """Return all hits scoring at least ``threshold``, given distinct terms ordered by query."""
        n_blocks = self.n_entries // BLOCK_ENTRIES + 1
        group_size = max(_LANES // n_blocks, 1)
        splits = np.flatnonzero(run_start_mask(query // group_size))
        results = [_NO_HITS]
        for queries, terms in zip(
            np.split(query, splits)[1:], np.split(term, splits)[1:]
        ):
            # A lane is a (query, block) pair, with one cursor per term that has postings there.
            counts = self.term_blocks[terms + 1] - self.term_blocks[terms]
            block = concat_ranges(self.term_blocks[terms], counts)
            lane = (
                np.repeat((queries - queries[0]) * n_blocks, counts)
                + self.block_numbers[block]
            )
            is_candidate = (
                np.bincount(lane, self.block_maxima[block]) >= threshold - _MARGIN
            )
            if is_candidate.any():
                cursors = np.flatnonzero(is_candidate[lane])
                for hits in self._wand(lane[cursors], block[cursors], threshold):
                    results.append(
                        hits._replace(query=hits.query // n_blocks + queries[0])
                    )
        return Hits(*map(np.concatenate, zip(*results)))

    def _wand(
        self, lane: np.ndarray, block: np.ndarray, threshold: float
    ) -> list[Hits]:
        """Run WAND on each lane, scoring only entries whose upper bound meets the threshold."""
        pos, results = self.block_starts[block], []
        while len(pos):
            entry = self.postings[pos] % self.n_entries
            order = np.argsort(lane * self.n_entries + entry, kind="stable")
            lane = lane[order]
            block = block[order]
            pos = pos[order]
            entry = entry[order]
            is_lane_start = run_start_mask(lane)
            heads = np.flatnonzero(is_lane_start)
            lane_idx = np.cumsum(is_lane_start) - 1

            # The pivot is the first cursor where the cumulative block maxima reach the threshold.
            bounds = np.append(0, np.cumsum(self.block_maxima[block]))
            pivots = np.searchsorted(bounds[1:], bounds[heads] + threshold - _MARGIN)
            has_pivot = pivots < np.append(heads[1:], len(pos))
            target = entry[np.where(has_pivot, pivots, heads)]

            # Score the pivot entry if the first cursor is on it; otherwise advance lagging cursors.
            is_scored = (has_pivot & (entry[heads] == target))[lane_idx] & (
                entry == target[lane_idx]
            )
            scores = np.bincount(
                lane_idx[is_scored], self.impacts[pos[is_scored]], len(heads)
            )
            is_hit = scores >= threshold
            results.append(Hits(lane[heads[is_hit]], target[is_hit], scores[is_hit]))
            lagging = np.flatnonzero(entry < target[lane_idx])
            seek_keys = (
                self.postings[pos[lagging]] - entry[lagging] + target[lane_idx[lagging]]
            )
            pos[lagging] = np.searchsorted(self.postings, seek_keys)
            pos += is_scored

            is_active = has_pivot[lane_idx] & (pos < self.block_starts[block + 1])
            lane = lane[is_active]
            block = block[is_active]
            pos = pos[is_active]
        return results
