"""Prefix-join filters (Xiao et al., 2008) applied to one tile: two size-bounded blocks of sets.

Each set lists its shingles in ascending order of frequency. Shingles unique to one set sort before
all others and are not stored, only counted in ``n_shingles``.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from cardsift.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

# Number of parts the suffix filter splits a pair's suffixes into.
SUFFIX_PARTS = 4
# Bytes of bitsets compared per verification batch.
_VERIFY_BATCH_BYTES = 8 << 20


class Tile:
    """The sets of one tile, with shingles encoded as token ids in the order shared by all tasks.

    ``rows`` has the columns ``doc_id``, ``n_shingles``, ``n_copies``, ``shingles``,
    ``frequencies``, ``n_prefix``, ``block`` (the set's block), ``low`` and ``high`` (the tile's
    blocks), and ``owned`` (the positions of the prefix shingles assigned to the tile's group).
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.threshold = threshold
        self.doc_ids = rows["doc_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.copies = rows["n_copies"].to_numpy()
        self.blocks = rows["block"].to_numpy()
        self.sides = rows["low"][0].as_py(), rows["high"][0].as_py()
        self.prefixes = rows["n_prefix"].to_numpy()

        lengths, shingles = from_list_array(rows["shingles"])
        order = np.lexsort((shingles, from_list_array(rows["frequencies"])[1]))
        self.tokens = np.empty(len(order), np.int64)
        self.tokens[order] = np.cumsum(run_start_mask(shingles[order])) - 1
        self.n_tokens = int(self.tokens.max()) + 1
        self.bounds = lengths_to_offsets(lengths)
        self.set_of = segment_ids(lengths)
        self._search_keys = self.set_of * self.n_tokens + self.tokens

        n_owned, positions = from_list_array(rows["owned"])
        self.is_owned = np.zeros(self.n_tokens + 1, bool)
        self.is_owned[self.tokens[self.bounds[segment_ids(n_owned)] + positions]] = True

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and overlap of each similar pair owned by this tile."""
        left, right, first_token = self._prefix_pairs()
        numerator, denominator = self.threshold.as_integer_ratio()
        smaller, larger = np.sort([self.sizes[left], self.sizes[right]], axis=0)
        min_overlap = -(-numerator * (smaller + larger) // (numerator + denominator))
        pairs = np.stack(
            [
                left,
                right,
                min_overlap,
                self._find(left, first_token),
                self._find(right, first_token),
            ]
        )

        pairs = pairs[:, denominator * smaller >= numerator * larger]
        # With a single part, the suffix filter reduces to the positional filter.
        for n_parts in (1, SUFFIX_PARTS):
            pairs = pairs[:, self._may_overlap(*pairs, n_parts)]
        left, right, min_overlap = pairs[:3]
        overlaps = self._overlaps(left, right)
        is_similar = overlaps >= min_overlap
        return left[is_similar], right[is_similar], overlaps[is_similar]

    def _find(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the flat position of each token in its set, or its insertion point if absent."""
        return np.searchsorted(self._search_keys, set_ids * self.n_tokens + tokens)

    def _prefix_places(self, block: int) -> np.ndarray:
        set_ids = np.flatnonzero(self.blocks == block)
        return concat_ranges(self.bounds[set_ids], self.prefixes[set_ids])

    def _prefix_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join the blocks on prefix tokens, keeping pairs whose first shared token is owned."""
        low, high = self.sides
        probes = self._prefix_places(low)
        index = self._prefix_places(high)
        index = index[np.argsort(self.tokens[index], kind="stable")]
        n_sets = len(self.sizes)
        postings = self.tokens[index] * n_sets + self.set_of[index]
        tokens = self.tokens[probes]
        set_ids = self.set_of[probes]
        # When a block is self-joined, match each set only with later sets.
        starts = np.searchsorted(
            postings, tokens * n_sets + (set_ids + 1 if low == high else 0)
        )
        counts = np.searchsorted(postings, (tokens + 1) * n_sets) - starts

        pair_keys = (
            np.repeat(set_ids * n_sets, counts)
            + self.set_of[index][concat_ranges(starts, counts)]
        )
        first_token = np.full(n_sets * n_sets, self.n_tokens)
        np.minimum.at(first_token, pair_keys, np.repeat(tokens, counts))
        owned_keys = np.flatnonzero(self.is_owned[first_token])
        return owned_keys // n_sets, owned_keys % n_sets, first_token[owned_keys]

    def _may_overlap(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_overlap: np.ndarray,
        left_start: np.ndarray,
        right_start: np.ndarray,
        n_parts: int,
    ) -> np.ndarray:
        """Return a mask of the pairs that can still reach ``min_overlap``.

        Both suffixes are split at the same pivot tokens. The overlap of two corresponding parts is
        at most the length of the shorter one.
        """
        left_end = self.bounds[left + 1]
        right_end = self.bounds[right + 1]
        left_pivots = [
            left_start + (left_end - left_start) * i // n_parts
            for i in range(1, n_parts)
        ]
        right_pivots = [self._find(right, self.tokens[pivot]) for pivot in left_pivots]
        left_lengths = np.diff([left_start, *left_pivots, left_end], axis=0)
        right_lengths = np.diff([right_start, *right_pivots, right_end], axis=0)
        return np.minimum(left_lengths, right_lengths).sum(axis=0) >= min_overlap

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact overlaps using bitsets over the tokens shared by two or more sets."""
        is_shared = np.bincount(self.tokens) > 1
        positions = np.flatnonzero(is_shared[self.tokens])
        bit_indices = (np.cumsum(is_shared) - 1)[self.tokens[positions]]
        bitsets = np.zeros((len(self.sizes), int(is_shared.sum()) // 64 + 1), np.uint64)
        masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        np.add.at(
            bitsets.reshape(-1),
            self.set_of[positions] * bitsets.shape[1] + bit_indices // 64,
            masks,
        )

        overlaps = np.empty(len(left), np.int64)
        batch_size = max(_VERIFY_BATCH_BYTES // bitsets[0].nbytes, 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlaps[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
        return overlaps

    def pairs(self) -> pa.Table:
        """Return each similar pair as ``left_id``, the larger ``right_id`` and ``similarity``."""
        left, right, overlaps = self.links()
        left_ids, right_ids = np.sort([self.doc_ids[left], self.doc_ids[right]], axis=0)
        similarity = overlaps / (self.sizes[left] + self.sizes[right] - overlaps)
        return pa.table(
            {"left_id": left_ids, "right_id": right_ids, "similarity": similarity}
        )

    def summary(self) -> pa.Table:
        """Return one row per linked set: ``doc_id``, ``root`` and ``n_links``.

        ``root`` is the smallest document id in the set's connected component within this tile.
        """
        left, right, _ = self.links()
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        n_links = np.zeros(len(self.sizes), np.int64)
        np.add.at(n_links, src, self.copies[dst])
        roots = self.doc_ids.copy()
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
        table = pa.table({"doc_id": self.doc_ids, "root": roots, "n_links": n_links})
        return table.filter(n_links > 0)
