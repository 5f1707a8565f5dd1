"""Suffix array construction and shared-substring detection for token streams."""

from __future__ import annotations

import numpy as np

from cardsift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007). Each pass sorts only the suffixes that are
    still tied, by the rank of the suffix that follows their already sorted prefix.
    """
    size = len(tokens)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    keys, prefix_len = tokens, 1
    while len(tied):
        order = np.argsort(keys)
        tied_suffixes = suffixes[tied][order]
        is_group_start = run_start_mask(keys[order])
        suffixes[tied] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied + 1, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + prefix_len, size)]
        )
        prefix_len *= 2
    return suffixes


def count_sharing_streams(
    tokens: np.ndarray, lengths: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, per token, the maximum number of streams that share a substring containing it.

    Only substrings of at least ``min_tokens`` tokens count. ``tokens`` holds the concatenated
    streams as non-negative ids, and ``lengths`` gives their sizes. A token that is not part of a
    repeat, or only of repeats within its own stream, gets 1.
    """
    # End each stream with a unique sentinel so that matches cannot cross stream boundaries.
    stream_ids = segment_ids(lengths + 1)
    positions = concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
    sequence = -1 - stream_ids
    sequence[positions] = tokens
    suffixes = build_suffix_array(sequence)

    matches = np.arange(1, len(sequence))
    for offset in range(min_tokens):
        matches = matches[
            sequence[suffixes[matches] + offset]
            == sequence[suffixes[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(sequence), bool)
    is_group_start[matches] = False
    repeated = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    group_ids = np.cumsum(is_group_start[repeated]) - 1
    starts = suffixes[repeated]
    pair_keys = np.sort(group_ids * len(lengths) + stream_ids[starts])
    n_streams = np.bincount(pair_keys[run_start_mask(pair_keys)] // len(lengths))[
        group_ids
    ]

    stream_counts = np.ones(len(sequence), np.int64)
    for offset in range(min_tokens):
        stream_counts[starts + offset] = np.maximum(
            stream_counts[starts + offset], n_streams
        )
    return stream_counts[positions]
