"""A run-length Burrows-Wheeler (BWT) index of the passages in one task, and matching statistics against it.

Only the BWT runs are stored, with the suffix array sampled at both ends of each run, so a repeated passage adds
almost no space (Gagie, Navarro and Prezza, 2020). Patterns are scanned from right to left. While the current row
is preceded by the pattern's next byte, the match is extended by one. Otherwise the longest match is at the nearest
run of that byte above or below, and is located through that run's samples (Boucher et al., "PHONI", 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.batches import (
    Packed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    run_offsets,
    window_hashes,
)

# Passages are indexed and queried in chunks of this many windows, so that matching is vectorized across chunks.
CHUNK_WINDOWS = 192

# A symbol is a byte value plus one; 0 is the string terminator.
_SYMBOL_BITS = 9


class RunLengthIndex:
    """An index of strings in numbered collections. Alphabets are disjoint, so a pattern matches only its collection."""

    def __init__(self, strings: Packed, collection_ids: np.ndarray):
        self.text = _append_terminators(strings, 0)
        sizes = strings.lengths + 1
        alphabets = np.repeat(collection_ids, sizes)
        suffixes = _build_suffix_array(
            self.text, alphabets, np.repeat(np.cumsum(sizes) - 1, sizes)
        )
        bwt = alphabets.take(suffixes) << _SYMBOL_BITS | self.text.take(suffixes - 1)

        # Sort runs by symbol, then row, which is the order of their target rows under the LF mapping.
        run_bounds = run_offsets(bwt)
        keys = bwt.take(run_bounds[:-1]) << 32 | run_bounds[:-1]
        order = np.argsort(keys)
        first_rows = run_bounds.take(order)
        end_rows = run_bounds.take(order + 1)
        self.run_keys = keys.take(order)
        self.run_targets = lengths_to_offsets(end_rows - first_rows)
        self.first_samples = suffixes.take(first_rows) - 1
        self.last_samples = suffixes.take(end_rows - 1) - 1

    def long_matches(
        self, patterns: Packed, collection_ids: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the pattern bytes whose matching statistic in their collection is at least ``length``."""
        symbols = _append_terminators(patterns, -1)
        pattern_windows = sliding_window_view(np.pad(symbols, (0, length)), length + 1)
        text_windows = sliding_window_view(np.pad(self.text, (0, length)), length + 1)

        def common_prefix_lengths(
            runs: np.ndarray,
            samples: np.ndarray,
            query_symbols: np.ndarray,
            windows: np.ndarray,
        ) -> np.ndarray:
            is_equal = text_windows[samples.take(runs)] == windows
            is_equal[:, length] = False
            return is_equal.argmin(axis=1) * (
                self.run_keys.take(runs) >> 32 == query_symbols
            )

        is_long_match = np.zeros(len(symbols), bool)
        terminators = patterns.offsets[1:] + np.arange(len(patterns))
        zeros = np.zeros(len(patterns), np.int64)
        state = np.stack(
            [
                terminators - 1,
                patterns.lengths,
                collection_ids << _SYMBOL_BITS,
                zeros,
                zeros,
            ]
        )
        while state.size:
            positions, remaining, alphabets, rows, match_lengths = state
            query_symbols = alphabets | symbols.take(positions)
            keys = query_symbols << 32 | rows
            next_run = np.searchsorted(self.run_keys, keys, "right")
            run_above = np.maximum(next_run - 1, 0)
            rows[:] = (
                self.run_targets.take(run_above) + keys - self.run_keys.take(run_above)
            )
            match_lengths += 1

            mismatches = np.flatnonzero(
                (next_run == 0) | (rows >= self.run_targets.take(next_run))
            )
            if len(mismatches):
                run_above = run_above[mismatches]
                run_below = np.minimum(next_run[mismatches], len(self.run_keys) - 1)
                windows = pattern_windows[positions[mismatches]]
                lcp_above = common_prefix_lengths(
                    run_above, self.last_samples, query_symbols[mismatches], windows
                )
                lcp_below = common_prefix_lengths(
                    run_below, self.first_samples, query_symbols[mismatches], windows
                )
                rows[mismatches] = np.where(
                    lcp_above >= lcp_below,
                    self.run_targets[run_above + 1] - 1,
                    self.run_targets[run_below],
                )
                match_lengths[mismatches] = np.maximum(lcp_above, lcp_below)

            is_long_match[positions] = match_lengths >= length
            state[:2] -= 1
            # A match grows by at most one byte per step, so prune patterns that can no longer reach the required length.
            is_active = (remaining > 0) & (remaining + match_lengths >= length)
            if not is_active.all():
                state = state.compress(is_active, axis=1)
        return np.delete(is_long_match, terminators)


def window_starts(strings: Packed, length: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``length`` bytes can start and still fit within its string."""
    window_counts = np.maximum(strings.lengths - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, strings.lengths - window_counts]
    ).ravel()
    return np.repeat(np.tile([True, False], len(strings)), run_lengths)


def true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def find_novel_windows(
    passages: Packed, groups: np.ndarray, documents: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the starts of ``length``-byte windows that occur in no earlier document of the same group.

    Passages must be sorted by group and document. All documents of a group are first matched against its earliest,
    which eliminates most windows. The later half of the rest is then matched against the earlier half, recursively.
    Matched windows are excluded from subsequent rounds, since their earlier occurrence represents them. Windows with
    a unique hash are also excluded, to avoid needlessly indexing or querying them in every round.
    """
    doc_indices = offsets_to_parent_indices(run_offsets(groups, documents))
    group_bounds = run_offsets(groups)
    ranks = (
        doc_indices
        - np.repeat(doc_indices[group_bounds[:-1]], np.diff(group_bounds))
        - 1
    )
    is_novel = window_starts(passages, length)
    _clear_matched_windows(
        is_novel, passages, offsets_to_parent_indices(group_bounds), ranks >= 0, length
    )
    unique_starts = _find_unique_windows(
        passages,
        np.flatnonzero(is_novel & np.repeat(ranks >= 0, passages.lengths)),
        length,
    )
    is_novel[unique_starts] = False
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        collection_ids = offsets_to_parent_indices(
            run_offsets(groups, ranks >> (bit + 1))
        )
        _clear_matched_windows(
            is_novel, passages, collection_ids, (ranks >> bit) % 2 == 1, length
        )
    is_novel[unique_starts] = True
    return is_novel


def _find_unique_windows(
    passages: Packed, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = window_hashes(passages.data, length).take(starts)
    order = np.argsort(hashes)
    run_bounds = run_offsets(hashes.take(order))
    return starts.take(order.take(run_bounds[:-1][np.diff(run_bounds) == 1]))


def _clear_matched_windows(
    is_novel: np.ndarray,
    passages: Packed,
    collection_ids: np.ndarray,
    is_later: np.ndarray,
    length: int,
) -> None:
    """Index the novel windows of each collection's earlier passages and clear ``is_novel`` where later ones match."""
    starts, ends = true_ranges(is_novel)
    chunk_counts = -((starts - ends) // CHUNK_WINDOWS)
    starts = np.repeat(starts, chunk_counts) + CHUNK_WINDOWS * expand_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    ends = (
        np.minimum(np.repeat(ends, chunk_counts), starts + CHUNK_WINDOWS) + length - 1
    )
    passage_indices = np.searchsorted(passages.offsets, starts, "right") - 1
    collection_ids = collection_ids[passage_indices]
    is_later = is_later[passage_indices]
    is_indexed = ~is_later & np.isin(collection_ids, collection_ids[is_later])
    is_query = is_later & np.isin(collection_ids, collection_ids[~is_later])
    if is_query.any():
        index = RunLengthIndex(
            passages.cut(starts[is_indexed], ends[is_indexed]),
            collection_ids[is_indexed],
        )
        starts, ends = starts[is_query], ends[is_query]
        is_matched = index.long_matches(
            passages.cut(starts, ends), collection_ids[is_query], length
        )
        is_novel[expand_ranges(starts, ends)[is_matched]] = False


def _append_terminators(strings: Packed, terminator: int) -> np.ndarray:
    return np.insert(strings.data.astype(np.int16) + 1, strings.offsets[1:], terminator)


def _build_suffix_array(
    text: np.ndarray, alphabets: np.ndarray, string_ends: np.ndarray
) -> np.ndarray:
    """Sort the suffixes by prefix doubling. Each ends at its string's terminator, which has a distinct rank."""
    prefix_length = (63 - int(alphabets.max()).bit_length()) // _SYMBOL_BITS
    keys = alphabets.copy()
    padded = np.pad(text, (0, prefix_length))
    positions = np.arange(len(text))
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + len(text)]
    bits_past_end = _SYMBOL_BITS * np.maximum(
        positions + prefix_length - string_ends, 0
    )
    keys = keys >> bits_past_end << bits_past_end
    keys[text == 0] += np.arange(np.count_nonzero(text == 0))

    suffixes = positions.copy()
    ranks = np.empty_like(positions)
    tied = positions
    while len(positions):
        order = np.argsort(keys)
        suffixes[positions] = tied = tied.take(order)
        run_bounds = run_offsets(keys.take(order))
        sizes = np.diff(run_bounds)
        ranks[tied] = np.repeat(positions.take(run_bounds[:-1]), sizes)
        still_tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        positions = positions.take(still_tied)
        tied = tied.take(still_tied)
        keys = ranks.take(tied) << 32 | ranks.take(
            np.minimum(tied + prefix_length, string_ends.take(tied))
        )
        prefix_length *= 2
    return suffixes
