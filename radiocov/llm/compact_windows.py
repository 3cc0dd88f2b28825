"""Compact windows: all passages of a text that share a min-hash, described by three positions.

In the Cartesian tree of a text's token hashes, the node at ``centre`` is the minimum of its
subtree, which spans ``left`` to ``right``. Every passage that lies within that span and covers
the centre therefore has this minimum as its min-hash. Only nodes whose subtree is at least as long
as a passage are needed, and there are about two per passage length (Peng et al., "Near-Duplicate
Sequence Search at Scale", 2023).
"""

from typing import NamedTuple

import numpy as np

from radiocov.llm.arrays import counts_to_offsets, mix64, run_offsets

_POSITION_MASK = (1 << 32) - 1


class CompactWindows(NamedTuple):
    """Cartesian tree nodes for a batch of texts. Positions are 0-based token indices in text ``row``."""

    row: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value (its nearest left ancestor), or -1."""
    nearest = np.arange(len(values)) - 1
    unresolved = np.arange(1, len(values))
    while len(unresolved):
        unresolved = unresolved[values[nearest[unresolved]] > values[unresolved]]
        nearest[unresolved] = nearest[nearest[unresolved]]
        unresolved = unresolved[nearest[unresolved] >= 0]
    return nearest


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> CompactWindows:
    """Return the nodes whose subtrees span at least ``width`` tokens, in order, for one hash seed.

    Ties between equal tokens are broken by position: the earlier one is smaller.
    """
    # Sentinels smaller than any hash are placed before and after each text to bound its tree.
    counts = np.diff(offsets)
    sentinels = counts_to_offsets(counts + 1)
    keys = np.arange(sentinels[-1] + 1, dtype=np.uint64)
    hashes = mix64(tokens + np.uint64(seed)) >> 33 << 32 | 1 << 63
    keys |= np.insert(hashes, offsets, 0)

    # The required nodes are the sliding-window minima. This set includes their ancestors, so a
    # tree built from these nodes alone gives the same spans as the full tree.
    minima = sliding_minima(keys, width)
    is_node = np.zeros(len(keys), bool)
    is_node[(minima[run_offsets(minima)[:-1]] & _POSITION_MASK).view(np.int64)] = True
    is_node[sentinels] = True
    nodes = np.flatnonzero(is_node)
    is_token = keys[nodes] > _POSITION_MASK
    values = keys[nodes] * is_token
    prev_smaller = nodes[_previous_smaller_indices(values)[is_token]]
    next_smaller = nodes[::-1][_previous_smaller_indices(values[::-1])][::-1][is_token]

    centres = nodes[is_token]
    row_ids = sentinels.searchsorted(centres) - 1
    starts = sentinels[row_ids] + 1
    return CompactWindows(
        row_ids, prev_smaller + 1 - starts, centres - starts, next_smaller - 1 - starts
    )


def count_distinct_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``width`` elements."""
    num_windows = len(values) - width + 1
    order = values.argsort(kind="stable")
    duplicates = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    # A value is a duplicate in every window that also contains its previous occurrence.
    start = np.maximum(order[duplicates + 1] - width + 1, 0)
    stop = np.maximum(np.minimum(order[duplicates] + 1, num_windows), start)
    deltas = np.bincount(start, minlength=num_windows + 1) - np.bincount(
        stop, minlength=num_windows + 1
    )
    return width - np.cumsum(deltas[:-1])
