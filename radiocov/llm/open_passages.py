"""Find passages left open (unresolved) by the first search, and the shingles to probe for their sources.

Both steps are vectorised over a slice of texts. Only the words of the relevant passages are kept,
concatenated, with their positions in the original texts stored in ``places``.
"""

import numpy as np
import pyarrow as pa

from radiocov.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    from_binary_array,
    concat_ranges,
    offsets_to_row_ids,
    run_offsets,
)
from radiocov.llm.passage_matching import (
    PassageSearchConfig,
    interval_coverage,
    min_distinct_shingles,
    find_true_runs,
    select_probe_shingles,
)

SPAN_SCHEMA = "start: int, stop: int"
REGIONS_SCHEMA = f"""tokens binary, places binary, open array<struct<{SPAN_SCHEMA}>>,
              marks array<struct<mark: bigint, fewest: bigint, is_asked: boolean>>"""
PROBES_SCHEMA = f"open array<struct<{SPAN_SCHEMA}>>, probes array<struct<mark: bigint, {SPAN_SCHEMA}>>"


def _flatten_structs(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of row ids followed by one array per field."""
    row_ids = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_ids, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def _group_by_row(row_ids: np.ndarray, num_rows: int, **fields) -> pa.ListArray:
    return to_list_array(
        to_struct_array(**fields), row_ids.searchsorted(np.arange(num_rows + 1))
    )


def _flags_to_spans(
    flags: np.ndarray, row_ids: np.ndarray, places: np.ndarray, num_rows: int
) -> pa.ListArray:
    low, high = find_true_runs(flags).T
    return _group_by_row(
        row_ids[low], num_rows, start=places[low], stop=places[high - 1] + 1
    )


def find_regions(
    search: PassageSearchConfig,
    shingles: np.ndarray,
    bounds: np.ndarray,
    windows: pa.ListArray,
    cuts: list[list[tuple]],
) -> tuple:
    """Return each text's ``open`` passages with their words, and the ``marks`` to index it by.

    Marks are the distinct shingles of passages that may be unresolved or be a source. Signatures
    shared by only two windows were fully searched in the first pass, so such a passage must also
    have a more frequent signature.

    A passage that the first-pass ``cuts`` remove entirely is resolved, though it may still be a
    source. Only the marks of unresolved passages are queried (``is_asked``).
    """
    word_bounds = bounds + (search.shingle_words - 1) * np.arange(len(bounds))
    num_words = word_bounds[-1]
    num_rows = len(windows)
    tokens = np.zeros(num_words, np.int64)
    tokens[concat_ranges(word_bounds[:-1], np.diff(bounds))] = shingles.view(np.int64)
    window_rows, start, stop, _, is_later, is_frequent = _flatten_structs(windows)
    start = start + word_bounds[window_rows]
    stop = stop + word_bounds[window_rows]

    is_shared = interval_coverage(start[is_frequent], stop[is_frequent], num_words) > 0
    is_shared &= interval_coverage(start, stop, num_words) >= search.votes
    is_open = is_shared & (
        interval_coverage(start[is_later], stop[is_later], num_words) >= search.votes
    )

    spans = [
        (offset + cut[0], offset + cut[1])
        for offset, row_cuts in zip(word_bounds, cuts)
        for cut in row_cuts
    ]
    uncut_cumsum = counts_to_offsets(
        interval_coverage(*np.array(spans, np.int64).reshape(-1, 2).T, num_words) == 0
    )
    starts = np.flatnonzero(is_open)
    is_open[starts] = uncut_cumsum[starts + search.min_words] > uncut_cumsum[starts]
    starts = np.flatnonzero(is_open)
    is_queried = interval_coverage(starts, starts + search.width, num_words) > 0

    def find_covered_words(is_passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = find_true_runs(is_passage).T
        word_idx = np.flatnonzero(
            interval_coverage(low, high + search.min_words - 1, num_words)
        )
        return word_idx, word_bounds.searchsorted(word_idx, "right") - 1

    word_idx, row_ids = find_covered_words(is_shared)
    min_distinct = (
        min_distinct_shingles(search, tokens[word_idx], is_shared[word_idx])
        if len(word_idx)
        else word_idx
    )
    word_idx, row_ids, min_distinct = (
        values[min_distinct > 0] for values in (word_idx, row_ids, min_distinct)
    )
    hashes, is_queried = tokens[word_idx], is_queried[word_idx]
    order = (hashes + row_ids).argsort()
    group_starts = run_offsets((hashes + row_ids)[order])[:-1]
    min_distinct[order[group_starts]] = np.minimum.reduceat(
        min_distinct[order], group_starts
    )
    is_queried[order[group_starts]] = np.logical_or.reduceat(
        is_queried[order], group_starts
    )
    unique_idx = np.sort(order[group_starts])
    row_ids, hashes, min_distinct, is_queried = (
        values[unique_idx] for values in (row_ids, hashes, min_distinct, is_queried)
    )
    marks = _group_by_row(
        row_ids, num_rows, mark=hashes, fewest=min_distinct, is_asked=is_queried
    )

    word_idx, row_ids = find_covered_words(is_open)
    places = (word_idx - word_bounds[row_ids]).astype(np.int32)
    bounds = word_idx.searchsorted(word_bounds)
    packed_arrays = to_binary_array(tokens[word_idx], bounds), to_binary_array(
        places, bounds
    )
    return (
        *packed_arrays,
        _flags_to_spans(is_open[word_idx], row_ids, places, num_rows),
        marks,
    )


def find_probes(
    search: PassageSearchConfig,
    reach: int,
    tokens: pa.Array,
    places: pa.Array,
    open_spans: pa.ListArray,
    known: pa.ListArray,
    cuts: pa.ListArray,
) -> tuple:
    """Return the passages still ``open`` after checking ``reach`` candidates, and the shingles to probe.

    ``known`` holds the marks that also occur in an earlier text. Each probe includes the span of
    the passages it applies to.
    """
    (tokens, bounds), (places, _) = from_binary_array(
        tokens, np.int64
    ), from_binary_array(places, np.int32)
    row_ids = offsets_to_row_ids(bounds)
    num_rows = len(known)

    def spans_to_flags(spans: pa.ListArray) -> np.ndarray:
        (span_rows, *ends), keys = _flatten_structs(spans), row_ids << 32 | places
        return (
            interval_coverage(
                *(keys.searchsorted(span_rows << 32 | end) for end in ends), len(keys)
            )
            > 0
        )

    known_rows, hashes, counts, min_distinct = _flatten_structs(known)
    order = (hashes + known_rows).argsort()
    known_idx = order[(hashes + known_rows)[order[:-1]].searchsorted(tokens + row_ids)]
    doc_counts = counts[known_idx] * (
        (hashes[known_idx] == tokens) & (known_rows[known_idx] == row_ids)
    )
    is_open = spans_to_flags(open_spans)
    is_cut = np.pad(spans_to_flags(cuts), (0, search.shingle_words - 1))
    passages, probe_idx = select_probe_shingles(
        search, tokens, is_open, is_cut, doc_counts, min_distinct[known_idx]
    )

    start = np.full(len(hashes), places.max())
    stop = np.zeros(len(hashes), np.int32)
    np.minimum.at(start, known_idx[probe_idx], places[passages])
    np.maximum.at(stop, known_idx[probe_idx], places[passages] + 1)
    used = np.flatnonzero(stop)
    probes = _group_by_row(
        known_rows[used],
        num_rows,
        mark=hashes[used],
        start=start[used],
        stop=stop[used],
    )
    return (
        _flags_to_spans(
            np.bincount(passages[doc_counts[probe_idx] > reach]) > 0,
            row_ids,
            places,
            num_rows,
        ),
        probes,
    )
