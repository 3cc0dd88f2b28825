"""Per-document passage matching: MinHash windows, duplicate detection and probe selection.

Passages and shingles are indexed by the position of their first word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from radiocov.llm.arrays import (
    counts_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    shingles,
    split_words,
)
from radiocov.llm.compact_windows import (
    build_compact_windows,
    count_distinct_in_windows,
    sliding_minima,
)

_AT_ONCE, _FIRST_TRIED_ONE_IN = 128, 16
_EPSILON = 1e-9


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity criteria and MinHash settings for duplicate passage search.

    A passage of ``min_words`` words duplicates another if the Jaccard similarity of their shingle
    sets is at least ``threshold``. It is then removed from the first to the last shared shingle.
    Two passages are guaranteed to be compared if at least ``votes`` of their ``hashes`` min-hashes
    match.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and the votes need as many hashes"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingles and per-text offsets. Texts shorter than a passage get no shingles."""
        words = split_words(texts)
        tokens, bounds = shingles(words, self.shingle_words)
        is_long = np.diff(words.bounds) >= self.min_words
        return tokens[np.repeat(is_long, np.diff(bounds))], counts_to_offsets(
            np.diff(bounds) * is_long
        )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def interval_coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return deltas[:size].cumsum()


def _sliding_counts(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each sliding window of length ``width``."""
    prefix_sums = counts_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[:-width]


def _hash_shingle_sets(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return an order-independent hash of each passage's shingles."""
    sums = mix64(tokens.astype(np.uint64)).cumsum()
    sums[width:] -= sums[:-width].copy()
    return sums[width - 1 :]


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup[lookup[:-1].searchsorted(values)] == values


def _first_and_last_true(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last true column in each row."""
    return mask.argmax(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)


def minhash_windows(
    search: PassageSearchConfig, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each window's text index, min-hash and passage range, for every hash function.

    Adjacent windows with the same token are merged, so repetitive texts produce few windows.
    """
    windows = []
    for seed in range(search.hashes):
        row, left, centre, right = build_compact_windows(
            tokens, bounds, search.width, seed
        )
        signature = mix64(tokens[bounds[row] + centre] + np.uint64(seed)).view(np.int64)
        start = np.maximum(left, centre - search.width + 1)
        stop = np.minimum(centre, right - search.width + 1) + 1
        runs = run_offsets(signature + row)
        windows.append(
            (row[runs[:-1]], signature[runs[:-1]], start[runs[:-1]], stop[runs[1:] - 1])
        )
    windows = np.hstack(windows)
    return windows[:, windows[0].argsort(kind="stable")]


class _Passages:
    """The sliding passages of a token sequence.

    A shingle counts only in passages that do not contain its ``previous`` occurrence.
    """

    def __init__(self, search: PassageSearchConfig, tokens: np.ndarray):
        self.search, self.tokens = search, tokens
        order = tokens.argsort(kind="stable")
        positions = np.arange(len(tokens))
        duplicates = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
        self.previous = np.full(len(tokens), -1)
        self.previous[order[duplicates + 1]] = order[duplicates]
        self._count = len(tokens) - search.width + 1
        self._stops = np.minimum(positions + 1, self._count)
        self._starts = np.minimum(
            np.maximum(positions - search.width, self.previous) + 1, self._stops
        )
        self.sizes = interval_coverage(self._starts, self._stops, self._count)

    def needed(self, min_source_sizes, starts=slice(None)) -> np.ndarray:
        """Return the shingle overlap each passage needs with a source of at least the given size."""
        sizes = self.sizes[starts]
        threshold = self.search.threshold
        overlaps = threshold * np.maximum(
            sizes, (sizes + min_source_sizes) / (1 + threshold)
        )
        return np.ceil(overlaps - _EPSILON).astype(np.int64)

    def promising(
        self, is_matched: np.ndarray, min_source_size: int, is_cut: np.ndarray
    ) -> np.ndarray:
        """Return the starts of passages with enough matched shingles to be duplicates.

        Passages are skipped if every word from their first to their last match is already cut.
        """
        match_counts = interval_coverage(
            self._starts[is_matched], self._stops[is_matched], self._count
        )
        starts = np.flatnonzero(match_counts >= self.needed(min_source_size))
        positions = np.flatnonzero(is_matched)
        first = positions[positions.searchsorted(starts)]
        last = positions[positions.searchsorted(starts + self.search.width) - 1]
        uncut_before = counts_to_offsets(~is_cut)
        return starts[
            uncut_before[last + self.search.shingle_words] > uncut_before[first]
        ]

    def places(self, starts: np.ndarray) -> np.ndarray:
        return starts[:, None] + np.arange(self.search.width)


def _incidence_matrix(columns: np.ndarray, num_columns: int) -> np.ndarray:
    """Build a binary matrix with one row per passage and a 1 for each shingle it contains."""
    matrix = np.zeros((len(columns), num_columns), np.float32)
    matrix[np.arange(len(columns))[:, None], columns] = 1
    return matrix


def _find_near_duplicate_spans(
    passages: _Passages,
    starts: np.ndarray,
    source_tokens: np.ndarray,
    source_starts: np.ndarray,
    source_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans to cut where the passages at ``starts`` match a source passage."""
    search = passages.search
    tokens = passages.tokens[passages.places(starts)]
    vocab = np.sort(tokens, axis=None)
    vocab = vocab[run_offsets(vocab)[:-1]]
    columns = vocab.searchsorted(tokens)
    source_columns = vocab[:-1].searchsorted(source_tokens)
    in_vocab = vocab[source_columns] == source_tokens
    source_columns[~in_vocab] = len(vocab)
    candidates = np.flatnonzero(
        _sliding_counts(in_vocab, search.width)[source_starts]
        >= passages.needed(0, starts).min()
    )

    matrix = _incidence_matrix(columns, len(vocab) + 1)
    shared = np.zeros_like(matrix)
    for batch in (
        candidates[offset : offset + _AT_ONCE]
        for offset in range(0, len(candidates), _AT_ONCE)
    ):
        source_matrix = _incidence_matrix(
            source_columns[passages.places(source_starts[batch])], len(vocab) + 1
        )
        intersections = matrix @ source_matrix.T
        unions = passages.sizes[starts, None] + source_sizes[batch] - intersections
        shared += (intersections / unions >= search.threshold).astype(
            np.float32
        ) @ source_matrix
    is_shared = shared[np.arange(len(starts))[:, None], columns] > 0
    (first, last), is_duplicate = _first_and_last_true(is_shared), is_shared.any(axis=1)
    return (starts + first)[is_duplicate], (starts + last + search.shingle_words)[
        is_duplicate
    ]


def find_duplicate_words(
    search: PassageSearchConfig,
    tokens: np.ndarray,
    source_slices: list[np.ndarray],
    is_cut: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words that duplicate a passage in ``source_slices``, at any offset.

    Near-duplicates that could only cut words already in ``is_cut`` are skipped. Passages overlap,
    so checking a sample first leaves very few for the full pass.
    """
    width = search.width
    source_tokens = np.concatenate(source_slices)
    passages = _Passages(search, tokens)
    is_matched = _isin_sorted(tokens, source_tokens)
    if not len(passages.promising(is_matched, 0, is_cut)):
        return np.zeros_like(is_cut)
    lengths = np.array([len(source_slice) for source_slice in source_slices])
    source_starts = concat_ranges(counts_to_offsets(lengths)[:-1], lengths - width + 1)
    exact_starts = np.flatnonzero(
        _isin_sorted(
            _hash_shingle_sets(tokens, width),
            _hash_shingle_sets(source_tokens, width)[source_starts],
        )
    )
    is_duplicate = (
        interval_coverage(exact_starts, exact_starts + search.min_words, len(is_cut))
        > 0
    )
    if (
        is_duplicate[: len(tokens)][is_matched].all()
        and is_duplicate[search.shingle_words - 1 :][is_matched].all()
    ):
        return is_duplicate

    source_sizes = count_distinct_in_windows(source_tokens, width)[source_starts]
    for stride in (_FIRST_TRIED_ONE_IN, 1):
        candidates = passages.promising(
            is_matched, source_sizes.min(), is_cut | is_duplicate
        )[::stride]
        if not len(candidates):
            break
        for offset in range(0, len(candidates), _AT_ONCE):
            spans = _find_near_duplicate_spans(
                passages,
                candidates[offset : offset + _AT_ONCE],
                source_tokens,
                source_starts,
                source_sizes,
            )
            is_duplicate |= interval_coverage(*spans, len(is_duplicate)) > 0
    return is_duplicate


def min_distinct_shingles(
    search: PassageSearchConfig, tokens: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """For each shingle, return the smallest set size of a selected passage containing it, or 0."""
    sizes = count_distinct_in_windows(tokens, search.width)
    sentinel = search.width + 1
    padding = np.full(search.width - 1, sentinel)
    padded = np.concatenate(
        (padding, np.where(is_selected[: len(sizes)], sizes, sentinel), padding)
    )
    return sliding_minima(padded, search.width) % sentinel


def select_probe_shingles(
    search: PassageSearchConfig,
    tokens: np.ndarray,
    is_open: np.ndarray,
    is_cut: np.ndarray,
    doc_freqs: np.ndarray,
    min_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (open passage, shingle) pairs such that any source adding a cut has one of the shingles.

    ``doc_freqs`` is the document frequency of each shingle that occurs in an earlier text, and
    ``min_sizes`` is a lower bound on the size of any passage containing it. A source can miss only
    a limited number of matched shingles, so it must contain one of the rarest (prefix filtering).
    To cut another word, it also needs a matched shingle on each side of that word. Of these three
    probe sets, the one with the lowest total document frequency is selected.
    """
    passages = _Passages(search, tokens)
    offsets = np.arange(search.min_words)
    candidates = passages.promising(doc_freqs > 0, 0, is_cut)
    candidates = candidates[is_open[candidates]]
    pairs = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, len(candidates), _AT_ONCE):
        starts = candidates[batch_start : batch_start + _AT_ONCE]
        positions = passages.places(starts)
        row_indices = np.arange(len(starts))
        freqs = doc_freqs[positions]
        is_matched = freqs > 0
        is_first_match = is_matched & (passages.previous[positions] < starts[:, None])
        size_bounds = np.sort(
            np.where(is_first_match, min_sizes[positions], search.width), axis=1
        )
        max_misses = is_first_match.sum(axis=1) - passages.needed(
            size_bounds[row_indices, passages.needed(0, starts) - 1], starts
        )
        freq_rank = (
            np.where(is_first_match, freqs, np.inf)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )

        first, last = (end[:, None] for end in _first_and_last_true(is_matched))
        between = (first <= offsets) & (offsets < last + search.shingle_words)
        first, last = (
            end[:, None]
            for end in _first_and_last_true(
                between & ~is_cut[starts[:, None] + offsets]
            )
        )
        before = offsets[: search.width] <= last
        after = offsets[: search.width] + search.shingle_words > first
        probe_sets = (
            np.array((freq_rank <= max_misses[:, None], before, after)) & is_matched
        )
        selected = probe_sets[
            (probe_sets * freqs).sum(axis=2).argmin(axis=0), row_indices
        ]
        passage, offset = np.nonzero(selected)
        pairs.append((starts[passage], starts[passage] + offset))
    return tuple(np.hstack(pairs))
