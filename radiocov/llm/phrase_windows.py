"""Build word windows and count their prefix phrases, one slice of a corpus at a time.

A window is a word plus the next few words in its text segment. Every occurrence of a phrase is a
prefix of exactly one window. Windows and phrases are serialised as bytes, prefixed with their
group's tag, so hash collisions cannot affect the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radiocov.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    hash_spans,
    hash_windows,
    mix64,
    concat_ranges,
    offsets_to_row_ids,
    run_offsets,
    split_words,
    encode_utf8,
)

# Phrases never span punctuation or line breaks.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_SEGMENT_DELIMITER = bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
_WORD_END, _WINDOW_END = b" \n"


def _extract_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return the bytes of each span. Spans must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack((starts, stops)), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _weighted_counts(
    indices: np.ndarray, weights: np.ndarray, min_length: int
) -> np.ndarray:
    return np.bincount(indices, weights, min_length).astype(np.int64)


class PhraseWindows(NamedTuple):
    """Each window's first word index, word count, byte size and two content-derived hashes.

    ``lead`` is a hash of the first two words. ``lot`` is a salt that varies among windows with the
    same ``lead``.
    """

    first: np.ndarray
    words: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    lot: np.ndarray


class Segments:
    """The words of deduplicated text segments. ``weight`` is the frequency of each word's segment."""

    def __init__(self, texts: pa.Array, tags: pa.Array):
        words = split_words(texts, b" \t" + _SEGMENT_DELIMITERS)
        delimiter_mask = (
            encode_utf8(texts, after=b"\n")[0]
            .tobytes()
            .translate(_IS_SEGMENT_DELIMITER)
        )
        offsets = np.append(
            0,
            words.starts.searchsorted(
                np.flatnonzero(np.frombuffer(delimiter_mask, bool))
            ),
        )
        offsets = offsets[run_offsets(offsets)[:-1]]
        stops = words.starts + words.lengths

        tags = tags.dictionary_encode()
        groups = tags.indices.to_numpy()[
            words.bounds.searchsorted(offsets[:-1], "right") - 1
        ]
        segments = _extract_spans(
            words.data, words.starts[offsets[:-1]], stops[offsets[1:] - 1]
        )
        keys = (
            segments.dictionary_encode().indices.to_numpy().astype(np.int64) << 32
            | groups
        )
        _, distinct, frequencies = np.unique(
            keys, return_index=True, return_counts=True
        )
        distinct, frequencies = np.sort(distinct), frequencies[distinct.argsort()]

        lengths = np.diff(offsets)[distinct]
        word_indices = concat_ranges(offsets[distinct], lengths)
        self._data = words.data
        self._starts = words.starts[word_indices]
        self._sizes = words.lengths[word_indices]
        self._bounds = counts_to_offsets(lengths)
        self._groups = np.repeat(groups[distinct], lengths)
        self._tags = pa.array(
            [f"{tag} " for tag in tags.dictionary.to_pylist()], pa.large_binary()
        )
        self.weight = np.repeat(frequencies.astype(np.uint32), lengths)

    def word_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct tag-prefixed words and their counts."""
        words = _extract_spans(self._data, self._starts, self._starts + self._sizes)
        separator = pa.scalar(b"", words.type)
        tagged = pc.binary_join_element_wise(
            self._tags.take(self._groups), words, separator
        )
        tagged = tagged.dictionary_encode()
        return tagged.dictionary, _weighted_counts(
            tagged.indices.to_numpy(), self.weight, 0
        )

    def windows(self, max_words: int) -> PhraseWindows:
        """Return all windows of at least two words."""
        hashes = hash_spans(self._data, self._starts, self._sizes)
        segment_ids = offsets_to_row_ids(self._bounds)
        remaining = self._bounds[1:][segment_ids] - np.arange(len(segment_ids))
        first = np.flatnonzero(remaining > 1)
        num_words = np.minimum(remaining[first], max_words)
        byte_offsets = counts_to_offsets(self._sizes + 1)
        segment_hashes = np.add.reduceat(hashes, self._bounds[:-1])
        salts = mix64(
            segment_hashes[segment_ids[first]] + remaining[first].view(np.uint64)
        )
        sizes = byte_offsets[first + num_words] - byte_offsets[first]
        return PhraseWindows(
            first, num_words, sizes, hash_windows(hashes, 2)[first], salts
        )

    def spell(
        self, first: np.ndarray, num_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialise the given windows as tag-prefixed lines, returning the bytes and offsets."""
        padded_words = _extract_spans(
            self._data, self._starts, self._starts + self._sizes + 1
        )
        bounds = counts_to_offsets(num_words + 1)
        indices = concat_ranges(first - 1, num_words + 1)
        indices[bounds[:-1]] = len(padded_words) + self._groups[first]
        data, byte_offsets = from_binary_array(
            pa.concat_arrays([padded_words, self._tags]).take(indices), np.uint8
        )
        data, bounds = data.copy(), byte_offsets[bounds]
        data[bounds[1:] - 1] = _WINDOW_END
        return data, bounds


@dataclass(frozen=True, eq=False)
class Shard:
    """Serialised windows and their weights."""

    data: np.ndarray
    weights: np.ndarray

    def phrases(
        self, min_support: int, candidates: pa.Array | None = None
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the phrases occurring at least ``min_support`` times and their counts, by length.

        A phrase is never more frequent than its prefix, so only windows with a frequent prefix are
        extended by another word. For the same reason, ``candidates`` must include the prefixes of
        its phrases.
        """
        ends = np.flatnonzero((self.data == _WORD_END) | (self.data == _WINDOW_END))
        last_words = np.flatnonzero(self.data[ends] == _WINDOW_END)
        starts = np.append(0, ends[last_words] + 1)[:-1]
        weights = self.weights
        cursors = np.append(0, last_words + 1)[:-1] + 2
        while len(starts):
            prefixes = _extract_spans(self.data, starts, ends[cursors])
            if candidates is None:
                encoded = prefixes.dictionary_encode()
                dictionary = encoded.dictionary
                indices = encoded.indices.to_numpy()
            else:
                dictionary = candidates
                indices = (
                    pc.index_in(prefixes, candidates)
                    .fill_null(len(candidates))
                    .to_numpy()
                )
            counts = _weighted_counts(indices, weights, len(dictionary) + 1)[:-1]
            is_frequent = counts >= min_support
            yield dictionary.filter(is_frequent), counts[is_frequent]
            can_extend = np.append(is_frequent, False)[indices]
            can_extend &= self.data[ends[cursors]] == _WORD_END
            starts = starts[can_extend]
            weights = weights[can_extend]
            cursors = cursors[can_extend] + 1
