"""Vectorized array helpers that process a batch of texts inside a task.

Ragged data is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

WHITESPACE = b" \t\n\x0b\x0c\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def counts_to_offsets(counts) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_row_values(
    row_ids: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (row, value) pairs with counts. Values must fit in ``bits`` bits."""
    pairs = np.sort(
        row_ids.astype(np.uint64) << bits | values.astype(np.uint64, copy=False)
    )
    runs = run_offsets(pairs)
    distinct = pairs[runs[:-1]]
    return (
        (distinct >> bits).view(np.int64),
        distinct & ((1 << bits) - 1),
        np.diff(runs),
    )


def to_list_array(flat, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its offsets."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, blobs.offset * 8)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def encode_utf8(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as bytes and offsets, adding a prefix and suffix to each. Null counts as empty."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    return from_binary_array(
        pc.binary_join_element_wise(before, filled, after, b""), np.uint8
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    totals = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    totals += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail = mix64(tail + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    totals[long_spans] += np.add.reduceat(tail, counts_to_offsets(counts)[:-1])
    return mix64(totals)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. Every text is followed by one separator."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    raw, text_offsets = encode_utf8(texts, after=b" ")
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    edges = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = edges[::2].copy()
    return WordSpans(
        data,
        text_offsets,
        starts,
        edges[1::2] - starts,
        starts.searchsorted(text_offsets),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    totals = hashes[:num_windows].copy()
    for shift in range(1, width):
        totals *= GOLDEN_GAMMA
        totals += hashes[shift : shift + num_windows]
    return mix64(totals)


def shingles(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles, in order. A shorter, non-empty text yields one."""
    counts = np.diff(words.bounds)
    padded_offsets = counts_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    sizes = np.maximum(counts - width + 1, counts > 0)
    return hash_windows(padded, width)[
        concat_ranges(padded_offsets[:-1], sizes)
    ], counts_to_offsets(sizes)
