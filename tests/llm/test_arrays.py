"""Tests for the vectorised array operations against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from radiocov.llm.arrays import counts_to_offsets, mix64, shingles, split_words
from radiocov.llm.compact_windows import (
    build_compact_windows,
    count_distinct_in_windows,
)
from radiocov.llm.frames import iter_slices
from radiocov.llm.training import minimise_lbfgs
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\x00\xa0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashes, offsets = shingles(split_words(pa.array(["cut off", *texts])[1:]), width)
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == [len(row) for row in expected]
    all_shingles = [shingle for row in expected for shingle in row]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def _build_tree_nodes(values: list, left: int, right: int, width: int) -> list[tuple]:
    if right - left + 1 < width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    left_nodes = _build_tree_nodes(values, left, root - 1, width)
    return [
        *left_nodes,
        (left, root, right),
        *_build_tree_nodes(values, root + 1, right, width),
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 20), max_size=50), min_size=1), st.integers(1, 9)
)
def test_compact_windows_match_cartesian_subtrees_of_min_width(texts, width):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    windows = build_compact_windows(
        tokens, counts_to_offsets([len(text) for text in texts]), width, seed=3
    )
    expected = [
        (row, *node)
        for row, text in enumerate(texts)
        for node in _build_tree_nodes(
            mix64(np.array(text, np.uint64) + 3) >> 33, 0, len(text) - 1, width
        )
    ]
    assert list(zip(*windows, strict=True)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=6), st.integers(1, 6))
def test_counts_distinct_values_per_sliding_window(values, width):
    expected = [len(set(values[i : i + width])) for i in range(len(values) - width + 1)]
    assert count_distinct_in_windows(np.array(values), width).tolist() == expected


def test_slices_cover_all_rows_within_size_limit():
    texts = pa.array([None] * 10_000 + ["x" * 2_000_000] + ["y" * 1000] * 2000)
    slices = list(iter_slices(texts))
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 2048


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([-2 * (1 - x) - 40 * x * (y - x * x), 20 * (y - x * x)])
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, gradient

    assert np.allclose(
        minimise_lbfgs(rosenbrock, np.array([-1.0, 0.5]), steps=200), 1, atol=1e-3
    )
