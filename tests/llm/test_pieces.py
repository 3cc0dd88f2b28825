"""Tests for segmentation sampling, checked against lattice enumeration and SentencePiece."""

import math
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from radiocov.llm import pieces
from radiocov.llm.pieces import SegmentationSampler, decode_pieces, encode_pieces
from radiocov.llm.queries import load_default_vocabulary, sampled_pieces
from radiocov.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import assert_passed_through, documents, make_edge_case_documents


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return SegmentationSampler(vocabulary, alpha=0.5)


def _segmentations(data: bytes, ids: dict[bytes, int]) -> list[tuple]:
    prefix_lengths = (
        length for length in range(1, len(data) + 1) if data[:length] in ids
    )
    paths = [
        (ids[data[:n]], *rest)
        for n in prefix_lengths
        for rest in _segmentations(data[n:], ids)
    ]
    return paths if data else [()]


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sample_frequencies_match_exact_probabilities(vocabulary, alpha):
    scores = vocabulary.log_probabilities
    num_samples = 40_000
    ids = {vocabulary.pieces[i].as_py(): i for i in np.flatnonzero(np.isfinite(scores))}
    paths = _segmentations(" thés in".encode(), ids)
    weights = np.exp([alpha * scores[list(path)].sum() for path in paths])
    texts = pa.array(["thés in"] * num_samples)
    sampled = SegmentationSampler(vocabulary, alpha).encode(
        texts, np.arange(num_samples) << 20
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert len(paths) > 20 and observed.keys() <= set(paths)
    for path, expected in zip(
        paths, num_samples * weights / weights.sum(), strict=True
    ):
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a<s>\n"), min_size=1))
def test_decoding_is_lossless(vocabulary, sampler, texts):
    encoded = sampler.encode(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert vocabulary.decode(encoded).cast(pa.string()).to_pylist() == texts


def test_long_and_short_segment_code_paths_agree(sampler, monkeypatch):
    texts = pa.array(["internationalisation 梦😀   x", "ab" * 40])
    seeds = np.array([1, -2])
    expected = sampler.encode(texts, seeds)
    monkeypatch.setattr(pieces, "_LONG_SEGMENT", 0)
    assert sampler.encode(texts, seeds) == expected


def test_sampling_is_deterministic_given_key_and_seed(spark, vocabulary):
    docs = documents(
        spark, [(key, "reproducible segmentations " * 30) for key in range(20)]
    )

    def sample(df, seed: int) -> list:
        return rows(encode_pieces(df, vocabulary, seed=seed), "doc_id", "piece_ids")

    baseline = sample(docs, seed=0)
    assert len({tuple(ids) for _, ids in baseline}) == 20
    assert sample(docs.filter("doc_id > 4").repartition(3), seed=0) == baseline[5:]
    assert sample(docs, seed=1) != baseline


def test_sentencepiece_decodes_documents_table(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sampled_pieces(spark, data_dir).collect()
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in encoded)
    expected = rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    assert (
        rows((row.doc_id, model.decode(row.piece_ids)) for row in encoded) == expected
    )


def _reference_sample_segmentation(
    data: bytes, lattice: dict[bytes, tuple], uniforms: np.ndarray
) -> list[int]:
    """Sample a segmentation by forward filtering and backward sampling over the full lattice."""
    max_piece_length = max(map(len, lattice))
    forward = [0.0]
    backpointers = [None]
    for stop in range(1, len(data) + 1):
        starts = range(stop - 1, max(stop - max_piece_length, 0) - 1, -1)
        edges = [
            (start, *lattice[data[start:stop]])
            for start in starts
            if data[start:stop] in lattice
        ]
        cumulative = [
            *accumulate(
                weight * math.exp(forward[start] - forward[-1])
                for start, _, weight in edges
            )
        ]
        backpointers.append(
            edges[bisect_left(cumulative, uniforms[stop - 1] * cumulative[-1])]
        )
        forward.append(forward[-1] + math.log(cumulative[-1]))
    path, stop = [], len(data)
    while stop:
        stop, piece_id, _ = backpointers[stop]
        path.append(piece_id)
    return path[::-1]


def test_documents_table_matches_full_lattice_reference(spark, data_dir, vocabulary):
    lattice = {
        bytes([byte]): (piece_id, 1e-40)
        for byte, piece_id in enumerate(vocabulary.byte_ids)
    }
    for piece_id, score in enumerate(vocabulary.log_probabilities):
        if math.isfinite(score):
            lattice[vocabulary.pieces[piece_id].as_py()] = piece_id, math.exp(
                0.5 * score
            )
    sampled = {
        row.doc_id: row.piece_ids for row in sampled_pieces(spark, data_dir).collect()
    }
    docs = read_corpus_table(spark, data_dir, "documents")
    for doc_id, text, seed in docs.selectExpr(
        "doc_id", "text", "xxhash64(0, doc_id)"
    ).collect():
        data = f" {text}".encode() if text else b""
        uniforms = pieces._uniform_from_counters(
            (seed + np.arange(len(data))).view(np.uint64)
        )
        assert sampled[doc_id] == _reference_sample_segmentation(
            data, lattice, uniforms
        )


def test_handles_edge_case_rows(spark, vocabulary):
    encoded = encode_pieces(
        make_edge_case_documents(spark, "piece_ids", "decoded"), vocabulary
    )
    result = decode_pieces(encoded, vocabulary).collect()
    assert_passed_through(result)
    assert all(row.decoded == row.text and row.lossless for row in result)
    assert [row.piece_ids for row in result[:2]] == [None, []]
    assert result[3].piece_ids == result[4].piece_ids


def test_handles_empty_input(spark, vocabulary):
    encoded = encode_pieces(documents(spark, []), vocabulary)
    assert decode_pieces(encoded, vocabulary).collect() == []
