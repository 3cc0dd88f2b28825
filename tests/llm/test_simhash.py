"""Tests for SimHash fingerprints and neighbour search, checked against brute-force references."""

import math
import random

import pyarrow as pa
import pytest

from radiocov.llm import simhash
from radiocov.llm.simhash import (
    count_fingerprint_duplicates,
    find_near_fingerprints,
    compute_term_weights,
    with_fingerprint,
)
from tests.compare import rows
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_random_words,
)

_UINT64_MASK = (1 << 64) - 1


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & _UINT64_MASK).bit_count()


def test_fingerprint_bits_are_weighted_majority_of_term_hashes(spark):
    rng = random.Random(1)
    words = generate_random_words(rng, 400)
    texts = [
        words,
        replace_random_words(rng, words, 1),
        generate_random_words(rng, 400),
        words[:20] * 5 + words[20:40],
    ]
    result = with_fingerprint(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    for row in result:
        _, hashes, weights = compute_term_weights(pa.array([row.text]), shingle_words=5)
        terms = list(zip(hashes.tolist(), weights, strict=True))
        votes = [
            sum(w if term >> bit & 1 else -w for term, w in terms) for bit in range(64)
        ]
        assert row.fingerprint & _UINT64_MASK == sum(
            1 << b for b in range(64) if votes[b] > 0
        )
    assert len(set(weights)) > 1
    original, near_duplicate, unrelated, _ = (row.fingerprint for row in result)
    assert (
        _hamming_distance(original, near_duplicate)
        < 10
        < 20
        < _hamming_distance(original, unrelated)
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 5), (6, 7)])
def test_finds_each_neighbour_exactly_once_with_skewed_buckets(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr(simhash, "_BLOCK_MEMBERS", 16)
    rng, fingerprints = random.Random(radius), []
    for cluster_size in (300, 20, 5, *[1] * 50):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            fingerprints.append((centre ^ flip_mask) - (1 << 63))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [None, *fingerprints]], "fingerprint bigint"
    )
    distinct = sorted(set(fingerprints))
    expected = [
        (a, [b for b in distinct if 0 < _hamming_distance(a, b) <= radius])
        for a in distinct
    ]
    neighbours_df = find_near_fingerprints(
        fingerprints_df, radius=radius, blocks=blocks
    )
    assert rows(neighbours_df) == [entry for entry in expected if entry[1]]


@pytest.mark.parametrize(
    ("similarity", "radius", "blocks"), [(0.9, 10, 11), (0.98, 5, 7)]
)
def test_counts_exact_and_near_duplicates_and_reports_min_doc_id(
    spark, monkeypatch, similarity, radius, blocks
):
    monkeypatch.setattr(simhash, "_COUNTED_BLOCK_MEMBERS", 16)
    monkeypatch.setattr(simhash, "blocks_for", lambda count, radius: blocks)
    rng, fingerprints = random.Random(2), []
    for cluster_size in (200, 5, *[1] * 30):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            )
            fingerprints.append((centre ^ flip_mask) - (1 << 63))
    records = [(i if i % 7 else None, value) for i, value in enumerate(fingerprints)]
    expected = []
    for value in set(fingerprints):
        neighbours = {
            other for other in fingerprints if _hamming_distance(value, other) <= radius
        }
        ids = [
            doc_id
            for doc_id, other in records
            if other in neighbours and doc_id is not None
        ]
        expected.append(
            (
                value,
                len(neighbours) - 1,
                fingerprints.count(value),
                min(ids, default=None),
            )
        )
    fingerprints_df = spark.createDataFrame(
        [(-1, None), *records], "doc_id bigint, fingerprint bigint"
    )
    assert rows(
        count_fingerprint_duplicates(fingerprints_df, similarity=similarity)
    ) == rows(expected)


def test_default_radius_has_few_false_positives_and_blocks_scale_with_corpus_size():
    radius = simhash.min_hamming_radius(0.98, recall=0.9)
    assert (
        10**9 * sum(math.comb(64, bits) for bits in range(radius + 1)) / 2**64 < 0.001
    )
    assert [simhash.blocks_for(10**power, radius) for power in (0, 6, 8, 10)] == [
        6,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows(spark):
    result = with_fingerprint(make_edge_case_documents(spark, "fingerprint")).collect()
    assert_passed_through(result)
    assert all(
        (row.fingerprint == 0) == (not (row.text or "").strip()) for row in result
    )
    assert result[3].fingerprint == result[4].fingerprint


def test_handles_empty_input(spark):
    assert (
        find_near_fingerprints(with_fingerprint(documents(spark, []))).collect() == []
    )
