"""Tests for temperature-based source mixing: weights, token budget and ordering."""

import math
from collections import Counter

import pytest

from radiocov.llm import frames
from radiocov.llm.mixing import MixtureConfig, mix_sources, restore_mix_order
from radiocov.llm.queries import source_mix
from tests.compare import rows
from tests.llm.corpus import assert_passed_through, documents, make_edge_case_documents

_SOURCE_SIZES = {"web": 1600, "books": 300, None: 80, "code": 20}
_TOKENS = 10


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, count in _SOURCE_SIZES.items() for _ in range(count)]
    records = [
        (doc_id, "word " * (_TOKENS - 1), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        records, "doc_id bigint, text string, source string"
    ).coalesce(2)


def _weights_by_source(mix_rows: list) -> dict:
    return {row.source: row.weight for row in mix_rows}


def _normalized_entropy(weights: dict) -> float:
    return -sum(weight * math.log(weight) for weight in weights.values()) / math.log(
        len(weights)
    )


def _assert_mix_matches_quotas(mix_rows: list, budget: int) -> None:
    """Assert that weights scale as one power of source size and each quota is filled evenly."""
    weights = _weights_by_source(mix_rows)
    exponent = math.log(
        weights["web"] / weights["code"], _SOURCE_SIZES["web"] / _SOURCE_SIZES["code"]
    )
    total = sum(size**exponent for size in _SOURCE_SIZES.values())
    for source, size in _SOURCE_SIZES.items():
        assert weights[source] == pytest.approx(size**exponent / total)
        doc_counts = Counter(row.doc_id for row in mix_rows if row.source == source)
        assert (
            -1e-6 <= weights[source] * budget - doc_counts.total() * _TOKENS < _TOKENS
        )
        assert len(doc_counts) == min(size, doc_counts.total())
        assert max(doc_counts.values()) - min(doc_counts.values()) <= 1
    assert len({(row.doc_id, row.epoch) for row in mix_rows}) == len(mix_rows)


def test_weights_reach_target_entropy(corpus):
    mix_rows = mix_sources(
        corpus, MixtureConfig(0.9, max_epochs=50, block_tokens=150)
    ).collect()
    assert _normalized_entropy(_weights_by_source(mix_rows)) == pytest.approx(
        0.9, abs=1e-6
    )
    _assert_mix_matches_quotas(mix_rows, 2000 * _TOKENS)
    first_half_counts = Counter(row.source for row in mix_rows if row.progress < 0.5)
    for source, weight in _weights_by_source(mix_rows).items():
        assert first_half_counts[source] / first_half_counts.total() == pytest.approx(
            weight, abs=0.03
        )


def test_max_epochs_limits_upsampling(corpus):
    mix_rows = mix_sources(
        corpus, MixtureConfig(1.0, max_epochs=3, budget_tokens=9000)
    ).collect()
    assert _weights_by_source(mix_rows)["code"] * 9000 == pytest.approx(
        3 * _SOURCE_SIZES["code"] * _TOKENS
    )
    assert max(row.epoch for row in mix_rows) == 2
    _assert_mix_matches_quotas(mix_rows, 9000)


def test_token_budget_is_capped_by_max_epochs(corpus):
    mix_rows = mix_sources(
        corpus, MixtureConfig(max_epochs=2, budget_tokens=10**9)
    ).collect()
    assert Counter(row.doc_id for row in mix_rows) == dict.fromkeys(range(2000), 2)


def test_mix_matches_sequential_block_scan(corpus):
    docs_df = corpus.selectExpr(
        "doc_id", "repeat('word ', int(doc_id % 17)) AS text", "source"
    )
    mix_rows = mix_sources(
        docs_df, MixtureConfig(0.95, max_epochs=3, block_tokens=200, seed=4)
    ).collect()
    hash_expr = "xxhash64(4, xxhash64(doc_id, text))"
    tokens_expr = "doc_id % 17 + 1"
    candidates_df = docs_df.selectExpr(
        "*", "explode(array(0, 1, 2)) AS epoch"
    ).selectExpr(
        "*",
        f"pmod({hash_expr}, ceil(sum({tokens_expr}) OVER (PARTITION BY source, epoch) / 200)) AS block",
    )
    sort_keys = (
        "epoch",
        "xxhash64(4, struct(source), epoch, block)",
        f"xxhash64({hash_expr}, epoch)",
    )
    budget = sum(doc_id % 17 + 1 for doc_id in range(2000))
    weights = _weights_by_source(mix_rows)
    expected = []
    cumulative_tokens = Counter()
    block_offsets = {}
    for source, epoch, block_key, _, doc_id, n_tokens in rows(
        candidates_df, "source", *sort_keys, "doc_id", tokens_expr
    ):
        quota = math.floor(weights[source] * budget + 1e-9)
        block_offsets.setdefault((source, epoch, block_key), cumulative_tokens[source])
        cumulative_tokens[source] += n_tokens
        if cumulative_tokens[source] <= quota:
            expected.append(
                (doc_id, epoch, block_offsets[source, epoch, block_key] / quota)
            )
    assert rows((row.doc_id, row.epoch, row.progress) for row in mix_rows) == rows(
        expected
    )


def test_block_size_is_independent_of_source_size(spark):
    docs_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    mix_df = mix_sources(
        docs_df.selectExpr("*", "100000 AS tokens"), tokens_col="tokens"
    )
    [(row_count, block_count)] = rows(mix_df, "count(*)", "count(DISTINCT progress)")
    assert row_count == 300_000 and block_count == pytest.approx(
        300_000 * (1 - 1 / math.e), rel=0.01
    )


def test_restore_mix_order_recovers_epochs_and_interleaves_sources(corpus):
    config = MixtureConfig(0.9, max_epochs=50, block_tokens=150)
    mix_df = mix_sources(corpus, config)
    restored_df = restore_mix_order(mix_df.select(corpus.columns), config)
    assert rows(restored_df, "doc_id", "epoch", "draw") == rows(
        mix_df, "doc_id", "epoch", "draw"
    )
    shares_df = (
        restored_df.selectExpr("source", "int(progress < 0.5) AS early")
        .groupBy("source")
        .avg()
    )
    assert all(share == pytest.approx(0.5, abs=0.1) for _, share in shares_df.collect())


def test_sampling_depends_only_on_seed(corpus, monkeypatch):
    def collect_sample(docs_df, seed: int) -> list:
        mix_df = mix_sources(docs_df, MixtureConfig(block_tokens=500, seed=seed))
        return rows(mix_df, "doc_id", "epoch", "draw")

    baseline = collect_sample(corpus, seed=1)
    assert [row[:2] for row in collect_sample(corpus, seed=2)] != [
        row[:2] for row in baseline
    ]
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", -1)
    assert collect_sample(corpus.repartition(5), seed=1) == baseline


def test_source_mix_query_runs_without_python_udfs(spark, data_dir):
    mix_df = source_mix(spark, data_dir)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()
    assert _normalized_entropy(_weights_by_source(mix_df.collect())) >= 0.999 - 1e-6


def test_proportional_weights_keep_each_edge_case_row_once(spark):
    docs_df = make_edge_case_documents(spark, "epoch").selectExpr(
        "*", "string(doc_id % 2) AS source"
    )
    mix_rows = mix_sources(docs_df, MixtureConfig(target_entropy=0)).collect()
    assert_passed_through(mix_rows)
    assert {row.n_tokens for row in mix_rows if not (row.text or "").strip()} == {1}


def test_uses_precomputed_token_counts(spark):
    docs_df = documents(spark, [(5, "a"), (None, "b")]).selectExpr(
        "*", "'only' AS source"
    )
    assert rows(mix_sources(docs_df, tokens_col="doc_id"), "n_tokens", "weight") == [
        (1, 1),
        (5, 1),
    ]


def test_handles_empty_input(corpus):
    assert mix_sources(corpus.filter("false")).collect() == []
