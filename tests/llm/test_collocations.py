"""Tests for phrase mining, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import duckdb
import pytest

from radiocov.llm import collocations, frames, queries_sql
from radiocov.llm.collocations import (
    PhraseSearchConfig,
    find_frequent_phrases,
    score_collocations,
    top_collocations,
)
from radiocov.llm.queries import phrase_collocations
from tests.builders import frame
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_random_words,
    words_of,
)


def _make_corpus_df(records):
    return frame("lang string, text string", records).repartition(3)


def _expected_ngram_counts(records, config: PhraseSearchConfig) -> dict:
    counts = Counter()
    for lang, text in records:
        group = "und" if lang is None else lang
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            counts[group, ()] += len(words)
            for size in range(1, config.max_words + 1):
                counts.update(
                    (group, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    return {
        key: n for key, n in counts.items() if n >= (config.min_count if key[1] else 1)
    }


def _to_phrase_rows(counts: dict) -> list[tuple]:
    return rows(
        (group, " ".join(words), count) for (group, words), count in counts.items()
    )


def _expected_ranking(counts: dict, fragment_percent: int, top: int) -> list[tuple]:
    entries_by_group = {}
    for (group, words), count in counts.items():
        phrase, total = " ".join(words), counts[group, ()]
        if len(words) > 1 and not any(
            other_group == group
            and len(other_words) > len(words)
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_group, other_words), other_count in counts.items()
            if 100 * other_count >= fragment_percent * count
        ):
            split_counts = [
                (counts[group, words[:k]], counts[group, words[k:]])
                for k in range(1, 9)
            ]
            splits = [
                (1000 * count * total // (l * r), l, r)
                for l, r in split_counts[: len(words) - 1]
            ]
            score, *min_split_counts = min(splits, key=lambda split: split[0])
            entries_by_group.setdefault(group, []).append(
                (-score, -count, phrase.encode(), *min_split_counts, total)
            )
    return rows(
        (group, rank, phrase.decode(), -count, *rest, -score)
        for group, entries in entries_by_group.items()
        for rank, (score, count, phrase, *rest) in enumerate(
            sorted(entries)[:top], start=1
        )
    )


@pytest.fixture(scope="module")
def table():
    """Return synthetic rows with a hot bigram, boilerplate, duplicates and edge-case group keys."""
    rng = random.Random(1)
    words = [
        *generate_random_words(rng, 25),
        "É",
        "é",
        "😀",
        "New York",
        "of the",
        "of the",
        "of\t the",
    ]
    separators = [" "] * 30 + [*".,;:!?\n\x0b\x0c\r", "  ", "\xa0"]

    def make_text() -> str:
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))

    records = [
        (rng.choice(["en", "en", None, "und", "", "a b+%\n"]), make_text())
        for _ in range(500)
    ]
    return (
        records
        + records[:1] * 30
        + [("en", f"All rights of the author reserved. {make_text()}")] * 25
    )


@pytest.mark.parametrize(
    "shard_bytes", [32 << 20, 12_000, 2500], ids=["even", "split", "complete"]
)
def test_counts_all_frequent_phrases_regardless_of_shard_size(
    spark, monkeypatch, table, shard_bytes
):
    config = PhraseSearchConfig(min_count=20)
    split_plans = []
    original_sharded = collocations._sharded

    def shard_into_few_partitions(texts_df, config, split_plan):
        split_plans.append(split_plan)
        return original_sharded(texts_df, config, split_plan).repartition(
            8, "lead_range", "part"
        )

    monkeypatch.setattr(collocations, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "_SAMPLE_BYTES", 100)
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 20_000)
    monkeypatch.setattr(collocations, "_sharded", shard_into_few_partitions)
    assert rows(
        find_frequent_phrases(_make_corpus_df(table), config)
    ) == _to_phrase_rows(_expected_ngram_counts(table, config))
    min_support = config.local_support(split_plans[0].max())
    assert {
        32 << 20: min_support == 5,
        12_000: 1 < min_support < 5,
        2500: min_support == 1,
    }[shard_bytes]


@pytest.mark.parametrize(("percent", "broadcast_bytes"), [(100, 1 << 25), (60, -1)])
def test_scoring_fragment_filtering_and_ranking_match_reference(
    spark, monkeypatch, table, percent, broadcast_bytes
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    config = PhraseSearchConfig(min_count=20, fragment_percent=percent)
    columns = "group rank phrase count left_count right_count total score".split()
    expected = _expected_ranking(_expected_ngram_counts(table, config), percent, top=40)
    assert (
        rows(top_collocations(_make_corpus_df(table), config, top=40), *columns)
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**17 + 3
    left_count = 10**15 + 37
    right_count = 3 * 10**14 + 1
    pair_count = 10**14 + 7
    counts = [
        ("en", "", total),
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("en", "a b", pair_count),
    ]
    scored_df = score_collocations(
        frame("group string, phrase string, count bigint", counts)
    )
    assert rows(scored_df, "score") == [
        (1000 * pair_count * total // (left_count * right_count),)
    ]


def test_both_passes_reuse_one_shuffle(spark, table):
    texts_df = _make_corpus_df(table).selectExpr("'en' AS tag", "text")
    config = PhraseSearchConfig()
    split_plan = collocations._plan_range_splits(
        frame("lead bigint, count bigint", []), 0
    )
    counts_df = collocations._mine_frequent_phrases(
        collocations._sharded(texts_df, config, split_plan), config
    )
    assert counts_df.collect()
    final_plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("MapInArrow deal") == 1 and "ReusedExchange" in final_plan


def test_phrase_collocations_query_matches_duckdb(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    result_df = phrase_collocations(spark, data_dir)
    assert_matches_sql(result_df, connection, queries_sql.PHRASE_COLLOCATIONS)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "phrase", "group", "tag").selectExpr(
        "*", "string(NULL) AS lang"
    )
    config = PhraseSearchConfig(min_count=2)
    expected = _to_phrase_rows(
        _expected_ngram_counts([(None, text) for _, text in EDGE_CASE_ROWS], config)
    )
    assert (
        rows(find_frequent_phrases(docs_df, config).toPandas().itertuples(index=False))
        == expected
    )
    assert rows(top_collocations(docs_df), "count") == [
        (50_000 - offset,) for offset in (4, 3, 2, 1)
    ]


@pytest.mark.parametrize(
    "table", [[], [("en", None), ("en", " . "), ("en", "one")]], ids=len
)
def test_input_without_phrases_returns_no_rows(spark, table):
    assert top_collocations(_make_corpus_df(table)).collect() == []
