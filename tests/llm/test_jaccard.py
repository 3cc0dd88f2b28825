"""Tests for the Jaccard similarity join, checked by comparing all sets that share a shingle."""

import random
import re
from itertools import chain

import pytest

from radiocov.llm import jaccard, voronoi
from radiocov.llm.frames import with_arrow_columns
from radiocov.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from radiocov.llm.queries import near_duplicate_classes
from radiocov.llm.tables import read_corpus_table
from radiocov.partitioning import salted_join
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_clusters,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_random_words,
    shingle_set,
)


def _make_near_duplicate_corpus() -> list[tuple]:
    """Build a dense cluster, groups sharing a header, a transitive chain and near-threshold pairs."""
    rng = random.Random(1)
    original = generate_random_words(rng, 150)
    header = generate_random_words(rng, 100)
    chain_words = generate_random_words(rng, 90)
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(120)]
    for _ in range(6):
        group_words = header + generate_random_words(rng, 22)
        texts += [
            replace_random_words(rng, group_words, rng.randint(0, 2)) for _ in range(10)
        ]
    for _ in range(25):
        texts.append(chain_words := replace_random_words(rng, chain_words, 2))
    for prefix_length in (41, 42, 43):
        full_words = generate_random_words(rng, 52)
        texts += full_words, full_words[:prefix_length]
    texts += [generate_random_words(rng, rng.randint(1, 30)) for _ in range(40)]
    rng.shuffle(texts)
    return [(doc_id - 20, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.fixture
def regions(monkeypatch):
    """Record the (region, is_core) pair of every member at every recursion level of the join."""
    seen, original_pack = set(), voronoi.pack

    def spy_pack(members_df, *args):
        seen.update(rows(members_df, "region", "is_core"))
        return original_pack(members_df, *args)

    monkeypatch.setattr(voronoi, "pack", spy_pack)
    return seen


def test_finds_all_links_in_dense_clusters_and_chains(spark, configure, regions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus = _make_near_duplicate_corpus()
    result_df = find_jaccard_clusters(
        documents(spark, corpus), shingle_words=3, block_size=12
    )
    assert rows(result_df) == rows(brute_force_clusters(corpus, 3, "0.8"))
    assert any(is_core for _, is_core in regions)


def test_oversized_region_is_split_recursively(spark, monkeypatch, regions):
    def encode_deltas_from_empty_set(shingle_sets):
        return [[shingles.values.to_numpy().tobytes() for shingles in shingle_sets]]

    def assign_single_region(sets_df, radius, scratch):
        deltas_df = with_arrow_columns(
            sets_df, encode_deltas_from_empty_set, "delta binary", "shingles"
        ).drop("shingles")
        flags = ("true AS is_home", "false AS is_core", "false AS is_settled")
        return deltas_df.selectExpr("'all' AS region", "*", *flags)

    monkeypatch.setattr(voronoi, "_first_regions", assign_single_region)
    monkeypatch.setattr(voronoi, "_MAX_PIVOTS", 4)
    # Each text is a sliding window over one of three long texts, so links cross every region boundary.
    rng = random.Random(2)
    sources = [generate_random_words(rng, 200) for _ in range(3)]
    texts = [source[start : start + 100] for source in sources for start in range(80)]
    corpus = list(enumerate(map(" ".join, texts)))
    result_df = find_jaccard_clusters(
        documents(spark, corpus), threshold=0.95, block_size=30
    )
    assert rows(result_df) == rows(brute_force_clusters(corpus, 5, "0.95"))
    assert any(re.match(r"all/\d/\d", region) for region, _ in regions)


def test_groups_sharing_rarest_words_are_split_into_subregions(spark, regions):
    # Other texts make each group's words frequent, so the shared tags assign all groups to one pivot.
    tags = [f"tag{i}" for i in range(12)]
    groups = [[f"f{group_id}w{i}" for i in range(72)] for group_id in range(4)]
    texts = [
        tags + words[start : start + 60] for words in groups for start in range(12)
    ]
    texts += [[*chain(*groups), f"own{i}"] for i in range(60)]
    corpus = list(enumerate(map(" ".join, texts)))
    docs_df = documents(spark, corpus)
    result_df = find_jaccard_clusters(
        docs_df, shingle_words=1, threshold=0.9, block_size=24
    )
    assert rows(result_df) == rows(brute_force_clusters(corpus, 1, "0.9"))
    assert (
        len({region for region, _ in regions if re.fullmatch(r"-?\d+/\d+", region)}) > 1
    )


def test_near_duplicate_classes_query_matches_brute_force(spark, data_dir):
    corpus = rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    assert rows(near_duplicate_classes(spark, data_dir)) == brute_force_clusters(
        corpus, 3, "0.9"
    )


def test_handles_edge_case_rows(spark):
    assert rows(find_jaccard_clusters(make_edge_case_documents(spark, "n_links"))) == [
        (None, 0, None, 0),
        (None, 1, None, 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (4, 1, 4, 1),
        (5, 1, 5, 0),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
        (7, len(shingle_set(LONG_TEXT.split(), 5)), 7, 0),
        (8, 1, 8, 0),
        (9, 1, 9, 0),
    ]


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    duplicates_df = documents(
        spark, [(70, f"{LONG_TEXT} more"), (None, "ONE id"), (80, "again " * 9)]
    )
    docs_df = make_edge_case_documents(spark).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert rows(row[:2] for row in deduplicated) == rows(set(EDGE_CASE_ROWS))
    assert {row[name] for row in deduplicated for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_heavily_duplicated_row_is_salted_across_tasks(spark, monkeypatch):
    salt_counts = []

    def spy_salted_join(left, right, on, how="inner", *, spread_by):
        if on == ["which"]:
            salt_counts.append(
                left.filter("doc.doc_id IS NULL").select(*spread_by).distinct().count()
            )
        return salted_join(left, right, on, how, spread_by=spread_by)

    monkeypatch.setattr(jaccard, "join_stored", spy_salted_join)
    docs_df = spark.range(900, numPartitions=6).selectExpr(
        "IF(id = 0, 7L, NULL) AS doc_id", "IF(id = 0, 'alone', 'over and over') AS text"
    )
    assert rows(drop_near_duplicates(docs_df)) == [
        (None, "over and over"),
        (7, "alone"),
    ]
    assert salt_counts == [6]


def test_handles_empty_input(spark):
    assert find_jaccard_clusters(documents(spark, [])).collect() == []
