"""Tests for exact deduplication with an extendible hash index, checked against a full-text group-by."""

from collections import Counter

import duckdb
import pytest

from radiocov.llm import frames
from radiocov.llm.exact_dedup import (
    HashIndex,
    build_index,
    grow_directory,
    mark_duplicates,
)
from radiocov.llm.queries import exact_copies
from radiocov.llm.queries_sql import EXACT_COPIES
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import assert_passed_through, documents, make_edge_case_documents

_DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
_SKEWED_CORPUS = [
    (i, ("Hot", "hOT")[i % 2] if i % 3 == 0 else f"text {i % 400}") for i in range(900)
]


def _expected_dedup_rows(corpus: list[tuple]) -> list[tuple]:
    keep_ids = {text.lower(): doc_id for doc_id, text in corpus}
    group_sizes = Counter(text.lower() for _, text in corpus)
    return [
        (i, keep_ids[t.lower()], group_sizes[t.lower()], i == keep_ids[t.lower()])
        for i, t in corpus
    ]


def test_exact_copies_query_matches_duckdb(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_matches_sql(exact_copies(spark, data_dir), connection, EXACT_COPIES)


def test_directory_doubles_only_as_needed_to_split_overflowing_buckets():
    assert grow_directory([1] * 8, capacity=8) == [0]
    assert grow_directory([1] * 8, capacity=4) == [0, 1]
    assert grow_directory([4, 4, 1, 1, 1, 1, 1, 1], capacity=4) == [
        0,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert grow_directory([9, 0], capacity=4) == [0, 1]


def test_hot_key_is_spread_across_overflow_pages(spark, tmp_path):
    index = build_index(
        documents(spark, _SKEWED_CORPUS), tmp_path / "index", bucket_bytes=20_000
    )
    assert rows(index.documents(), *_DEDUP_COLUMNS) == _expected_dedup_rows(
        _SKEWED_CORPUS
    )
    page_sizes_df = (
        spark.read.parquet(f"{tmp_path}/index/buckets").groupBy("owner").count()
    )
    assert max(count for _, count in page_sizes_df.collect()) < 100


@pytest.mark.parametrize("key_bits", [2, 7])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, tmp_path, monkeypatch, key_bits
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", -1)
    build_index(documents(spark, _SKEWED_CORPUS), tmp_path / "index", key_bits=key_bits)
    index = HashIndex(spark, tmp_path / "index")
    assert rows(index.documents(), *_DEDUP_COLUMNS) == _expected_dedup_rows(
        _SKEWED_CORPUS
    )
    lookup_df = index.look_up(
        documents(spark, [(1, "HOT"), (2, "Text 1"), (3, "unknown"), (4, None)])
    )
    expected = [(1, 897, 300), (2, 401, 2), (3, None, None), (4, None, None)]
    assert rows(lookup_df, *_DEDUP_COLUMNS[:3]) == expected


def test_case_folding_is_ascii_only(spark):
    corpus = [(1, "École"), (2, "école"), (3, "ÉCOLE"), (4, "École ")]
    assert rows(mark_duplicates(documents(spark, corpus)), "keep_id") == [
        (2,),
        (3,),
        (3,),
        (4,),
    ]


def test_handles_edge_case_rows(spark):
    result = mark_duplicates(
        make_edge_case_documents(spark, "kept", "Keep_Id")
    ).collect()
    assert_passed_through(result)
    assert rows(
        [row[name] for name in _DEDUP_COLUMNS]
        for row in result
        if (row.doc_id or 0) < 5
    ) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
    ]


def test_handles_empty_input(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicates_with_same_id_are_spread_across_pages(spark, tmp_path, doc_id):
    def collect_kept_rows(num_partitions: int) -> list:
        docs_df = spark.range(0, 4000, 1, num_partitions).selectExpr(
            f"bigint({doc_id or 'NULL'}) AS doc_id",
            "IF(id < 2000, 'Same', 'sAME') AS text",
        )
        return (
            build_index(docs_df, f"{tmp_path}/{num_partitions}")
            .documents()
            .filter("kept")
            .collect()
        )

    (kept_row,) = collect_kept_rows(16)
    assert (kept_row.keep_id, kept_row.group_size) == (doc_id, 4000)
    assert collect_kept_rows(1) == [kept_row]
    page_sizes_df = (
        spark.read.parquet(f"{tmp_path}/16/buckets").groupBy("owner").count()
    )
    assert max(size for _, size in page_sizes_df.collect()) < 2000
