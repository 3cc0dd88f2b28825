"""Tests for repeated passage removal, checked against a brute-force index of all passages."""

import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from radiocov.llm import passages
from radiocov.llm.arrays import mix64
from radiocov.llm.passage_matching import PassageSearchConfig
from radiocov.llm.passages import drop_repeated_passages
from radiocov.llm.queries import repeated_passages
from radiocov.llm.tables import read_corpus_table
from radiocov.sources.scratch import Scratch
from tests.compare import rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_passed_through,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_random_words,
    shingle_set,
    words_of,
)


def _assert_complete_and_sound(corpus: list[tuple], result: dict) -> None:
    """Assert that all exact repeats are removed and removed spans mostly match their sources."""
    texts, first_seen = dict(corpus), {}
    for doc_id, text in sorted(corpus):
        row, words, removed, kept_text, position = (
            result[doc_id],
            words_of(text),
            set(),
            "",
            0,
        )
        assert all(source < doc_id for source in row.source_ids)
        source_shingles = set().union(
            *(shingle_set(words_of(texts[source]), 5) for source in row.source_ids)
        )
        for start, end in row.repeats:
            passage = words_of(text[start:end])
            word_offset = len(words_of(text[:start]))
            assert len(passage) >= 45
            assert len(shingle_set(passage, 5) & source_shingles) >= 0.8 * len(
                shingle_set(passage, 5)
            )
            removed.update(range(word_offset, word_offset + len(passage)))
            kept_text = kept_text + text[position:start]
            position = end
        assert (row.text, row.removed_words) == (
            kept_text + text[position:],
            len(removed),
        )
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                < doc_id
            ):
                assert {start, start + 49} <= removed, (doc_id, start)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(4)
    passage = generate_random_words(rng, 200)
    quoted = generate_random_words(rng, 50)
    scattered = generate_random_words(rng, 55)

    def pad_randomly(words: list[str]) -> list[str]:
        return (
            generate_random_words(rng, rng.randint(10, 80))
            + words
            + generate_random_words(rng, rng.randint(10, 80))
        )

    phrases = [
        word
        for i in range(51)
        for word in scattered[i : i + 5] + generate_random_words(rng, 45)
    ]
    texts = {
        "phrases": phrases,
        "original": pad_randomly(passage),
        "shouted": pad_randomly([word.upper() for word in passage]),
        "replaced": pad_randomly([*passage[:30], "é😀", *passage[31:60]]),
        "inserted": pad_randomly([*passage[100:140], "other", *passage[140:180]]),
        "too_short": pad_randomly(passage[:44]),
        "other_ending": pad_randomly(passage[:45]),
        "quoted": quoted,
        "scattered": pad_randomly(scattered),
        "scattered_again": pad_randomly(scattered),
        "refrain": pad_randomly(["la", "di", "da"] * 30),
        "refrain_again": pad_randomly(["di", "da", "la"] * 20),
        **{f"quote_{i}": pad_randomly(quoted) for i in range(150)},
    }
    corpus = list(enumerate(map(" ".join, texts.values())))
    result = {
        row.doc_id: row
        for row in drop_repeated_passages(documents(spark, corpus)).collect()
    }
    return corpus, result, {name: result[doc_id] for doc_id, name in enumerate(texts)}


def test_removes_only_injected_repeats(planted):
    corpus, result, by_name = planted
    _assert_complete_and_sound(corpus, result)
    for name in ("phrases", "original", "too_short", "quoted", "scattered", "refrain"):
        assert by_name[name].removed_words == 0
    assert by_name["shouted"].removed_words == 200
    assert by_name["quote_149"].source_ids == [by_name["quoted"].doc_id]


def test_removes_near_duplicates_without_fifty_word_exact_match(planted):
    *_, by_name = planted
    assert by_name["replaced"].removed_words >= 50
    assert by_name["inserted"].removed_words >= 50
    assert by_name["other_ending"].removed_words == 45


def test_finds_repeat_when_earlier_document_contains_all_its_shingles(planted):
    *_, by_name = planted
    assert by_name["scattered_again"].removed_words == 55
    assert by_name["scattered_again"].source_ids == [by_name["scattered"].doc_id]


def test_finds_all_exact_repeats_when_every_signature_is_frequent(spark):
    rng = random.Random(5)
    texts = [rng.choices("abc", k=120) for _ in range(30)]
    texts += [text[start : start + 52] + ["end"] for start, text in enumerate(texts)]
    corpus = list(enumerate(map(" ".join, texts)))
    result = {
        row.doc_id: row
        for row in drop_repeated_passages(documents(spark, corpus)).collect()
    }
    _assert_complete_and_sound(corpus, result)


def _near_duplicate_corpus() -> list[tuple]:
    """Generate chains of edited copies, some periodic or preceded by a text of their shingles."""
    rng, texts = random.Random(6), []
    for chain_index in range(12):
        chain = [
            (
                generate_random_words(rng, 20) * 3
                if chain_index % 4 == 3
                else generate_random_words(rng, 60)
            )
        ]
        if chain_index % 2:
            phrases = (
                chain[0][i : i + 5] + generate_random_words(rng, 45) for i in range(56)
            )
            texts.append([word for phrase in phrases for word in phrase])
        for _ in range(20):
            variant = replace_random_words(
                rng, rng.choice(chain[-3:]), rng.randint(0, 2)
            )
            if rng.random() < 0.3:
                variant.insert(rng.randrange(60), "inserted")
            chain.append(variant)
        texts += [
            generate_random_words(rng, rng.randint(0, 9)) + variant for variant in chain
        ]
    return list(enumerate(map(" ".join, texts)))


def _near_duplicate_words(corpus: list[tuple]) -> dict[tuple, int]:
    """Map each word of a near-duplicate of an earlier passage to its best MinHash match count."""
    config = PassageSearchConfig()
    inverted_index = defaultdict(list)
    seen_passages = []
    votes = {}
    for doc_id, text in corpus:
        tokens, _ = config.tokens(pa.array([text]))
        hashes = np.array(
            [mix64(tokens + np.uint64(seed)) for seed in range(config.hashes)]
        )
        for start in range(len(tokens) - 45):
            window, minhashes = tokens[start : start + 46].tolist(), hashes[
                :, start : start + 46
            ].min(1)
            distinct = set(window)
            for candidate, overlap in Counter(
                i for token in distinct for i in inverted_index[token]
            ).items():
                source_id, source_tokens, source_minhashes = seen_passages[candidate]
                if source_id < doc_id and 5 * overlap >= 4 * (
                    len(distinct) + len(source_tokens) - overlap
                ):
                    shared_positions = [
                        start + i
                        for i, token in enumerate(window)
                        if token in source_tokens
                    ]
                    match_count = int((minhashes == source_minhashes).sum())
                    for word in range(shared_positions[0], shared_positions[-1] + 5):
                        votes[doc_id, word] = max(
                            votes.get((doc_id, word), 0), match_count
                        )
            for token in distinct:
                inverted_index[token].append(len(seen_passages))
            seen_passages.append((doc_id, distinct, minhashes))
    return votes


def _removed_words(spark, corpus: list[tuple]) -> set[tuple]:
    texts = dict(corpus)
    return {
        (row.doc_id, word)
        for row in drop_repeated_passages(documents(spark, corpus)).collect()
        for span in row.repeats
        for word in range(
            *(len(words_of(texts[row.doc_id][:offset])) for offset in span)
        )
    }


def test_finds_near_duplicates_regardless_of_where_shingles_first_occur(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "_FIRST_REACH", 1)
    monkeypatch.setattr(passages, "_SOURCES_AT_ONCE", 16)
    corpus = _near_duplicate_corpus()
    removed = _removed_words(spark, corpus)
    votes = _near_duplicate_words(corpus)
    assert {word for word in votes if votes[word] >= 2} <= removed <= votes.keys()
    assert len(removed) >= 0.99 * len(votes)


def test_finds_minimum_length_passages_edited_at_any_position(spark):
    rng = random.Random(7)
    originals = [generate_random_words(rng, 50) for _ in range(500)]
    copies = [
        [*words[: n % 50], "x", *words[n % 50 + 1 :]]
        for n, words in enumerate(originals)
    ]
    corpus = list(enumerate(map(" ".join, originals + copies)))
    detected = {doc_id - 500 for doc_id, _ in _removed_words(spark, corpus)}
    assert min(detected) >= 0 and len(detected) >= 0.95 * 500
    assert sum(not 5 <= copy_index % 50 < 45 for copy_index in detected) >= 0.95 * 100


def test_removes_repeats_from_documents_table(spark, data_dir):
    corpus = rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    result = {row.doc_id: row for row in repeated_passages(spark, data_dir).collect()}
    _assert_complete_and_sound(corpus, result)
    assert any(row.removed_words for row in result.values())


def test_handles_edge_case_rows(spark):
    duplicate_df = documents(spark, [(None, f"Quote: {LONG_TEXT}")])
    docs = make_edge_case_documents(spark, "repeats").unionByName(
        duplicate_df, allowMissingColumns=True
    )
    result = drop_repeated_passages(docs).collect()
    assert_passed_through([row for row in result if not row.repeats])
    modified_rows = [
        (row.text, row.removed_words, row.source_ids) for row in result if row.repeats
    ]
    assert modified_rows == [("Quote: ", 150_000, [7])]


def test_duplicate_rows_get_same_result_and_do_not_match_each_other(spark):
    passage = " ".join(generate_random_words(random.Random(8), 60))
    result = drop_repeated_passages(
        documents(spark, [(1, passage), (2, f"So {passage}")] * 2)
    )
    assert rows(result, "doc_id", "text") == [(1, passage)] * 2 + [(2, "So ")] * 2


def _shared_passage_corpus() -> list[tuple]:
    passage = " ".join(generate_random_words(random.Random(9), 200))
    return [(doc_id, f"before{doc_id} {passage}") for doc_id in range(6)]


def test_passages_removed_in_first_pass_are_not_stored_for_later_searches(
    spark, monkeypatch
):
    original_all_cuts = passages._all_cuts
    stored_bytes = []

    def record_stored_bytes(*args):
        stored_bytes.extend(
            len(row.tokens) for row in args[-4].select("tokens").collect()
        )
        return original_all_cuts(*args)

    monkeypatch.setattr(passages, "_all_cuts", record_stored_bytes)
    result = drop_repeated_passages(documents(spark, _shared_passage_corpus()))
    assert sorted(row.removed_words for row in result.collect()) == [0] + [200] * 5
    # Only the passage starting at each document's unique first word can still be unresolved.
    assert len(stored_bytes) == 6 and max(stored_bytes) <= 8 * 50


def test_cleans_up_shuffle_files_after_each_step(spark, monkeypatch):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    original_keep = Scratch.keep
    original_conf = spark.conf.getAll

    def keep_and_check(scratch, df):
        files_before = list_shuffle_files()
        materialized_df = original_keep(scratch, df)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before:
            assert time.monotonic() < deadline
            time.sleep(0.02)
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", keep_and_check)
    drop_repeated_passages(documents(spark, _shared_passage_corpus()))
    assert spark.conf.getAll == original_conf


def test_handles_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_config_rejects_more_votes_than_hashes():
    with pytest.raises(ValueError):
        PassageSearchConfig(hashes=2, votes=3)
