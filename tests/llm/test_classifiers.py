"""Tests for the quality and toxicity classifiers: held-out recall and model-specific behavior."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from radiocov.llm import quality, queries, toxicity
from radiocov.llm.quality import forward_backward, score_quality, train_quality
from radiocov.llm.tables import read_corpus_table
from radiocov.llm.toxicity import (
    TermIndex,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from radiocov.sources.scratch import temporary_scratch
from tests.compare import rows
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_random_words,
    words_of,
)

_QUERIES = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]
_MODELS = [
    (train_quality, score_quality, "quality"),
    (train_toxicity, score_toxicity, "toxicity"),
]


def _make_labels_df(spark, id_label_pairs):
    labels_df = spark.createDataFrame(
        list(id_label_pairs), "doc_id bigint, quality int"
    ).coalesce(1)
    return labels_df.selectExpr("*", "quality AS toxic")


def _make_random_model(slots: int) -> ToxicityModel:
    """Build a random model whose pairwise interactions matter as much as its linear weights.

    A few common words get dedicated slots.
    """
    rng = np.random.default_rng(0)
    term_index = TermIndex(
        np.unique(toxicity._hash_terms(pa.array(["the of and a"]))[1]), slots
    )
    weights = rng.normal(0, 0.03, slots)
    factors = rng.normal(0, 0.5, (4, slots))
    return ToxicityModel(term_index, rng.random(slots), -1.0, weights, factors)


@pytest.mark.parametrize(("query", "label"), _QUERIES)
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, query, label):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    scored_df = query(spark, large_data_dir).join(
        read_corpus_table(spark, large_data_dir, "labels"), "doc_id"
    )
    # Low-quality documents labelled toxic have often lost their toxic words, so exclude them.
    eval_df = scored_df.filter(
        "quality = 1 OR toxic = 0" if label == "toxic" else "true"
    )
    hits_df = eval_df.filter("held_out").selectExpr(
        label, f"int(predicted = {label}) AS hit"
    )
    recalls = dict(hits_df.groupBy(label).avg("hit").collect())
    assert recalls[0] > 0.97 and recalls[1] > 0.97


@pytest.mark.parametrize(("query", "label"), _QUERIES)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, tmp_path, query, label
):
    scores_df = query(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(query(spark, str(tmp_path))) == rows(scores_df)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 1, (2, 2))
    bounds = np.array([0, 1, 8, 11])
    marginals, _, _ = forward_backward(scores, transitions, bounds)
    for start, stop in pairwise(bounds):
        labellings = np.array(list(product((0, 1), repeat=stop - start)))
        transition_scores = transitions[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(labellings @ scores[start:stop] + transition_scores)
        assert np.allclose(marginals[start:stop], weights @ labellings / weights.sum())


def test_quality_scores_match_reference_forward_backward(spark, data_dir, monkeypatch):
    models, original_fit = [], quality._fit
    monkeypatch.setattr(
        quality, "_fit", lambda *args: models.append(original_fit(*args)) or models[0]
    )
    scores = dict(rows(queries.quality_scores(spark, data_dir), "doc_id", "score"))
    weights = models[0].weights
    transitions = np.exp(models[0].transitions)
    for doc_id, text in rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        line_features = quality._extract_line_features(pa.array([text])).features
        windows = zip(
            line_features,
            [line_features[0], *line_features],
            [*line_features[1:], line_features[-1]],
        )
        emissions = [
            np.array([1, np.exp(weights @ np.r_[1, *features])]) for features in windows
        ]
        forward, backward = [emissions[0]], [np.ones(2)]
        for fwd_emission, bwd_emission in zip(
            emissions[1:], emissions[:0:-1], strict=True
        ):
            forward.append(forward[-1] / forward[-1].sum() @ transitions * fwd_emission)
            backward.append(
                transitions @ (bwd_emission * backward[-1] / backward[-1].sum())
            )
        posteriors = np.array(forward) * backward[::-1]
        lengths = [len("".join(words_of(line)).encode()) for line in text.split("\n")]
        expected = (
            posteriors[:, 1] / posteriors.sum(axis=1) @ lengths / max(sum(lengths), 1)
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-9)


def test_quality_training_uses_every_line(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_fit", lambda features, labels, bounds: labels.tolist()
    )
    docs_df = documents(spark, [(1, "line\n" * 499), (2, "line")])
    assert (
        sorted(train_quality(docs_df, _make_labels_df(spark, [(1, 1), (2, 0)])))
        == [0] + [1] * 500
    )


def test_document_quality_is_length_weighted_mean_of_line_quality(spark):
    rng = random.Random(1)

    def make_lines(count: int, is_good: int, words: int = 12) -> list[str]:
        separator, suffix = (" ", ".") if is_good else (" | ", "")
        return [
            separator.join(generate_random_words(rng, words)) + suffix
            for _ in range(count)
        ]

    corpus = [
        (i, "\n".join(make_lines(6, i % 2, rng.randint(5, 30)))) for i in range(200)
    ]
    labels_df = _make_labels_df(spark, ((i, i % 2) for i in range(200)))
    model = train_quality(documents(spark, corpus), labels_df)
    mixed_lines = make_lines(5, True, words=30) + make_lines(5, False, words=8)
    row = score_quality(documents(spark, [(0, "\n".join(mixed_lines))]), model).first()
    assert [round(line_score) for line_score in row.line_quality] == [1] * 5 + [0] * 5
    lengths = [len(line.replace(" ", "")) for line in mixed_lines]
    assert row.quality == pytest.approx(np.average(row.line_quality, weights=lengths))


def test_learns_term_interactions_that_are_not_linearly_separable(spark):
    # Synthetic XOR data: each word is toxic when paired with one group and benign with the other.
    label_by_pair = dict(
        zip(product(("blorp", "snarf"), ("zorks", "quibs")), (1, 0, 0, 1), strict=True)
    )
    rng = random.Random(2)
    pairs = [*label_by_pair] * 150
    corpus = [
        (i, " ".join([*generate_random_words(rng, 10), *pair]))
        for i, pair in enumerate(pairs)
    ]
    labels_df = _make_labels_df(
        spark, ((i, label_by_pair[pair]) for i, pair in enumerate(pairs[:400]))
    )
    model = train_toxicity(documents(spark, corpus), labels_df)
    scored_rows = score_toxicity(documents(spark, corpus[400:]), model).collect()
    assert [round(row.toxicity) for row in scored_rows] == [
        label_by_pair[pair] for pair in pairs[400:]
    ]

    for row in scored_rows:
        features = model.terms.find(pa.array([row.text]))
        log_odds = model.bias + model.weights[features.slots] @ features.amounts
        interaction_inputs = zip(
            features.slots, model.pair_amounts(features), strict=True
        )
        for (slot_a, x), (slot_b, y) in combinations(interaction_inputs, 2):
            log_odds += x * y * model.factors[:, slot_a] @ model.factors[:, slot_b]
        assert row.toxicity == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_toxicity_scores_match_reference_pairwise_sum(spark, data_dir, monkeypatch):
    model = _make_random_model(slots=512)
    monkeypatch.setattr(queries, "toxicity_model", lambda *args: model)
    scores = dict(rows(queries.toxicity_scores(spark, data_dir), "doc_id", "score"))

    @cache
    def get_slots(word: str) -> list[int]:
        dedicated = model.terms.owners.tolist()
        hashes = toxicity._hash_terms(pa.array([word]))[1]
        shared_slots = range(len(dedicated), model.terms.size)
        return [
            (
                dedicated.index(h)
                if h in dedicated
                else shared_slots[h % len(shared_slots)]
            )
            for h in hashes
        ]

    for doc_id, text in rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = words_of(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", text.lower())
        )
        slot_counts = Counter(slot for word in words for slot in get_slots(word))
        slots = [*slot_counts]
        values = np.array([3 * count / (count + 2) for count in slot_counts.values()])
        weighted_values = values * model.salience[slots]
        vectors = (
            model.factors[:, slots]
            * weighted_values
            / max(np.linalg.norm(weighted_values) / 2, 1)
        )
        interaction_sum = np.triu(vectors.T @ vectors, 1).sum()
        log_odds = model.bias + model.weights[slots] @ values + interaction_sum
        assert scores[doc_id] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_distributed_gradient_matches_finite_differences(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 1)
    model = _make_random_model(slots=16)
    rng = random.Random(4)
    texts = [
        None,
        "",
        *(" ".join(generate_random_words(rng, length)) for length in range(1, 39)),
    ]
    labels = np.arange(len(texts)) % 2
    examples = zip(range(len(texts)), texts, labels.tolist(), strict=True)
    sample_df = spark.createDataFrame(
        list(examples), "id bigint, text string, label int"
    )
    with temporary_scratch(spark) as scratch:
        blocks_df = toxicity._build_training_blocks(sample_df, model.terms, 8, scratch)
        assert blocks_df.count() > blocks_df.rdd.getNumPartitions() > 1
        loss_and_gradient = toxicity._sum_over_blocks(
            blocks_df, model.loss_and_gradient, 2 + 5 * 16
        )

    def compute_loss(delta: np.ndarray) -> float:
        params = np.r_[model.bias, model.weights, model.factors.ravel()] + delta
        (bias,), weights, factors = np.split(params, [1, 17])
        perturbed_model = replace(
            model, bias=bias, weights=weights, factors=factors.reshape(4, 16)
        )
        return -np.log(abs(1 - labels - perturbed_model.score(pa.array(texts)))).sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(1 + 5 * 16)
    ]
    assert loss_and_gradient == pytest.approx(
        [compute_loss(0), *numerical_gradient], abs=1e-4
    )


def test_fixed_size_model_learns_vocabulary_exceeding_dedicated_slots(spark):
    # Synthetic words stand in for toxic ones. Only 32 of their 600 terms can get a dedicated slot.
    rng = random.Random(5)
    toxic_words = ["".join(rng.choices("bcdfghjkpqvwxz", k=9)) for _ in range(200)]
    texts = [f"fine {word}" for word in toxic_words] * 2 + ["fine"] * 1200
    labels_df = _make_labels_df(
        spark, ((i, int(text != "fine")) for i, text in enumerate(texts))
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df, slots=64)
    assert (len(model.terms.owners), len(model.weights), model.factors.shape) == (
        32,
        64,
        (4, 64),
    )
    assert model.score(pa.array([*texts[:200], "fine"])).round().tolist() == [
        1
    ] * 200 + [0]


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # Synthetic words stand in for toxic ones.
    rng = random.Random(3)
    toxic_words = ["".join(rng.choices("bcdfghjkpqvwxz", k=9)) for _ in range(600)]
    texts = [f"fine {word}" for word in toxic_words] * 4 + ["fine"] * 7200
    labels_df = _make_labels_df(
        spark, ((i, int(text != "fine")) for i, text in enumerate(texts))
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    scored_rows = score_toxicity(
        documents(spark, enumerate([*texts[:600], "fine"])), model
    ).collect()
    assert [round(row.toxicity) for row in scored_rows] == [1] * 600 + [0]


def test_learns_interactions_of_neutral_terms_among_more_frequent_terms(spark):
    # Synthetic XOR data: each word is toxic with one group only, and rarer than any filler word.
    label_by_pair = dict(
        zip(product(("blorp", "snarf"), ("zorks", "quibs")), (1, 0, 0, 1), strict=True)
    )
    filler = [f"w{i}" for i in range(600)]
    pairs = [*label_by_pair] * 100
    corpus = [(i, " ".join([*filler, *pair])) for i, pair in enumerate(pairs)]
    labels_df = _make_labels_df(
        spark, ((i, label_by_pair[pair]) for i, pair in enumerate(pairs))
    )
    model = train_toxicity(documents(spark, corpus), labels_df)
    scored_rows = score_toxicity(documents(spark, corpus[:4]), model).collect()
    assert [round(row.toxicity) for row in scored_rows] == [*label_by_pair.values()]


@pytest.mark.parametrize(("train", "score", "name"), _MODELS)
def test_handles_edge_case_rows_and_labels(spark, train, score, name):
    docs_df = make_edge_case_documents(spark, name, "label")
    labels_df = _make_labels_df(
        spark, [(1, 0), (4, 1), (4, 1), (5, 0), (5, 1), (6, None), (None, 1), (7, 1)]
    )
    result = score(docs_df, train(docs_df, labels_df)).collect()
    assert_passed_through(result)
    scores = [row[name] for row in result]
    assert all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert name != "quality" or scores[0] == 0


@pytest.mark.parametrize(("train", "score", "name"), _MODELS)
def test_handles_empty_input(spark, train, score, name):
    model = train(documents(spark, []), _make_labels_df(spark, []))
    assert score(documents(spark, []), model).collect() == []
    untrained_score = score(documents(spark, [(1, "Any text")]), model).first()[name]
    assert untrained_score == pytest.approx(
        0.5 if name == "quality" else 0.05, abs=0.01
    )
