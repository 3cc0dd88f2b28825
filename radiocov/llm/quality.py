"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its odds depend on its own features and on the features and
labels of the adjacent lines. The forward-backward algorithm gives each line's marginal probability
of being good, and the document score is the mean of these, weighted by line length.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from radiocov.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_row_ids,
    split_words,
    count_row_values,
    encode_utf8,
)
from radiocov.llm.frames import string_column, with_arrow_columns
from radiocov.llm.training import sample_labelled_docs, minimise_lbfgs

# Character classes whose fraction of a line is a feature: uppercase letters, digits, prose
# punctuation, emphasis marks, menu and table separators, and markup or noise symbols.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|\t/\\",
    "#$%&*+<=>@[]^_`{}~",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_CHARACTER_KINDS, 1) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b".!?\"'")
_LINE_FEATURES = len(_CHARACTER_KINDS) + 7
_HASH_BITS = 36
_PENALTY = 1.0


@dataclass(frozen=True, eq=False)
class _LineFeatures:
    """Per-line features for a batch of texts. Line length is the total bytes of its words."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    text_bytes, text_bounds = encode_utf8(texts, after=b"\n")
    line_bounds = np.concatenate(([0], np.flatnonzero(text_bytes == ord("\n")) + 1))
    bounds = line_bounds.searchsorted(text_bounds)
    num_lines = len(line_bounds) - 1

    words = split_words(texts)
    hashes = words.hashes() >> (64 - _HASH_BITS)
    word_bounds = words.starts.searchsorted(line_bounds)
    word_line_ids = offsets_to_row_ids(word_bounds)
    word_counts = np.diff(word_bounds)
    lengths = np.bincount(word_line_ids, words.lengths, num_lines)

    def word_fraction(
        line_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_ids, weights, num_lines) / np.maximum(word_counts, 1)

    kinds = np.frombuffer(text_bytes.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    positions = np.flatnonzero(kinds > 0)
    num_kinds = len(_CHARACTER_KINDS)
    bin_ids = (
        (line_bounds.searchsorted(positions, "right") - 1) * num_kinds
        + kinds[positions]
        - 1
    )
    char_counts = np.bincount(bin_ids, minlength=num_lines * num_kinds).reshape(
        num_lines, num_kinds
    )

    ends_sentence = np.zeros(num_lines)
    last_word_idx = word_bounds[1:][word_counts > 0] - 1
    final_bytes = text_bytes[
        words.starts[last_word_idx] + words.lengths[last_word_idx] - 1
    ]
    ends_sentence[word_counts > 0] = np.isin(final_bytes, _SENTENCE_ENDS)

    line_hashes = np.diff(counts_to_offsets(hashes)[word_bounds]) % (1 << _HASH_BITS)
    _, group_ids, group_sizes = np.unique(
        offsets_to_row_ids(bounds) << _HASH_BITS | line_hashes,
        return_inverse=True,
        return_counts=True,
    )
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        word_line_ids[1:] == word_line_ids[:-1]
    )
    term_line_ids, _, term_counts = count_row_values(word_line_ids, hashes, _HASH_BITS)
    features = (
        np.sqrt(char_counts / np.maximum(lengths, 1)[:, None]),
        np.log1p(lengths) / 5,
        np.log1p(lengths / np.maximum(word_counts, 1)) / 2,
        word_fraction(word_line_ids[words.lengths <= 3]),
        word_fraction(word_line_ids[1:][repeats_previous]),
        word_fraction(term_line_ids, term_counts - 1),
        (group_sizes[group_ids] > 1) & (word_counts > 0),
        ends_sentence,
    )
    return _LineFeatures(np.column_stack(features), lengths, bounds)


def _with_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Stack a bias term with the features of the current, previous and next lines.

    At either end of a sequence, the current line is used in place of the missing neighbour.
    """
    line_ids = np.arange(len(features))
    seq_ids = offsets_to_row_ids(bounds)
    prev_features = features[np.maximum(line_ids - 1, bounds[seq_ids])]
    next_features = features[np.minimum(line_ids + 1, bounds[seq_ids + 1] - 1)]
    return np.column_stack(
        (np.ones(len(features)), features, prev_features, next_features)
    )


def _filtered_odds(
    odds: np.ndarray, potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each line's odds of being good, given that line and the preceding ones.

    ``positions`` is each line's index within its sequence. The odds come from prefix products of
    2 x 2 matrices. A parallel scan that doubles its stride on each pass computes them for all
    sequences at once, in a number of passes logarithmic in the longest sequence's length.
    """
    products = np.where(positions == 0, 1.0, potentials[:, :, None])
    products[:, 1] *= odds
    stride = 1
    while (line_ids := np.flatnonzero(positions >= stride)).size:
        left = products[:, :, line_ids - stride]
        right = products[:, :, line_ids]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, line_ids] = combined / combined[0, 0]
        stride *= 2
    return products[0, 1] / products[0, 0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good, and its forward and backward odds.

    Both odds include the line itself. The log-weight of a label sequence is the sum of ``scores``
    over its good lines, plus ``transitions[a, b]`` for each transition from label ``a`` to label
    ``b``, where 0 is bad and 1 is good.
    """
    odds = np.exp(np.clip(scores, -50, 50))
    potentials = np.exp(np.clip(transitions, -25, 25))
    line_ids = np.arange(len(scores))
    seq_ids = offsets_to_row_ids(bounds)
    forward = _filtered_odds(odds, potentials, line_ids - bounds[seq_ids])
    backward = _filtered_odds(
        odds[::-1], potentials.T, (bounds[seq_ids + 1] - 1 - line_ids)[::-1]
    )[::-1]
    marginal_odds = forward * backward / odds
    return marginal_odds / (1 + marginal_odds), forward, backward


@dataclass(frozen=True, eq=False)
class QualityModel:
    """CRF parameters: feature weights for a line and its neighbours, and transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        lines = _extract_line_features(texts)
        scores = (
            _with_neighbour_features(lines.features, lines.bounds) * self.weights
        ).sum(axis=1)
        probs, _, _ = forward_backward(scores, self.transitions, lines.bounds)
        row_ids = offsets_to_row_ids(lines.bounds)
        lengths = np.maximum(np.bincount(row_ids, lines.lengths), 1)
        return np.bincount(row_ids, probs * lines.lengths) / lengths, to_list_array(
            probs, lines.bounds
        )


def _fit(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray) -> QualityModel:
    """Maximise the L2-regularised conditional log-likelihood of the labelled sequences."""
    inputs = _with_neighbour_features(features, bounds)
    non_first = np.setdiff1d(np.arange(len(labels)), bounds)
    prev_labels = labels[non_first - 1]
    observed_transitions = np.bincount(2 * prev_labels + labels[non_first], minlength=4)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4].reshape(2, 2)
        probs, forward, backward = forward_backward(
            inputs @ params[4:], transitions, bounds
        )
        # The sequence likelihood factorises into P(label | previous label, remaining lines).
        log_odds = np.log(backward)
        log_odds[non_first] += transitions[prev_labels, 1] - transitions[prev_labels, 0]
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()

        pairwise = np.repeat(
            np.exp(transitions - transitions.max())[:, :, None], len(non_first), axis=2
        )
        pairwise[1] *= forward[non_first - 1]
        pairwise[:, 1] *= backward[non_first]
        expected_transitions = (
            (pairwise / pairwise.sum(axis=(0, 1))).sum(axis=2).ravel()
        )
        gradient = np.concatenate(
            (expected_transitions - observed_transitions, (probs - labels) @ inputs)
        )
        return loss + _PENALTY * (params @ params) / 2, gradient + _PENALTY * params

    params = minimise_lbfgs(objective, np.zeros(4 + inputs.shape[1]), steps=80)
    return QualityModel(params[4:], params[:4].reshape(2, 2))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_examples: int = 6_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a model on at most ``max_examples`` documents labelled 1 (good) or 0 (bad).

    Every line is used and inherits its document's label. Documents are concatenated in pairs so
    that the model also sees label transitions within a sequence. Null labels are ignored and
    duplicate labels are resolved by vote. With no examples, every line is good with probability 0.5.
    """

    def extract_features(texts: pa.Array) -> list:
        lines = _extract_line_features(texts)
        return [to_list_array(lines.features.ravel(), lines.bounds * _LINE_FEATURES)]

    sample_df = sample_labelled_docs(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    sample_df = sample_df.withColumn("lot", xxhash64("id"))
    features_df = with_arrow_columns(
        sample_df, extract_features, "features array<double>", "text"
    )
    examples = features_df.select("lot", "label", "features").toArrow().sort_by("lot")

    features = examples["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy() // _LINE_FEATURES
    bounds = counts_to_offsets(line_counts)
    return _fit(
        features.flatten().to_numpy().reshape(-1, _LINE_FEATURES),
        np.repeat(examples["label"].to_numpy(), line_counts),
        np.union1d(bounds[::2], bounds[-1:]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and per-line ``line_quality`` scores, without a shuffle.

    Texts are never truncated. Null, empty and blank texts have quality 0, and identical texts get
    identical scores. All rows are preserved, including duplicates. Empty input returns no rows.
    """
    schema = "quality double, line_quality array<double>"
    return with_arrow_columns(docs, model.score, schema, string_column(text_col))
