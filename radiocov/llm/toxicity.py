"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. A text's log-odds are the sum of its term weights
plus the pairwise dot products of their vectors. An insult combined with the mention of a group can
therefore score higher than the two do separately, which a linear model cannot express.

Weights and vectors are stored in a table with a fixed number of slots, and every term maps to one.
The most informative terms get dedicated slots, so a long text does not match an insult through a
hash collision. All other terms share the remaining slots by feature hashing. Spark holds the
training examples and aggregates the gradient at each step, so the optimiser only handles arrays
sized by the table.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_valid_utf8, pmod

from radiocov.functions.sql import literal, named_exprs
from radiocov.llm.arrays import (
    WHITESPACE,
    to_list_array,
    hash_spans,
    mix64,
    offsets_to_row_ids,
    split_words,
    count_row_values,
)
from radiocov.llm.frames import string_column, with_arrow_columns
from radiocov.llm.training import sample_labelled_docs, minimise_lbfgs
from radiocov.sources.scratch import Scratch, temporary_scratch

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_STEM_BYTES = (5, 7)
# Wide enough that even a very long text is unlikely to have a hash collision with a toxic term.
_TERM_BITS = 48
_SLOT_BITS = 31

_PRIOR_LOG_ODDS = -3.0
# Critical value of the likelihood-ratio statistic at the 1% significance level.
_CREDIBLE_EVIDENCE = 6.63
_WEIGHT_PENALTY, _FACTOR_PENALTY = 4.0, 10.0
_SMOOTHING = 0.1
# Typical label variance under a mostly accurate model. Only used to precondition the optimiser.
_USUAL_VARIANCE = 0.02
# Kept below the factor penalty, so overfitting one text's interactions never lowers the objective.
_MAX_SQUARED_LENGTH = 4.0

# Each example adds a fixed byte overhead, so that blocks of empty texts are bounded too.
_BLOCK_BYTES, _EXAMPLE_BYTES = 1 << 20, 64
_BLOCKS_PER_TASK, _MAX_TASKS = 2, 64
# Sums use fixed-point arithmetic at this resolution, so they do not depend on block order.
_RESOLUTION = 2.0**-24


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and its prefix stems, which match inflections."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    row_ids = [offsets_to_row_ids(words.bounds)]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths >= stem_length)
        row_ids.append(row_ids[0][long_word_idx])
        starts = words.starts[long_word_idx]
        hashes.append(
            mix64(hash_spans(words.data, starts, np.full_like(starts, stem_length)))
        )
    return np.concatenate(row_ids), (np.concatenate(hashes) >> (64 - _TERM_BITS)).view(
        np.int64
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True, eq=False)
class _SparseTermCounts:
    """Term frequencies (``times``) by row and slot for ``count`` texts, in row-sorted COO format."""

    rows: np.ndarray
    slots: np.ndarray
    times: np.ndarray
    count: int

    @cached_property
    def amounts(self) -> np.ndarray:
        """Saturated term frequencies: 1 for a single occurrence, approaching 3 for many."""
        return 3 * self.times / (self.times + 2)

    def by_text(self, values: np.ndarray) -> np.ndarray:
        offsets = self.rows.searchsorted(np.arange(self.count + 1))
        sums = np.zeros(self.count)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
        return sums


@dataclass(frozen=True, eq=False)
class TermIndex:
    """Maps terms to ``size`` slots. Sorted ``owners`` get the first ones; others share the rest."""

    owners: np.ndarray
    size: int

    def find(self, texts: pa.Array) -> _SparseTermCounts:
        row_ids, hashes = _hash_terms(texts)
        dedicated_slots = (
            pc.index_in(hashes, pa.array(self.owners)).fill_null(-1).to_numpy()
        )
        shared_slots = len(self.owners) + hashes % (self.size - len(self.owners))
        row_ids, slots, counts = count_row_values(
            row_ids,
            np.where(dedicated_slots < 0, shared_slots, dedicated_slots),
            _SLOT_BITS,
        )
        return _SparseTermCounts(row_ids, slots.view(np.int64), counts, len(texts))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A bias and, per slot, a weight, a ``factors`` column and a ``salience`` interaction scale."""

    terms: TermIndex
    salience: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def pair_amounts(self, features: _SparseTermCounts) -> np.ndarray:
        """Return interaction feature values, norm-clipped because long texts have many pairs."""
        values = features.amounts * self.salience[features.slots]
        clip_ratio = np.maximum(features.by_text(values**2) / _MAX_SQUARED_LENGTH, 1)
        return values * (clip_ratio**-0.5)[features.rows]

    def log_odds(
        self, features: _SparseTermCounts, pair_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and the weighted sum of its terms' latent vectors."""
        factor_sums = np.array(
            [
                features.by_text(factor[features.slots] * pair_values)
                for factor in self.factors
            ]
        )
        self_interactions = ((self.factors**2).sum(axis=0) / 2)[
            features.slots
        ] * pair_values**2
        unary_sums = features.by_text(
            self.weights[features.slots] * features.amounts - self_interactions
        )
        return self.bias + unary_sums + (factor_sums**2).sum(axis=0) / 2, factor_sums

    def loss_and_gradient(
        self, features: _SparseTermCounts, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log loss followed by the bias, weight and factor gradients in one array."""

        def sum_by_slot(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.slots, values, self.terms.size)

        pair_values = self.pair_amounts(features)
        log_odds, factor_sums = self.log_odds(features, pair_values)
        errors = _sigmoid(log_odds) - labels
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        term_errors = errors[features.rows]
        pair_errors = term_errors * pair_values
        interaction_grads = np.array(
            [
                sum_by_slot(pair_errors * factor_sum[features.rows])
                for factor_sum in factor_sums
            ]
        )
        factor_grads = (
            interaction_grads - sum_by_slot(pair_errors * pair_values) * self.factors
        )
        return np.r_[
            loss,
            errors.sum(),
            sum_by_slot(term_errors * features.amounts),
            factor_grads.ravel(),
        ]

    def score(self, texts: pa.Array) -> np.ndarray:
        features = self.terms.find(texts)
        return _sigmoid(self.log_odds(features, self.pair_amounts(features))[0])


def _select_informative_terms(
    sample_df: DataFrame, base_rate: float, count: int
) -> np.ndarray:
    """Return sorted hashes of the top ``count`` terms in multiple texts, ranked by chi-squared."""

    def extract_distinct_terms(texts: pa.Array) -> list:
        row_ids, terms, _ = count_row_values(*_hash_terms(texts), _TERM_BITS)
        return [
            to_list_array(
                terms.view(np.int64), row_ids.searchsorted(np.arange(len(texts) + 1))
            )
        ]

    top_terms_df = (
        with_arrow_columns(
            sample_df, extract_distinct_terms, "terms array<bigint>", "text"
        )
        .selectExpr("explode(terms) AS term", "label")
        .groupBy("term")
        .agg(*named_exprs(texts="count(*)", hits="sum(label)"))
        .filter("texts > 1")
        .orderBy(
            expr(f"pow(hits - {literal(base_rate)} * texts, 2) / texts").desc(), "term"
        )
        .limit(count)
    )
    return np.sort(top_terms_df.toArrow()["term"].to_numpy())


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialise counts or indices in the narrowest dtype, since every training step reads them."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_uints(blob: pa.BinaryScalar, count: int) -> np.ndarray:
    data = blob.as_buffer()
    return np.frombuffer(data, f"u{len(data) // count if count else 1}").astype(
        np.int64
    )


def _build_training_blocks(
    sample_df: DataFrame, term_index: TermIndex, size_bytes: int, scratch: Scratch
) -> DataFrame:
    """Persist the examples as sparse matrix blocks, assigned deterministically by id hash."""

    def encode_block(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("id")
        features = term_index.find(examples["text"].combine_chunks())
        arrays = {
            "labels": examples["label"].to_numpy(),
            "lengths": np.bincount(features.rows, minlength=features.count),
            "slots": features.slots,
            "times": features.times,
        }
        return pa.table(
            {name: [_pack_uints(values)] for name, values in arrays.items()}
        )

    num_blocks = size_bytes // _BLOCK_BYTES + 1
    parallelism = sample_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_blocks // _BLOCKS_PER_TASK + 1, parallelism, _MAX_TASKS)
    blocks_df = (
        sample_df.withColumn("block", pmod(F.hash("id"), lit(num_blocks)))
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            encode_block, "labels binary, lengths binary, slots binary, times binary"
        )
    )
    return scratch.keep(blocks_df).coalesce(num_partitions)


def _sum_over_blocks(
    blocks: DataFrame,
    block_fn: Callable[[_SparseTermCounts, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``block_fn`` to each block's examples and sum the resulting length-``size`` arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for labels, lengths, *feature_blobs in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            num_examples = len(labels.as_buffer())
            row_ids = np.repeat(
                np.arange(num_examples), _unpack_uints(lengths, num_examples)
            )
            features = _SparseTermCounts(
                row_ids,
                *(_unpack_uints(blob, len(row_ids)) for blob in feature_blobs),
                num_examples,
            )
            block_result = block_fn(features, _unpack_uints(labels, num_examples))
            total += np.rint(block_result / _RESOLUTION).astype(np.int64)
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = blocks.mapInArrow(sum_partition, "total binary").collect()
    partial_sums = (np.frombuffer(row.total, np.int64) for row in partition_totals)
    return sum(partial_sums, np.zeros(size, np.int64)) * _RESOLUTION


def _compute_weighted_squared_lifts(
    holders: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    """Return each slot's squared log-odds lift, weighted by the confidence that it is significant.

    Both arguments have one row per label: ``holders`` has each slot's document frequency, and
    ``examples`` has the total number of texts.
    """
    class_priors = (examples + 0.5) / (examples.sum() + 1)
    g_statistic = 2 * sum(
        (
            observed
            * np.log(
                np.maximum(observed, 1)
                / (np.maximum(observed.sum(axis=0), 1) * class_priors)
            )
        ).sum(axis=0)
        for observed in (holders, examples - holders)
    )
    log_clean, log_toxic = np.log1p(holders / class_priors)
    in_multiple_texts = holders.sum(axis=0) > 1
    return (
        (log_toxic - log_clean) ** 2
        * _sigmoid(g_statistic - _CREDIBLE_EVIDENCE)
        * in_multiple_texts
    )


def _fit(
    blocks: DataFrame,
    term_index: TermIndex,
    examples: int,
    toxic: int,
    rank: int,
    steps: int,
) -> ToxicityModel:
    """Fit the model by minimising the regularised log loss.

    A smoothed L1 penalty keeps most weights near zero, and is stronger for slots with low lift.
    A slot has high salience if it has high lift or occurs in about half of the texts, which a
    neutral term must for its interactions to be detectable.
    """
    size = term_index.size

    def count_doc_freqs(features: _SparseTermCounts, labels: np.ndarray) -> np.ndarray:
        return np.bincount(
            labels[features.rows] * size + features.slots, minlength=2 * size
        )

    doc_freqs = _sum_over_blocks(blocks, count_doc_freqs, 2 * size).reshape(2, size)
    lifts = _compute_weighted_squared_lifts(
        doc_freqs, np.array([[examples - toxic], [toxic]])
    )
    doc_fractions = doc_freqs.sum(axis=0) / max(examples, 1)
    salience = np.sqrt(
        np.maximum(4 * doc_fractions * (1 - doc_fractions), lifts / (lifts + 1))
    )
    l1_penalties = _WEIGHT_PENALTY / (lifts + 0.05)

    # Every step is a Spark job. Diagonal preconditioning greatly reduces the number of steps.
    loss_curvature = _USUAL_VARIANCE * doc_freqs.sum(axis=0)
    weight_curvature = l1_penalties / _SMOOTHING + loss_curvature
    factor_curvature = _FACTOR_PENALTY + loss_curvature * salience**2
    scales = (
        np.r_[
            1 + _USUAL_VARIANCE * examples,
            weight_curvature,
            np.tile(factor_curvature, rank),
        ]
        ** -0.5
    )

    def build_model(params: np.ndarray) -> ToxicityModel:
        bias, weights, factors = np.split(params * scales, [1, 1 + size])
        return ToxicityModel(
            term_index, salience, bias[0], weights, factors.reshape(rank, size)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        loss_and_grad = _sum_over_blocks(
            blocks, model.loss_and_gradient, 1 + len(params)
        )
        magnitudes = np.hypot(model.weights, _SMOOTHING)
        bias_offset = model.bias - _PRIOR_LOG_ODDS
        factors = model.factors.ravel()
        penalty = (bias_offset**2 + _FACTOR_PENALTY * (factors @ factors)) / 2
        penalty += l1_penalties @ (magnitudes - _SMOOTHING)
        penalty_grad = np.r_[
            bias_offset,
            l1_penalties * model.weights / magnitudes,
            _FACTOR_PENALTY * factors,
        ]
        return loss_and_grad[0] + penalty, (loss_and_grad[1:] + penalty_grad) * scales

    initial_factors = np.random.default_rng(0).normal(0, 0.05, (rank, size)) * salience
    initial_params = np.r_[_PRIOR_LOG_ODDS, np.zeros(size), initial_factors.ravel()]
    return build_model(
        minimise_lbfgs(objective, initial_params / scales, steps, tolerance=1e-4)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    slots: int = 1 << 14,
    rank: int = 4,
    steps: int = 60,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on all terms in the full text of at most ``max_examples`` labelled documents.

    The model has ``slots`` weights and latent vectors of length ``rank``, regardless of vocabulary
    size. Up to half of the slots are dedicated to a single term. Training stops when the loss
    converges, or after ``steps`` iterations.

    Null labels are ignored and duplicate labels are resolved by majority vote. With no training
    examples, the model gives every text the same low score.
    """
    with temporary_scratch(docs.sparkSession) as scratch:
        sample_df, metrics = scratch.keep_and_measure(
            sample_labelled_docs(
                docs, labels, label_col, max_examples, id_col, text_col
            ),
            examples="count(*)",
            toxic="count_if(label = 1)",
            size_bytes=f"coalesce(sum(octet_length(text)), 0) + {_EXAMPLE_BYTES} * count(*)",
        )
        base_rate = metrics["toxic"] / max(metrics["examples"], 1)
        term_index = TermIndex(
            _select_informative_terms(sample_df, base_rate, slots // 2), slots
        )
        blocks_df = _build_training_blocks(
            sample_df, term_index, metrics["size_bytes"], scratch
        )
        return _fit(
            blocks_df, term_index, metrics["examples"], metrics["toxic"], rank, steps
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the full text is toxic, without a shuffle.

    Null and empty texts are scored from the bias alone. Identical texts get identical scores. All
    rows are preserved, including duplicates. Empty input gives no rows.
    """
    text = make_valid_utf8(string_column(text_col))
    return with_arrow_columns(
        docs, lambda texts: [model.score(texts)], "toxicity double", text
    )
