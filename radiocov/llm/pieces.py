"""Sample SentencePiece segmentations and decode them losslessly.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to
each byte, and a backward pass samples one piece at a time in proportion to those sums. This gives
every segmentation its exact probability (Kudo, "Subword Regularization", 2018). Each random draw is
a hash of the row key and byte offset, so results are deterministic across partitionings and retries.
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from radiocov.llm.arrays import GOLDEN_GAMMA, mix64, encode_utf8
from radiocov.llm.frames import column, string_column, with_arrow_columns

_DEAD, _ROOT = 0, 1
# Far below the smallest possible draw, so byte fallback is used only when no other piece matches.
_FALLBACK_WEIGHT = 1e-40
# Longer segments without a forced boundary are too rare to benefit from vectorised sampling.
_LONG_SEGMENT = 128
# Caps the forward sums held in memory, regardless of text length.
_SEGMENTS_AT_ONCE = 1 << 17


class _Trie(NamedTuple):
    """A byte trie where ``edges[i]``, encoded as ``parent * 256 + byte``, leads to ``children[i]``."""

    edges: np.ndarray
    children: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    joins: np.ndarray


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The bytes and log-probability of each piece id, and the ids of the 256 byte fallback pieces.

    Byte, control, unknown and unused pieces have a log-probability of negative infinity.
    """

    pieces: pa.BinaryArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space added during encoding."""
        bounds = pc.subtract(piece_ids.offsets, piece_ids.offsets[0])
        flat_ids = piece_ids.values[
            piece_ids.offsets[0].as_py() : piece_ids.offsets[-1].as_py()
        ]
        piece_lists = pa.ListArray.from_arrays(
            bounds, self.pieces.take(flat_ids), mask=piece_ids.is_null()
        )
        texts = pc.binary_join(piece_lists, b"")
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece model file. Byte fallback is required for lossless encoding.

    Unigram model scores are log-probabilities. BPE models have only integer ranks, so their
    probabilities are estimated with Zipf's law. The model's normalisation is not applied.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    ids = list(range(model.vocab_size()))
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(byte_ids)):
        raise ValueError(f"{model_path} has no byte fallback")

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
    pieces = [
        piece.replace("\u2581", " ").encode() if normal else b""
        for piece, normal in zip(model.id_to_piece(ids), is_normal, strict=True)
    ]
    for byte, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte])

    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        frequencies = 1 / (np.cumsum(is_normal) + 10)
        scores = np.log(frequencies / frequencies[is_normal].sum())
    return Vocabulary(
        pa.array(pieces), np.where(is_normal, scores, -np.inf), np.array(byte_ids)
    )


def _build_trie(vocabulary: Vocabulary, alpha: float) -> _Trie:
    children = {_ROOT * 256 + byte: 2 + byte for byte in range(256)}
    terminals = {
        2 + byte: (piece, _FALLBACK_WEIGHT)
        for byte, piece in enumerate(vocabulary.byte_ids)
    }
    bigram_mask = np.zeros((256, 256), bool)
    piece_bytes = vocabulary.pieces.to_pylist()
    for piece in np.flatnonzero(np.isfinite(vocabulary.log_probabilities)):
        node, previous = _ROOT, None
        for byte in piece_bytes[piece]:
            node = children.setdefault(node * 256 + byte, len(children) + 2)
            if previous is not None:
                bigram_mask[previous, byte] = True
            previous = byte
        terminals[node] = piece, np.exp(alpha * vocabulary.log_probabilities[piece])
    pieces = np.full(len(children) + 2, -1, np.int32)
    weights = np.zeros(len(children) + 2)
    pieces[list(terminals)], weights[list(terminals)] = zip(
        *terminals.values(), strict=True
    )
    return _Trie(*np.array(list(children.items())).T, pieces, weights, bigram_mask)


def _uniform_from_counters(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform value in (0, 1]."""
    return ((mix64(counters * GOLDEN_GAMMA) >> 11) + 1) * 2.0**-53


class SegmentationSampler:
    """Samples segmentations with probability proportional to ``likelihood ** alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        if not 0 <= alpha <= 2:
            raise ValueError("alpha must lie between 0 and 2")
        self._trie = _build_trie(vocabulary, alpha)
        self._lengths = pc.binary_length(vocabulary.pieces).to_numpy()

    @cached_property
    def _child(self) -> np.ndarray:
        """The trie's dense transition table. Too large to serialise, but cheap to build per task."""
        num_nodes = len(self._trie.pieces)
        table = np.full(num_nodes * 256, _DEAD, np.min_scalar_type(num_nodes))
        table[self._trie.edges] = self._trie.children
        return table

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Return the piece ids of one sampled segmentation per text."""
        data, bounds = encode_utf8(texts, before=b" ")
        # Two bytes that are never adjacent in any piece force a boundary, so the lattice splits
        # there into short, independent segments.
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self._trie.joins.take(data[:-1].astype(np.intp) << 8 | data[1:])
        is_start[bounds[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(data))
        segments_per_text = np.diff(starts.searchsorted(bounds))
        counters = (np.repeat(seeds - bounds[:-1], segments_per_text) + starts).view(
            np.uint64
        )

        piece_ending_at = np.full(len(data), -1, np.int32)
        short_segments = np.flatnonzero(lengths <= _LONG_SEGMENT)
        for batch in np.array_split(
            short_segments, len(short_segments) // _SEGMENTS_AT_ONCE + 1
        ):
            batch = batch[np.argsort(-lengths[batch].astype(np.int16), kind="stable")]
            self._sample_together(
                data, starts[batch], lengths[batch], counters[batch], piece_ending_at
            )
        for segment in np.flatnonzero(lengths > _LONG_SEGMENT):
            span = slice(starts[segment], starts[segment] + lengths[segment])
            draws = _uniform_from_counters(
                counters[segment] + np.arange(lengths[segment], dtype=np.uint64)
            )
            self._sample_alone(data[span].tobytes(), draws.data, piece_ending_at[span])

        piece_ending_at[bounds[:-1][np.diff(bounds) == 1]] = -1
        ends = np.flatnonzero(piece_ending_at >= 0)
        offsets = pa.array(ends.searchsorted(bounds), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, piece_ending_at[ends], mask=texts.is_null()
        )

    def _sample_together(
        self, data, starts, lengths, counters, piece_ending_at
    ) -> None:
        """Sample a batch of segments, vectorised one byte per step. They must be sorted longest first.

        Row ``i`` of ``nodes`` is the trie node for the last ``i + 1`` bytes. The same row of
        ``forward`` is the forward sum at the start of those bytes, normalised by the latest sum.
        """
        nodes = np.empty((0, len(starts)), np.intp)
        forward = np.empty((0, len(starts)))
        steps = []
        for offset in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > offset)
            parents = np.vstack((np.full(num_active, _ROOT), nodes[:, :num_active]))
            nodes = self._child.take(parents << 8 | data[starts[:num_active] + offset])
            nodes = nodes[: np.flatnonzero(nodes.any(axis=1))[-1] + 1]
            forward = np.vstack(
                (np.ones(num_active), forward[: len(nodes) - 1, :num_active])
            )
            forward *= nodes != _DEAD
            sums = self._trie.weights.take(nodes) * forward
            for row in range(1, len(sums)):
                sums[row] += sums[row - 1]
            forward /= sums[-1]
            steps.append((nodes, sums))

        cursors = lengths - 1
        while steps:
            nodes, sums = steps.pop()
            offset = len(steps)
            active = np.flatnonzero(cursors[: nodes.shape[1]] == offset)
            sums = sums.take(active, axis=1)
            sampled = (
                sums < _uniform_from_counters(counters[active] + offset) * sums[-1]
            ).sum(axis=0)
            piece_ending_at[starts[active] + offset] = self._trie.pieces[
                nodes[sampled, active]
            ]
            cursors[active] -= sampled + 1

    def _sample_alone(
        self, data: bytes, draws: Iterable[float], piece_ending_at: np.ndarray
    ) -> None:
        """Sample a single segment. Draws are resolved in the forward pass to avoid storing sums."""
        transitions = self._child.data
        weights = self._trie.weights.data
        paths, sampled = [], np.empty(len(data), np.intp)
        for offset, (byte, draw) in enumerate(zip(data, draws, strict=True)):
            paths = [
                (node, forward)
                for parent, forward in [(_ROOT, 1.0), *paths]
                if (node := transitions[parent << 8 | byte]) != _DEAD
            ]
            sums = list(accumulate(weights[node] * forward for node, forward in paths))
            sampled[offset] = paths[bisect_left(sums, draw * sums[-1])][0]
            paths = [(node, forward / sums[-1]) for node, forward in paths]
        pieces = self._trie.pieces[sampled]
        offset = len(data) - 1
        while offset >= 0:
            piece_ending_at[offset] = pieces[offset]
            offset -= int(self._lengths[pieces[offset]])


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key_cols: Iterable[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each full text, without a shuffle.

    Also adds ``n_pieces``, its length, and ``lossless``, whether decoding reproduces the original
    bytes. An ``alpha`` of 0 samples segmentations uniformly, and larger values favour the more
    likely ones. Rows with the same key and text get the same ids, even if the key is null; change
    ``seed`` for a different sample. A null text yields null ids and an empty text an empty list.
    All rows are preserved, and an empty input returns no rows.
    """
    sampler = SegmentationSampler(vocabulary, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> tuple:
        piece_ids = sampler.encode(texts, seeds.to_numpy())
        lossless = pc.equal(vocabulary.decode(piece_ids), texts.cast(pa.binary()))
        return (
            piece_ids,
            piece_ids.value_lengths().fill_null(0),
            lossless.fill_null(True),
        )

    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    seeds = xxhash64(lit(seed), *map(column, key_cols))
    return with_arrow_columns(
        docs, encode_batch, schema, string_column(text_col), seeds
    )


def decode_pieces(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the piece ids. Control ids decode to an empty string.

    A null list, or a list containing a null id, yields null. An out-of-vocabulary id raises an
    error. All rows are preserved, and an empty input returns no rows.
    """
    decoded = with_arrow_columns(
        rows, lambda ids: [vocabulary.decode(ids)], "decoded binary", column(ids_col)
    )
    return decoded.withColumn("decoded", col("decoded").cast("string"))
