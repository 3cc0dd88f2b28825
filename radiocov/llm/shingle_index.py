"""Shingle sets and the inverted indexes used to find candidate near-duplicates.

Nearly all pairs of sets are at the maximum Jaccard distance, so comparing a set with every pivot
would be expensive and uninformative. These indexes let the metric join compute only the distances
that can affect the result. Neither index produces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from radiocov.functions.sql import named_exprs
from radiocov.llm.arrays import (
    to_binary_array,
    from_binary_array,
    run_offsets,
    shingles,
    split_words,
)
from radiocov.llm.frames import iter_slices
from radiocov.partitioning import salted_join, estimate_task_count
from radiocov.sources.scratch import Scratch

_SHARED_OWNER = 0
_MIN_SHARDS = 256
_INPUT_BYTES_PER_SHARD = 16 << 20
_POSTINGS_PER_BATCH = 1 << 20
# Fraction of a set sampled beyond the fraction that must be unique. Higher values prune more sets.
_EXAMINED_MARGIN = Fraction(3, 20)


class ShingleSets(NamedTuple):
    """Sorted sets of even, non-negative shingle hashes, with a 128-bit digest per set."""

    hashes: np.ndarray
    bounds: np.ndarray
    digests: np.ndarray
    checks: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    hashes, bounds = shingles(split_words(texts), shingle_words)
    hashes = (hashes >> 2 << 1).view(np.int64)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    hashes, bounds = hashes[distinct_idx], distinct_idx.searchsorted(bounds)
    digests = b"".join(
        blake2b(hashes[start:stop], digest_size=16).digest()
        for start, stop in pairwise(bounds.tolist())
    )
    return ShingleSets(
        hashes, bounds, *np.frombuffer(digests, np.int64).reshape(-1, 2).T
    )


def _find_unique_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each one's sole owner, or ``_SHARED_OWNER`` if shared."""
    order = tokens.argsort()
    tokens, owners = tokens[order], owners[order]
    starts = run_offsets(tokens)[:-1]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return tokens[starts], np.where(min_owner == max_owner, min_owner, _SHARED_OWNER)


def _pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column into one binary value per shard. ``shard_ids`` must be sorted."""
    bounds = run_offsets(shard_ids)
    blobs = {name: to_binary_array(values, bounds) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[bounds[:-1]], **blobs})


def count_unique_shingles(
    texts_df: DataFrame, shingle_words: int, radius: Fraction
) -> DataFrame:
    """Return ``own``, a lower bound on the number of shingles unique to each set, by ``digest``.

    A set whose fraction of unique shingles exceeds ``radius`` has no neighbour within that
    distance. The bound is computed by sampling the same hash range in all texts. Each task emits a
    shingle only once per batch, so frequent shingles do not create hot shards.
    """
    num_shards = max(_MIN_SHARDS, estimate_task_count(texts_df, _INPUT_BYTES_PER_SHARD))
    max_sampled_hash = int(min(radius + _EXAMINED_MARGIN, 1) * np.iinfo(np.int64).max)

    def merge_postings(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, owners = np.hstack(buffer)
        # Shingles have 32-bit ids within a shard. A collision only makes two of them look shared.
        tokens = (hashes >> 33) % num_shards << 32 | (hashes >> 1).astype(np.uint32)
        tokens, owners = _find_unique_owners(tokens, owners)
        return _pack_by_shard(
            tokens >> 32, tokens=tokens.astype(np.uint32), holders=owners
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            sets = build_shingle_sets(chunk, shingle_words)
            sampled_idx = np.flatnonzero(sets.hashes <= max_sampled_hash)
            owners = np.repeat(
                sets.digests, np.diff(sampled_idx.searchsorted(sets.bounds))
            )
            buffer.append(np.array((sets.hashes[sampled_idx], owners)))
            if sum(postings.shape[1] for postings in buffer) >= _POSTINGS_PER_BATCH:
                yield merge_postings(buffer)
                buffer = []
        if buffer:
            yield merge_postings(buffer)

    def emit_unique_owners(shard: pa.Table) -> pa.Table:
        tokens, _ = from_binary_array(shard["tokens"], np.uint32)
        _, owners = _find_unique_owners(
            tokens, from_binary_array(shard["holders"], np.int64)[0]
        )
        owners = owners[owners != _SHARED_OWNER]
        owners = owners[
            np.argsort(owners % num_shards << 32 | owners.astype(np.uint32))
        ]
        return pa.table(_pack_by_shard(owners % num_shards, holders=owners))

    def count_by_owner(shard: pa.Table) -> pa.Table:
        digests, counts = np.unique(
            from_binary_array(shard["holders"], np.int64)[0], return_counts=True
        )
        return pa.table({"digest": digests, "own": counts})

    return (
        texts_df.select("text")
        .mapInArrow(emit_postings, "shard bigint, tokens binary, holders binary")
        .groupBy("shard")
        .applyInArrow(emit_unique_owners, "shard bigint, holders binary")
        .groupBy("shard")
        .applyInArrow(count_by_owner, "digest bigint, own bigint")
    )


def build_prefix_postings(
    sets_df: DataFrame, radius: Fraction, scratch: Scratch
) -> DataFrame:
    """Build prefix-filter postings (``token``, ``node``, ``size``) where similar sets share a token.

    A set within ``radius`` of another lacks at most that fraction of its shingles, so a prefix one
    shingle longer, taken in a global order, must overlap it. Shingles are ordered rarest first, and
    those that occur in only one set are omitted.
    """
    tokens_df = sets_df.selectExpr("node", "size", "explode(shingles) AS token")
    counts_df = scratch.keep(tokens_df.groupBy("token").count().filter("count > 1"))
    rank_expr = "row_number() OVER (PARTITION BY node ORDER BY count, token)"
    return (
        salted_join(
            tokens_df, counts_df, ["token"], spread_by=["node"], counts=counts_df
        )
        .select(
            "*",
            *named_exprs(
                rank=f"size - count(*) OVER (PARTITION BY node) + {rank_expr}"
            ),
        )
        .filter(f"(rank - 1) * {radius.denominator} <= size * {radius.numerator}")
        .select("token", "node", "size")
    )
