"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Each term's hash casts a weighted vote for or against each of 64 bits, so similar texts get similar
fingerprints (Charikar, 2002). Two fingerprints with a small Hamming distance match on most of their
bit blocks. Indexing them in permutation tables, each with different blocks as its prefix, therefore
guarantees that every such pair shares at least one bucket (Manku et al., 2007).
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from radiocov.functions.sql import named_exprs
from radiocov.llm.arrays import (
    to_list_array,
    mix64,
    offsets_to_row_ids,
    run_offsets,
    shingles,
    split_words,
    count_row_values,
)
from radiocov.llm.frames import column, id_column, string_column, with_arrow_columns
from radiocov.llm.tiles import pack, sides, build_block_pairs
from radiocov.sources.scratch import Scratch, materialize, temporary_scratch

BITS = 64
_TERM_BITS = 52
_LAST_ID = (1 << 63) - 1
_BLOCK_MEMBERS = 512
# Blocks can be larger when pairs are only counted: a tile's output is small however many match.
_COUNTED_BLOCK_MEMBERS = 2048
# Upper and lower targets for bucket size. Prefixes are long enough to keep random collisions within
# the upper target. Buckets below the lower target are merged and processed together.
_MOST_BY_CHANCE, _FEWEST_AT_ONCE = 1536, 128
_VOTES_OF_BYTE = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1

_Blocks = tuple[tuple[int, int], ...]


def compute_term_weights(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and weight of each text's distinct shingles.

    Weights use log-scaled term frequency so that a repeated phrase cannot dominate. They are
    rounded to whole numbers, which makes the vote sums exact regardless of summation order.
    """
    hashes, offsets = shingles(split_words(texts), shingle_words)
    row_ids, terms, counts = count_row_values(
        offsets_to_row_ids(offsets), hashes >> (BITS - _TERM_BITS), _TERM_BITS
    )
    return row_ids, mix64(terms), np.round(16 * (1 + np.log(counts)))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    row_ids, hashes, weights = compute_term_weights(texts, shingle_words)
    # Sum the weights per hash byte value first, then expand each byte into its eight bit votes.
    votes = [
        np.bincount(row_ids << 8 | byte, weights, len(texts) << 8).reshape(-1, 256)
        @ _VOTES_OF_BYTE
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def with_fingerprint(
    docs: DataFrame, *, shingle_words: int = 5, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each full text, without a shuffle.

    Terms are ASCII-lowercased shingles of ``shingle_words`` words; a shorter text is a single term.
    Tied votes give a 0 bit, so null, empty and blank texts have fingerprint 0. Identical texts have
    identical fingerprints. All rows are preserved, including duplicates. Empty input gives no rows.
    """
    return with_fingerprints(
        docs, {"fingerprint": text_col}, shingle_words=shingle_words
    )


def with_fingerprints(
    docs: DataFrame, text_cols: dict[str, str], *, shingle_words: int = 5
) -> DataFrame:
    """Fingerprint several text columns in one pass. ``text_cols`` maps output to input columns."""
    return with_arrow_columns(
        docs,
        lambda *columns: [_simhash(texts, shingle_words) for texts in columns],
        ", ".join(f"{name} bigint" for name in text_cols),
        *map(string_column, text_cols.values()),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(first.bitwiseXOR(second)) / BITS


def min_hamming_radius(similarity: float, recall: float) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` at a Jaccard ``similarity``.

    Each bit differs with probability theta / pi, where theta is the angle between the term vectors.
    The angle is derived assuming texts of equal length with no repeated shingles.
    """
    if not (0 <= similarity <= 1 and 0 < recall < 1):
        raise ValueError(
            "the similarity must be from 0 to 1, and the recall between them"
        )
    p_flip = math.acos(2 * similarity / (1 + similarity)) / math.pi
    pmf = (
        math.comb(BITS, n) * p_flip**n * (1 - p_flip) ** (BITS - n) for n in range(BITS)
    )
    return sum(cdf < recall for cdf in accumulate(pmf))


def _permuted_prefix(fingerprint: Column, prefix_blocks: _Blocks) -> Column:
    """Concatenate the fingerprint's bits in ``prefix_blocks`` into a permutation table prefix."""

    def append_block(prefix: Column, block: tuple[int, int]) -> Column:
        start, stop = block
        bits = shiftrightunsigned(
            shiftleft(fingerprint, BITS - stop), BITS - stop + start
        )
        return shiftleft(prefix, stop - start).bitwiseOR(bits)

    return reduce(append_block, prefix_blocks, lit(0).cast("bigint"))


def _build_permutation_tables(
    radius: int, blocks: int
) -> tuple[list[_Blocks], np.ndarray]:
    """Return the prefix blocks of each permutation table, and the bitmask that covers them."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "there must be more blocks than bits in the radius, and at most 64"
        )
    bit_ranges = pairwise(BITS * block // blocks for block in range(blocks + 1))
    tables = list(combinations(bit_ranges, blocks - radius))
    masks = [
        sum((1 << stop) - (1 << start) for start, stop in table) for table in tables
    ]
    return tables, np.array(masks, np.uint64)


def blocks_for(count: int, radius: int) -> int:
    """Return the fewest blocks that keep buckets small for ``count`` unrelated fingerprints.

    The prefix length grows with the logarithm of the count. This affects performance, not results.
    """

    def prefix_bits(blocks: int) -> int:
        return (blocks - radius) * (BITS // blocks)

    candidates = range(radius + 1, BITS)
    return next(
        (n for n in candidates if count >> prefix_bits(n) <= _MOST_BY_CHANCE), BITS
    )


def _build_bucket_tiles(
    distinct_df: DataFrame, tables: list[_Blocks], block_size: int, scratch: Scratch
) -> DataFrame:
    num_buckets = lit(max(distinct_df.count() // _FEWEST_AT_ONCE, 1))
    prefixes = array(
        *(
            pmod(_permuted_prefix(col("fingerprint"), table), num_buckets)
            for table in tables
        )
    )
    entries_df = distinct_df.select(
        "*", posexplode(prefixes).alias("table_no", "prefix")
    )
    entries_df = entries_df.selectExpr("*", "table_no AS bucket_table")
    bucket_cols = ["prefix", "bucket_table"]
    blocks_df = pack(
        entries_df, scratch, bucket_cols, "fingerprint", f"1 / {block_size}"
    )
    return build_block_pairs(scratch.keep(blocks_df), bucket_cols)


def _find_close_pairs(
    members: pa.StructArray, others: pa.StructArray, masks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two blocks' index pairs within ``radius``, skipping those an earlier table finds."""
    left, right = (side.field("fingerprint").to_numpy() for side in (members, others))
    diff_bits = (left[:, None] ^ right).view(np.uint64).ravel()
    matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
    *earlier_masks, current_mask = masks[: members.field("table_no")[0].as_py() + 1]
    matches = matches[(diff_bits[matches] & current_mask) == 0]
    for mask in (*earlier_masks, ~np.uint64(0)):
        matches = matches[(diff_bits[matches] & mask) != 0]
    return np.divmod(matches, len(right))


def _compare_tiles(
    batch: pa.RecordBatch, masks: np.ndarray, radius: int, field: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile side's fingerprints, match indices and neighbours' ``field`` values."""

    def gather_matches(
        block: pa.StructArray,
        other: pa.StructArray,
        block_idx: np.ndarray,
        other_idx: np.ndarray,
    ):
        return (
            block.field("fingerprint").to_numpy(),
            block_idx,
            other.field(field).to_numpy()[other_idx],
        )

    for members, others in sides(batch):
        candidates = members if others is None else others
        left_idx, right_idx = _find_close_pairs(members, candidates, masks, radius)
        if len(left_idx):
            yield gather_matches(members, candidates, left_idx, right_idx)
            if others is not None:
                yield gather_matches(others, members, right_idx, left_idx)


def _build_neighbour_lists(pair_chunks: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.hstack(pair_chunks)
    fingerprints, neighbours = pairs[:, pairs[0].argsort()]
    offsets = run_offsets(fingerprints)
    return pa.record_batch(
        {
            "fingerprint": fingerprints[offsets[:-1]],
            "neighbours": to_list_array(neighbours, offsets),
        }
    )


def find_near_fingerprints(
    rows: DataFrame,
    *,
    radius: int = 3,
    blocks: int = 5,
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Return each distinct ``fingerprint`` with all its ``neighbours`` within Hamming ``radius``.

    The search is exact. It builds one table per combination of ``blocks - radius`` of ``blocks``
    blocks: more blocks mean more tables with smaller buckets, which pays off for larger corpora.
    Fingerprints are deduplicated first. Nulls and fingerprints without neighbours are omitted.
    """
    tables, masks = _build_permutation_tables(radius, blocks)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_chunks, buffered_size = [], 0
        matches = (
            match
            for batch in batches
            for match in _compare_tiles(batch, masks, radius, "fingerprint")
        )
        for fingerprints, indices, neighbours in matches:
            pair_chunks.append(np.array((fingerprints[indices], neighbours)))
            buffered_size += len(neighbours) + 1
            if buffered_size >= _BLOCK_MEMBERS**2:
                yield _build_neighbour_lists(pair_chunks)
                pair_chunks, buffered_size = [], 0
        if pair_chunks:
            yield _build_neighbour_lists(pair_chunks)

    fingerprints_df = rows.select(
        column(fingerprint_col).cast("bigint").alias("fingerprint")
    )
    with temporary_scratch(rows.sparkSession) as scratch:
        distinct_df = scratch.keep(fingerprints_df.dropna().distinct())
        return materialize(
            _build_bucket_tiles(distinct_df, tables, _BLOCK_MEMBERS, scratch)
            .mapInArrow(find_neighbours, "fingerprint bigint, neighbours array<bigint>")
            .groupBy("fingerprint")
            .agg(
                *named_exprs(neighbours="sort_array(flatten(collect_list(neighbours)))")
            )
        )


def count_fingerprint_duplicates(
    rows: DataFrame,
    *,
    similarity: float = 0.98,
    recall: float = 0.9,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its exact-duplicate and near-duplicate counts.

    ``n_same`` counts its rows, and ``n_near`` counts the other fingerprints within the Hamming
    radius derived from ``similarity`` and ``recall``. ``representative_id`` is the smallest id
    among the rows of the fingerprint and its neighbours. The search is exact for that radius.
    Null fingerprints are dropped. Rows with null ids are counted but never chosen as the
    representative. Empty input gives no rows.

    The default radius is 5 bits, at which 1 in 2,000 of a billion unrelated documents has a false
    positive. In a large corpus, 64 bits cannot distinguish less similar texts from random matches.
    """
    radius = min_hamming_radius(similarity, recall)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fingerprints, indices, neighbour_ids in _compare_tiles(
                batch, masks, radius, "id"
            ):
                counts = np.bincount(indices, minlength=len(fingerprints))
                min_ids = np.full(len(fingerprints), _LAST_ID)
                has_match = counts > 0
                np.minimum.at(min_ids, indices, neighbour_ids)
                columns = [
                    fingerprints[has_match],
                    min_ids[has_match],
                    counts[has_match],
                ]
                yield pa.record_batch(columns, ["fingerprint", "id", "n_near"])

    fingerprint = column(fingerprint_col).cast("bigint").alias("fingerprint")
    fingerprints_df = rows.select(fingerprint, id_column(id_col).alias("id")).dropna(
        subset="fingerprint"
    )
    with temporary_scratch(rows.sparkSession) as scratch:
        exact_counts_df = fingerprints_df.groupBy("fingerprint").agg(
            *named_exprs(id="min(id)", n_same="count(*)")
        )
        exact_counts_df, metrics = scratch.keep_and_measure(
            exact_counts_df, count="count(*)"
        )
        tables, masks = _build_permutation_tables(
            radius, blocks_for(metrics["count"], radius)
        )
        distinct_df = exact_counts_df.select(
            "fingerprint", *named_exprs(id=f"coalesce(id, {_LAST_ID})")
        )
        near_counts_df = (
            _build_bucket_tiles(distinct_df, tables, _COUNTED_BLOCK_MEMBERS, scratch)
            .mapInArrow(
                count_neighbours, "fingerprint bigint, id bigint, n_near bigint"
            )
            .select("fingerprint", "n_near", *named_exprs(id=f"nullif(id, {_LAST_ID})"))
        )
        agg_exprs = named_exprs(
            n_near="coalesce(sum(n_near), 0)",
            n_same="sum(n_same)",
            representative_id="min(id)",
        )
        combined_df = exact_counts_df.unionByName(
            near_counts_df, allowMissingColumns=True
        )
        return materialize(combined_df.groupBy("fingerprint").agg(*agg_exprs))
