"""Filter out windows whose signature is unique in the corpus, which is most of them.

Windows are shuffled in packed binary blocks, which are much cheaper than individual rows. A
signature that occurs twice within a slice of texts is already known to be a duplicate. Its windows
are distributed evenly and only a sentinel record goes to the signature's bucket, so frequent
signatures do not cause skew.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from radiocov.llm.arrays import (
    to_binary_array,
    from_binary_array,
    offsets_to_row_ids,
    run_offsets,
)
from radiocov.llm.frames import iter_slices
from radiocov.llm.passage_matching import PassageSearchConfig, minhash_windows
from radiocov.partitioning import estimate_task_count

_SLICE_BYTES = _BUCKET_BYTES = 8 << 20
_SENTINEL = -1
_WINDOWS_SCHEMA = "doc bigint, row bigint, signature bigint, start int, stop int"


def pack_windows(search: PassageSearchConfig, texts: pa.Array) -> list:
    """Pack each text's windows into one binary value of (signature, span) pairs."""
    row, signature, start, stop = minhash_windows(search, *search.tokens(texts))
    pairs = np.column_stack((signature, start << 32 | stop)).ravel()
    return [to_binary_array(pairs, 2 * row.searchsorted(np.arange(len(texts) + 1)))]


def _find_duplicate_signatures(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures that occur more than once and a boolean mask of their positions."""
    sorted_sigs = np.sort(signatures)
    duplicates = np.unique(sorted_sigs[1:][sorted_sigs[1:] == sorted_sigs[:-1]])
    return duplicates, np.asarray(pc.is_in(signatures, pa.array(duplicates)))


def find_repeated_windows(packed_df: DataFrame) -> DataFrame:
    """Return one row per window whose signature occurs more than once.

    ``packed_df`` holds the materialised texts with their packed ``windows``.
    """
    num_buckets = estimate_task_count(packed_df, _BUCKET_BYTES)

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch[0], _SLICE_BYTES)
        ):
            pairs, bounds = from_binary_array(chunk["windows"], np.int64)
            doc, row = (
                chunk[name].to_numpy()[offsets_to_row_ids(bounds // 2)]
                for name in ("doc", "row")
            )
            duplicates, is_duplicate = _find_duplicate_signatures(pairs[::2])
            sentinels = np.vstack(
                (duplicates, np.full((3, len(duplicates)), _SENTINEL))
            )
            records = np.hstack(((pairs[::2], pairs[1::2], doc, row), sentinels))
            buckets = records[0] % num_buckets
            buckets[: len(row)][is_duplicate] = (
                num_buckets + row[is_duplicate] % num_buckets
            )
            order = buckets.argsort(kind="stable")
            offsets = run_offsets(buckets[order])
            blocks = [
                records[:, order[start:stop]].tobytes()
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {"bucket": buckets[order[offsets[:-1]]], "block": blocks}
            )

    def drop_unique_windows(blocks: pa.Table) -> pa.Table:
        arrays = (
            np.frombuffer(block.as_buffer(), np.int64) for block in blocks["block"]
        )
        records = np.hstack([array.reshape(4, -1) for array in arrays])
        if blocks["bucket"][0].as_py() < num_buckets:
            records = records[
                :, _find_duplicate_signatures(records[0])[1] & (records[1] != _SENTINEL)
            ]
        signature, span, doc, row = records
        start, stop = np.array(np.divmod(span, 1 << 32), np.int32)
        return pa.table(
            [doc, row, signature, start, stop], "doc row signature start stop".split()
        )

    return (
        packed_df.select("windows", "doc", "row")
        .mapInArrow(bucket_windows, "bucket bigint, block binary")
        .repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(drop_unique_windows, _WINDOWS_SCHEMA)
    )
