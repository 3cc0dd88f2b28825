"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket that
exceeds its capacity is split on its next bit, and the directory doubles when that bit is beyond its
current depth (Fagin et al., 1979). Each bucket is a key range processed by one task, which chains
hash collisions, compares the texts byte by byte, and writes the bucket's file. A hot key too large
for any bucket, such as a text that makes up a third of the corpus, is spread over overflow pages.

Everything runs in the JVM, and the texts are shuffled once.
"""

import json
import math
import string
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collate,
    count,
    dense_rank,
    desc,
    expr,
    from_json,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from radiocov.functions.sql import named_exprs
from radiocov.llm.frames import join_stored, unwrap_columns, wrap_columns
from radiocov.partitioning import salted_join, get_shuffle_partitions
from radiocov.sources.filesystem import Folder
from radiocov.sources.scratch import new_scratch_path, temporary_scratch

# Limits the directory size, and with it the number of hot keys, so that both can be broadcast.
_MAX_DEPTH = 22
# The directory may grow this many bits deeper than evenly filled buckets would need.
_EXTRA_DEPTH = 3
_ROW_BYTES = 256
_HEADER_FILE = "header.json"


def fold_case(text: Column) -> Column:
    """Normalise text for comparison: lowercase ASCII letters and replace null with an empty string."""
    non_null_text = coalesce(text.cast("string"), lit(""))
    return translate(non_null_text, string.ascii_uppercase, string.ascii_lowercase)


def _with_hash_key(docs: DataFrame, text_col: str, key_bits: int) -> DataFrame:
    """Add the hash ``key``. Unicode lowercasing is faster and still gives equal texts the same key."""
    text = coalesce(col("doc")[text_col].cast("string"), lit(""))
    digest = xxhash64(lower(collate(text, "UNICODE")).cast("binary"))
    return wrap_columns(docs).withColumn(
        "key", digest.bitwiseAND(-1 << (64 - key_bits))
    )


def _directory_slot(depth: int) -> Column:
    return (shiftrightunsigned("key", 64 - depth) if depth else lit(0)).alias("slot")


def grow_directory(loads: Sequence[int], capacity: int) -> list[int]:
    """Return the bucket of each slot, given the load of every key prefix at the maximum depth."""
    prefix_sums = [0, *accumulate(loads)]
    directory, num_buckets = [0], 1
    pending_ranges = [(0, len(loads))]
    while pending_ranges:
        start, stop = pending_ranges.pop()
        if prefix_sums[stop] - prefix_sums[start] <= capacity or stop - start == 1:
            continue
        if stop - start == len(loads) // len(directory):
            directory = [bucket for bucket in directory for _ in range(2)]
        mid = (start + stop) // 2
        per_slot = len(loads) // len(directory)
        directory[mid // per_slot : stop // per_slot] = [num_buckets] * (
            (stop - mid) // per_slot
        )
        num_buckets += 1
        pending_ranges += (start, mid), (mid, stop)
    return directory


def _list_to_dataframe(
    spark: SparkSession, values: list, element_type: str
) -> DataFrame:
    """Convert a list to a DataFrame with columns ``pos`` and ``col``, without a Python worker."""
    array = from_json(lit(json.dumps(values)), f"array<{element_type}>")
    return spark.range(1, numPartitions=1).select(posexplode(array))


def _plan_buckets(
    records: DataFrame, text_col: str, bucket_bytes: int
) -> tuple[list[int], list[tuple]]:
    """Return the directory and the number of overflow pages for each hot key."""
    text = col("doc")[text_col].cast("string")
    row_bytes = coalesce(octet_length(text), lit(0)).cast("bigint") + _ROW_BYTES
    with temporary_scratch(records.sparkSession) as scratch:
        key_loads, metrics = scratch.keep_and_measure(
            records.groupBy("key").agg(F.sum(row_bytes).alias("load")),
            total="coalesce(sum(load), 1)",
        )
        target_buckets = max(
            math.ceil(metrics["total"] / bucket_bytes), get_shuffle_partitions(records)
        )
        target_buckets = min(target_buckets, 1 << (_MAX_DEPTH - _EXTRA_DEPTH))
        capacity = math.ceil(metrics["total"] / target_buckets)
        depth = (target_buckets - 1).bit_length() + _EXTRA_DEPTH

        is_hot = col("load") > capacity / 2
        hot_keys = sorted(key_loads.filter(is_hot).collect())
        slot_loads = dict(
            key_loads.filter(~is_hot)
            .groupBy(_directory_slot(depth))
            .sum("load")
            .collect()
        )
    directory = grow_directory(
        [slot_loads.get(slot, 0) for slot in range(1 << depth)], capacity
    )
    return directory, [(key, math.ceil(load / capacity)) for key, load in hot_keys]


def _group_collision_chains(
    records: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Within each ``owner`` partition, rank a key's distinct texts and mark their duplicate groups."""
    text = col("doc")[text_col].cast("string")
    doc_id = col("doc")[id_col].cast("bigint")
    group_window = Window.partitionBy("owner", "key", "folded").orderBy(
        desc("id"), "spelling"
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("folded")
    folded_text = when(col("sharing") > 1, fold_case(text))
    return (
        records.withColumn(
            "sharing", count("*").over(Window.partitionBy("owner", "key"))
        )
        .withColumns({"id": doc_id, "folded": folded_text, "spelling": xxhash64(text)})
        .withColumns(
            {
                "keep_id": F.max("id").over(full_group_window),
                "group_size": count("*").over(full_group_window),
                "kept": row_number().over(group_window) == 1,
            }
        )
        .withColumn("link", dense_rank().over(chain_window))
        .drop("sharing", "id", "folded", "spelling")
    )


def _merge_overflow_pages(pages: DataFrame, text_col: str) -> DataFrame:
    """For each duplicate group on an overflow page, return its aggregates across all pages."""
    text = col("doc")[text_col].cast("string")
    return (
        pages.filter("kept")
        .withColumn("spelling", xxhash64(text))
        .groupBy("key", fold_case(text))
        .agg(
            *named_exprs(
                best="max(struct(keep_id, ~spelling, owner))",
                size="sum(group_size)",
                places="collect_list(struct(owner, link))",
            )
        )
        .selectExpr(
            "key", "inline(places)", "struct(best.keep_id, best.owner, size) AS merged"
        )
    )


class HashIndex:
    """An index written by :func:`build_index`. It stores every input row with all its columns."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)
        self._header = json.loads(Folder(spark, path).read_text(_HEADER_FILE))

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}")

    def directory(self) -> DataFrame:
        """Return the mapping from ``slot`` to ``bucket``."""
        return self._read("directory")

    def _records(self) -> DataFrame:
        join_keys = ["key", "owner", "link"]
        records = join_stored(
            self._read("buckets"),
            self._read("overflow"),
            join_keys,
            "left",
            spread_by=["keep_id"],
        )
        return records.withColumns(
            {
                "keep_id": coalesce("merged.keep_id", "keep_id"),
                "group_size": coalesce("merged.size", "group_size"),
                "kept": expr("kept AND (merged IS NULL OR merged.owner = owner)"),
            }
        )

    def documents(self) -> DataFrame:
        """Return every indexed row with ``keep_id``, ``group_size`` and ``kept``."""
        return unwrap_columns(self._records(), "keep_id", "group_size", "kept")

    def look_up(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add the ``keep_id`` and ``group_size`` of each text's indexed duplicates, or null if none.

        Only the buckets that the directory maps these texts to are searched.
        """
        probes = _with_hash_key(docs, text_col, self._header["key_bits"])
        slots = probes.select(_directory_slot(self._header["depth"])).distinct()
        buckets = self.directory().join(slots, "slot", "left_semi").select("bucket")
        indexed_text = fold_case(col("doc")[self._header["text_col"]])
        entries = (
            self._records()
            .filter("kept")
            .join(broadcast(buckets), "bucket", "left_semi")
            .select("key", "keep_id", "group_size", indexed_text.alias("text"))
            .groupBy("key")
            .agg(*named_exprs(chain="collect_list(struct(text, keep_id, group_size))"))
        )
        probes = probes.withColumn("text", fold_case(col("doc")[text_col]))
        joined = salted_join(
            probes, entries, ["key"], "left", spread_by=["string(doc)"]
        )
        match_expr = "inline_outer(filter(chain, entry -> entry.text = text))"
        return unwrap_columns(
            joined.selectExpr("doc", match_expr), "keep_id", "group_size"
        )


def build_index(
    docs: DataFrame,
    path: str,
    *,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> HashIndex:
    """Write a hash index to a new folder on shared storage. It can only be opened once complete.

    Buckets hold up to ``bucket_bytes`` of text, or less if that would leave tasks idle. Fewer
    ``key_bits`` cause longer collision chains but never change the result.
    """
    spark = docs.sparkSession
    records = _with_hash_key(docs, text_col, key_bits)
    directory, hot_keys = _plan_buckets(records, text_col, bucket_bytes)
    depth = len(directory).bit_length() - 1
    num_buckets = max(directory) + 1
    *first_pages, num_partitions = accumulate(
        (pages for _, pages in hot_keys), initial=num_buckets
    )

    slots = _list_to_dataframe(spark, directory, "int").toDF("slot", "bucket")
    slots.write.parquet(f"{path}/directory")
    page_ranges = [
        [*entry, first_page]
        for entry, first_page in zip(hot_keys, first_pages, strict=True)
    ]
    overflow = _list_to_dataframe(spark, page_ranges, "array<bigint>").select(
        *named_exprs(key="col[0]", pages="col[1]", first_page="col[2]")
    )
    # Salting by id alone would send duplicate rows, or rows with a null id, to a single page.
    salt = xxhash64(col("doc")[id_col], spark_partition_id())
    page = col("first_page") + pmod("lot", "pages")
    partitioned = (
        records.withColumns({"slot": _directory_slot(depth), "lot": salt})
        .join(broadcast(slots), "slot")
        .join(broadcast(overflow), "key", "left")
        .select(
            "doc", "key", "bucket", coalesce(page, "bucket").cast("int").alias("owner")
        )
        .repartitionById(num_partitions, "owner")
    )
    _group_collision_chains(partitioned, id_col, text_col).write.parquet(
        f"{path}/buckets", compression="zstd"
    )
    pages = spark.read.parquet(f"{path}/buckets").filter(col("owner") >= num_buckets)
    _merge_overflow_pages(pages, text_col).write.parquet(f"{path}/overflow")

    header = {"depth": depth, "key_bits": key_bits, "text_col": text_col}
    Folder(spark, path).write_text(_HEADER_FILE, json.dumps(header))
    return HashIndex(spark, path)


def mark_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, using an index in scratch space.

    Texts are duplicates if they are byte-identical after ASCII lowercasing; null equals the empty
    string. Exactly one row per group is kept: the one with the largest id, with nulls sorting
    lowest, even if several rows share that id. Empty input returns no rows. ``options`` are passed
    to :func:`build_index`.
    """
    return build_index(
        docs, new_scratch_path(docs.sparkSession, "hash-index"), **options
    ).documents()
