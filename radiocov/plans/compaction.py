"""Compact the small files left by frequent appends into a few files per daily partition."""

import math
from collections.abc import Iterable
from datetime import date

from radiocov.functions.sql import literal, named_exprs
from radiocov.sources.dated import Table
from radiocov.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 << 20


def get_storage_by_day(
    warehouse: Warehouse, table: Table, days: Iterable[date | str] | None = None
) -> dict[str, tuple[int, int]]:
    """Return the file count and total bytes of each daily partition, using only file listings."""
    partition_paths = warehouse.folders(table, days)
    if not partition_paths:
        return {}
    partition_stats = (
        warehouse.spark.read.format("binaryFile")
        .load(partition_paths, recursiveFileLookup=True)
        .groupBy(*named_exprs(day="regexp_extract(path, '.*/day=([^/]+)/', 1)"))
        .agg(*named_exprs(files="count(*)", size="sum(length)"))
    )
    return {row.day: (row.files, row.size) for row in partition_stats.collect()}


def compact(
    warehouse: Warehouse,
    table: Table,
    days: Iterable[date | str] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Rewrite daily partitions that have too many files for their size, and return those days.

    All rows are preserved, including duplicates. The old files stay active until all new files are
    written, so an interruption loses no data. Concurrent appends are safe.
    """
    with warehouse.update() as transaction:
        target_file_counts = {
            day: target_count
            for day, (file_count, size_bytes) in get_storage_by_day(
                transaction, table, days
            ).items()
            if file_count
            > (
                target_count := max(
                    math.ceil(size_bytes / target_file_bytes), table.buckets
                )
            )
        }
        if not target_file_counts:
            return []
        map_entries = ", ".join(
            f"{literal(day)}, {file_count}"
            for day, file_count in target_file_counts.items()
        )
        # Hashing the source file and row index spreads duplicate rows and is stable across retries.
        position_hash = "xxhash64(_metadata.file_path, _metadata.row_index)"
        file_no = named_exprs(
            file_no=f"pmod({position_hash}, map({map_entries})[{table.day}])"
        )
        df = transaction.read(table, target_file_counts).select("*", *file_no)
        transaction.write(
            table,
            df,
            target_file_counts,
            files_by="file_no",
            tasks=sum(target_file_counts.values()),
        )
    return sorted(target_file_counts)
