"""Detect date partitions that changed since a job last aggregated them, without scanning them."""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from radiocov.functions.sql import literal
from radiocov.sources.dated import Days, Table
from radiocov.sources.warehouse import Update


class PartitionChanges(NamedTuple):
    """Result of partition change detection.

    Attributes:
        days: Dates of the changed partitions.
        summed_before: The subset of ``days`` that was previously aggregated.
        notes: New checkpoint rows for ``days``, or None if nothing changed.
    """

    days: list[str]
    summed_before: set[str]
    notes: DataFrame | None


def detect_changed_partitions(
    update: Update,
    source_tables: Sequence[Table],
    checkpoint_table: Table,
    candidate_days: Days | None,
) -> PartitionChanges:
    """Compare a hash of each day's source folder paths with the one in ``checkpoint_table``."""

    def hash_partition(day: str) -> str:
        folders = (
            folder for table in source_tables for folder in update.folders(table, [day])
        )
        relative_paths = " ".join(
            folder.removeprefix(update.root) for folder in folders
        )
        return hashlib.sha256(relative_paths.encode()).hexdigest()

    candidate_days = None if candidate_days is None else list(candidate_days)
    stored_hashes = dict(
        update.read(checkpoint_table, candidate_days)
        .selectExpr("string(summed_day)", "sources")
        .collect()
    )
    source_days = {
        day for table in source_tables for day in update.days(table, candidate_days)
    }
    current_hashes = {
        day: hash_partition(day)
        for day in (source_days | stored_hashes.keys()) - {"undated"}
    }
    changed_days = sorted(
        day for day in current_hashes if current_hashes[day] != stored_hashes.get(day)
    )
    values = ", ".join(
        f"({literal(day)}, {literal(current_hashes[day])})" for day in changed_days
    )
    checkpoints = (
        update.spark.sql(f"VALUES {values} AS t(summed_day, sources)")
        if changed_days
        else None
    )
    return PartitionChanges(
        changed_days, stored_hashes.keys() & changed_days, checkpoints
    )
