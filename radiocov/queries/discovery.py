"""Queries for the source registry, file discovery and the dispatch ledger."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import operations
from radiocov.config import REPAIR_LOOK_BACK_HOURS
from radiocov.operators import ledger, manifest, retries
from radiocov.plans import discovery
from radiocov.plans.progress import read_ledger, record_events
from radiocov.queries.workspace import (
    AS_OF,
    days_between,
    new_warehouse,
    create_warehouse_with_ledger,
)
from radiocov.sources.registry import get_active_sources, parse_registry
from radiocov.sources.tables import read_table

CATCH_UP_DAYS = days_between(date(2024, 1, 22), date(2024, 2, 2))
BACKFILL_DAYS = tuple(day for day in CATCH_UP_DAYS if day.isoweekday() <= 5)
BACKFILL_MANAGERS = {
    "HUAWEI": ("41", "42", "43"),
    "ZTE": ("51", "52"),
    "POTEVO": ("61",),
}

_WORK_ITEM_COLUMNS = ("filename", "nid", "filetime", "route")


def _read_listing_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    listing_df = read_table(spark, data_dir, "remote_listing")
    return listing_df, read_table(spark, data_dir, "source_registry")


def source_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid source registry entries, each with its vendor's directory layout."""
    return parse_registry(read_table(spark, data_dir, "source_registry"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files in the servers' date directories with their name validation status and route."""
    listing_df, registry_df = _read_listing_and_registry(spark, data_dir)
    return manifest.build_file_manifest(listing_df, get_active_sources(registry_df))


def valid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid report files with their route, source path and staging path."""
    listing_df, registry_df = _read_listing_and_registry(spark, data_dir)
    return manifest.deduplicate_by_path(
        manifest.build_work_items(listing_df, get_active_sources(registry_df))
    )


def file_time_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback_hours: int = REPAIR_LOOK_BACK_HOURS,
) -> DataFrame:
    """Return the valid report files from the last ``lookback_hours`` hours (one week by default)."""
    return manifest.filter_last_hours(
        valid_files(spark, data_dir), as_of, lookback_hours
    )


def unseen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid files of any age that are not in the ledger, as a dry run of discovery."""
    return ledger.unseen(
        valid_files(spark, data_dir), read_table(spark, data_dir, "filelist")
    )


def hourly_discovery(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dispatch and return the new files from the last four hours."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    dispatched_df = discovery.discover(
        warehouse, *_read_listing_and_registry(spark, data_dir), as_of
    )
    return dispatched_df.select(*_WORK_ITEM_COLUMNS, "tasksend")


def catch_up_discovery(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: Iterable[date] | None = CATCH_UP_DAYS,
    source_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Dispatch and return the missed files for the given full ``days`` (the last week if ``None``)."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    listing_df, registry_df = _read_listing_and_registry(spark, data_dir)
    dispatched_df = discovery.catch_up(
        warehouse, listing_df, registry_df, as_of, days, source_ids
    )
    return dispatched_df.select(*_WORK_ITEM_COLUMNS, "hours_behind")


def ledger_record(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run catch-up discovery over the last week and return the updated ledger."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    discovery.catch_up(warehouse, *_read_listing_and_registry(spark, data_dir), as_of)
    return read_ledger(warehouse)


def backfill_manifest(
    spark: SparkSession,
    data_dir: str,
    managers_by_vendor: Mapping[str, Iterable[str]] = BACKFILL_MANAGERS,
    days: Iterable[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Add the backup files for the given managers and days to the work list, and return them."""
    listing_df = read_table(spark, data_dir, "remote_listing")
    return discovery.backfill(
        new_warehouse(spark), listing_df, managers_by_vendor, days, AS_OF
    )


def ledger_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the workers' task begin and end events into the ledger and return it."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    record_events(warehouse, read_table(spark, data_dir, "task_events"))
    return read_ledger(warehouse)


def stalled_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the tasks with no end time in the ledger or task events, with their next retry time."""
    stage_times_df = ledger.get_latest_stage_times(
        read_table(spark, data_dir, "task_events")
    )
    merged_ledger_df = ledger.merge_stage_times(
        read_table(spark, data_dir, "filelist"), stage_times_df
    )
    return retries.get_unfinished_tasks(merged_ledger_df, as_of)


def resend_stalled_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Record the task events, then redispatch and return the stalled files from the last week."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    record_events(warehouse, read_table(spark, data_dir, "task_events"))
    dispatched_df = discovery.resend(
        warehouse, *_read_listing_and_registry(spark, data_dir), as_of
    )
    return dispatched_df.select(*_WORK_ITEM_COLUMNS, "source_path")


def ledger_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion counts and wait and run time percentiles per server and day."""
    return operations.ledger_latency(read_table(spark, data_dir, "filelist"))


def ledger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dispatched but unfinished files per server and hour."""
    return operations.ledger_backlog(read_table(spark, data_dir, "filelist"))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour ranges for which a feed has no dispatched files."""
    return operations.delivery_gaps(read_table(spark, data_dir, "filelist"))
