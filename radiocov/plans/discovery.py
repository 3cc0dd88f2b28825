"""Discover report files on the upstream servers and dispatch each file exactly once.

Dispatching appends a file to its route's work list and to the ledger. Both writes are committed
atomically, so a file is never recorded without being dispatched, or dispatched twice. Commits are
numbered and serialised, which allows concurrent runs and gives workers an offset to track.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from radiocov.catalog import LEDGER, WORK_LISTS
from radiocov.config import (
    BACKUP_ROOT,
    LOOK_BACK_HOURS,
    REPAIR_LOOK_BACK_HOURS,
    STAGING_ROOT,
)
from radiocov.functions.sql import literal, named_exprs
from radiocov.functions.times import hours_between, midnight
from radiocov.operators import manifest
from radiocov.operators.ledger import TASK_KEY, build_dispatch_records, unseen
from radiocov.operators.retries import RetryPolicy, get_unfinished_tasks
from radiocov.plans.progress import read_ledger
from radiocov.sources.dated import Days
from radiocov.sources.registry import get_active_sources
from radiocov.sources.scratch import temporary_scratch
from radiocov.sources.series import CommitSequence
from radiocov.sources.warehouse import Update, Warehouse


def get_work_list_series(warehouse: Warehouse) -> CommitSequence:
    return CommitSequence(warehouse, "work-list")


def dispatch(warehouse: Warehouse, files: DataFrame, as_of: datetime) -> DataFrame:
    """Dispatch the files that are not yet in the ledger and return the written work items.

    Only the ledger partitions for the dates in the file paths are read. The ledger is bucketed, so
    it does not need a shuffle.
    """

    def filter_new_files(
        update: Update, candidates: DataFrame, days: Days
    ) -> DataFrame:
        return unseen(candidates, update.read(LEDGER, days))

    return _publish_work_list(warehouse, files, as_of, filter_new_files)


def _publish_work_list(
    warehouse: Warehouse,
    files: DataFrame,
    as_of: datetime,
    select_files: Callable[[Update, DataFrame, Days], DataFrame],
) -> DataFrame:
    """Commit the next work list.

    ``select_files`` receives the deduplicated files and their ledger partition dates.
    """
    with temporary_scratch(warehouse.spark) as scratch:
        candidates, metrics = scratch.keep_and_measure(
            manifest.deduplicate_by_path(files), days=f"collect_set({LEDGER.day})"
        )

        def write_work_items(update: Update) -> dict:
            selected = select_files(update, candidates, metrics["days"])
            items = selected.select("*", *named_exprs(tasksend=literal(as_of)))
            work_lists = {
                table: items.filter(f"route = '{route}'")
                for route, table in WORK_LISTS.items()
            }
            return update.write_all(
                {**work_lists, LEDGER: build_dispatch_records(items)}
            )

        written = get_work_list_series(warehouse).extend(write_work_items)
    return written[WORK_LISTS["bundle"]].union(written[WORK_LISTS["single"]])


def discover(
    warehouse: Warehouse,
    listing: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    hours: int = LOOK_BACK_HOURS,
    staging_root: str = STAGING_ROOT,
) -> DataFrame:
    """Run hourly discovery: dispatch valid files from the current hour and the lookback window."""
    listing = manifest.filter_date_folders(
        listing, manifest.get_lookback_days(as_of, hours)
    )
    files = manifest.build_work_items(
        listing, get_active_sources(registry), staging_root
    )
    return dispatch(warehouse, manifest.filter_last_hours(files, as_of, hours), as_of)


def get_catch_up_days(as_of: datetime, days: Iterable[date] | None) -> list[date]:
    """Return the dates whose folders a catch-up run scans."""
    if days is None:
        return manifest.get_lookback_days(as_of, REPAIR_LOOK_BACK_HOURS)
    return list(days)


def catch_up(
    warehouse: Warehouse,
    listing: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    days: Iterable[date] | None = None,
    source_ids: Iterable[str | int] | None = None,
    staging_root: str = STAGING_ROOT,
) -> DataFrame:
    """Dispatch the files that hourly runs missed on the given ``days`` (default: the last week).

    The ``hours_behind`` column holds each file's dispatch delay.
    """
    dates = get_catch_up_days(as_of, days)
    listing = manifest.filter_date_folders(
        manifest.select_sources(listing, source_ids), dates
    )
    files = manifest.build_work_items(
        listing, get_active_sources(registry), staging_root
    )
    if days is None:
        candidates = manifest.filter_last_hours(files, as_of, REPAIR_LOOK_BACK_HOURS)
    else:
        candidates = manifest.filter_by_days(files, dates)
    dispatched = dispatch(warehouse, candidates, as_of)
    return dispatched.select(
        "*", *named_exprs(hours_behind=hours_between("filetime", "tasksend"))
    )


def resend(
    warehouse: Warehouse,
    listing: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    retry_policy: RetryPolicy = RetryPolicy(),
    staging_root: str = STAGING_ROOT,
) -> DataFrame:
    """Retry and return the last week's stalled tasks whose files still exist upstream.

    Each retry appends a ledger row that starts the next retry delay, so a rerun or a concurrent
    run dispatches nothing. If the original copy does land, workers still load its reports only once.
    """

    def filter_due_for_retry(
        update: Update, candidates: DataFrame, days: Days
    ) -> DataFrame:
        due_tasks = get_unfinished_tasks(
            read_ledger(update, days), as_of, retry_policy
        ).filter("verdict = 'due'")
        return candidates.join(due_tasks, list(TASK_KEY), "left_semi")

    listing = manifest.filter_date_folders(listing, get_catch_up_days(as_of, None))
    files = manifest.build_work_items(
        listing, get_active_sources(registry), staging_root
    )
    recent_files = manifest.filter_last_hours(files, as_of, REPAIR_LOOK_BACK_HOURS)
    return _publish_work_list(warehouse, recent_files, as_of, filter_due_for_retry)


def backfill(
    warehouse: Warehouse,
    listing: DataFrame,
    managers: Mapping[str, Iterable[str]],
    days: Iterable[date],
    as_of: datetime,
    backup_root: str = BACKUP_ROOT,
    staging_root: str = STAGING_ROOT,
) -> DataFrame:
    """Append the backup files for the given managers and days to the bundle work list.

    The ledger is not checked, because a backfill is an explicit request to dispatch files again.
    """
    files = manifest.build_backfill_manifest(
        listing, managers, days, backup_root, staging_root
    )
    work_item_columns = named_exprs(
        filename="staging_path",
        filetime=midnight("file_date"),
        route="'bundle'",
        tasksend=literal(as_of),
    )
    items = files.select("nid", "source_path", *work_item_columns)
    get_work_list_series(warehouse).extend(
        lambda update: update.write(WORK_LISTS["bundle"], items)
    )
    return files


def read_work_items(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Read the items from both work lists for the given days (default: all)."""
    bundles, singles = (warehouse.read(table, days) for table in WORK_LISTS.values())
    return bundles.union(singles)


def read_work_items_between(warehouse: Warehouse, start: int, stop: int) -> DataFrame:
    """Read the work items from commits ``start`` (inclusive) to ``stop`` (exclusive)."""
    commits = list(map(get_work_list_series(warehouse).commit, range(start, stop)))
    bundles, singles = (
        warehouse.read_commits(table, commits) for table in WORK_LISTS.values()
    )
    return bundles.union(singles)
