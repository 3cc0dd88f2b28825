"""Ledger storage: an append-only dispatch table and an append-only task event log.

Each event records when a task began or ended. Events are merged into the dispatch records on read,
so any number of jobs can log events concurrently without rewriting each other's rows. Both tables
are partitioned by the date in the task's path, so a job reads only its own tasks' partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from radiocov.catalog import LEDGER, TASK_STAMPS
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.ledger import (
    merge_stage_times,
    build_dispatch_records,
    get_latest_stage_times,
    filter_new_events,
)
from radiocov.sources.dated import Days
from radiocov.sources.warehouse import Warehouse


def read_ledger(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Read the current ledger with the latest begin and end time of each task."""
    days = None if days is None else list(days)
    return merge_stage_times(
        warehouse.read(LEDGER, days),
        get_latest_stage_times(warehouse.read(TASK_STAMPS, days)),
    )


def read_ledger_for_tasks(warehouse: Warehouse, tasks: DataFrame) -> DataFrame:
    """Read the ledger partitions that contain the given tasks."""
    return read_ledger(
        warehouse, () if warehouse.is_new(LEDGER) else LEDGER.days_of(tasks)
    )


def record_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append workers' begin and end events, skipping redundant ones and those of unknown tasks."""
    warehouse.append(
        TASK_STAMPS, filter_new_events(events, read_ledger_for_tasks(warehouse, events))
    )


def _build_stage_events(
    tasks: DataFrame, stage: str, event_time: datetime
) -> DataFrame:
    return tasks.select(
        "*", *named_exprs(stage=literal(stage), stamped_at=literal(event_time))
    )


def mark_begun(
    warehouse: Warehouse, tasks: DataFrame, event_time: datetime, any_new: bool
) -> None:
    """Log a begin event per task, and add tasks whose ``prior_state`` is ``new`` to the ledger."""
    writes = {TASK_STAMPS: _build_stage_events(tasks, "taskbegin", event_time)}
    if any_new:
        new_tasks = tasks.filter("prior_state = 'new'").select(
            "*", *named_exprs(tasksend=literal(event_time))
        )
        writes[LEDGER] = build_dispatch_records(new_tasks)
    with warehouse.update() as update:
        update.write_all(writes)


def mark_finished(warehouse: Warehouse, tasks: DataFrame, event_time: datetime) -> None:
    warehouse.append(TASK_STAMPS, _build_stage_events(tasks, "taskend", event_time))
