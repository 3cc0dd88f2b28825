"""Streaming jobs that dispatch listed files, track their tasks and load the counter tables."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from radiocov.catalog import LIVE_TASKS
from radiocov.config import STAGING_ROOT
from radiocov.functions.sql import named_exprs
from radiocov.operators.ledger import TASK_KEY
from radiocov.operators.manifest import build_work_items
from radiocov.plans.discovery import dispatch
from radiocov.plans.ingest import IngestionJob
from radiocov.plans.workers import Worker
from radiocov.sources.registry import get_active_sources
from radiocov.sources.scratch import job_scratch
from radiocov.sources.warehouse import Update, Warehouse
from radiocov.streaming.sinks import (
    get_checkpoint_folder,
    foreach_batch_idempotent,
    merge_partitions,
)

Clock = Callable[[], datetime]


def dispatch_new_files(
    listings: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    clock: Clock = datetime.now,
    staging_root: str = STAGING_ROOT,
) -> DataStreamWriter:
    """Dispatch each valid file, regardless of age, when it first appears in a listing.

    Files are deduplicated against the ledger, so replaying a batch is idempotent and this stream
    can run concurrently with the hourly and repair runs.
    """
    sources = get_active_sources(registry)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dispatch(warehouse, build_work_items(batch_df, sources, staging_root), clock())

    checkpoint = get_checkpoint_folder(warehouse, "new_files").path
    return listings.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def ingest_archives(
    archives: DataFrame, ingestion: IngestionJob, clock: Clock | None = None
) -> DataStreamWriter:
    """Ingest archives as they land. If ``clock`` is given, each batch gets its own as-of time."""

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        batch_job = replace(ingestion, as_of=clock()) if clock else ingestion
        batch_job.write(update, batch_df)

    return foreach_batch_idempotent(
        archives, ingestion.warehouse, "ingest", write_batch
    )


def poll(
    warehouse: Warehouse, name: str, job: Callable[[], object]
) -> DataStreamWriter:
    """Run a job on every trigger and clean up its scratch space afterwards.

    The job detects new input from its own records. Unlike Spark's file source, this keeps no
    in-memory list of every path seen and does not skip old or empty files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job_scratch(warehouse.spark):
            job()

    ticks = warehouse.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    checkpoint = get_checkpoint_folder(warehouse, f"{name}-{uuid.uuid4().hex}").path
    return ticks.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def follow_work_lists(
    worker: Worker,
    get_archives: Callable[[], DataFrame | str],
    clock: Clock = datetime.now,
) -> DataStreamWriter:
    """Run the worker on every trigger, using the table or folder returned by ``get_archives``."""

    def run_worker() -> None:
        replace(worker, ingestion=replace(worker.ingestion, as_of=clock())).work(
            get_archives()
        )

    return poll(worker.ingestion.warehouse, f"worker-{worker.name}", run_worker)


def _merge_task_states(partial_states: DataFrame) -> DataFrame:
    """Merge partial states (``begins``, ``last_end``) into one row per task, in any input order."""
    state = """CASE WHEN last_end IS NULL THEN 'running'
                    WHEN array_max(begins) > last_end THEN 'retrying' ELSE 'done' END"""
    begins = "sort_array(array_distinct(flatten(collect_set(begins))))"
    return (
        partial_states.groupBy(*TASK_KEY)
        .agg(*named_exprs(begins=begins, last_end="max(last_end)"))
        .select(
            "*",
            *named_exprs(
                attempts="bigint(size(begins))",
                first_begin="array_min(begins)",
                last_begin="array_max(begins)",
                state=state,
            ),
        )
    )


def track_tasks(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one row per task into ``live_tasks``, which is the stream's only state.

    Each row stores the task's distinct begin times, which are used to deduplicate events.
    """
    partial_states = events.filter("stage IN ('taskbegin', 'taskend')").select(
        *TASK_KEY,
        *named_exprs(
            begins="IF(stage = 'taskbegin', array(stamped_at), array())",
            last_end="IF(stage = 'taskend', stamped_at, NULL)",
        ),
    )

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _merge_task_states(existing_df.unionByName(new_df))

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        merge_partitions(update, LIVE_TASKS, _merge_task_states(batch_df), merge)

    return foreach_batch_idempotent(partial_states, warehouse, "tasks", write_batch)
