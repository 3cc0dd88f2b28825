"""Incremental workers that consume work lists, and the hourly cycle that runs them with discovery.

Work lists are numbered sequentially. Each worker checkpoints its offset and the pending tasks whose
files have not landed yet. A batch reads only newer lists and checks only those pending files, so
its cost depends on the new data, not on the size of the history. An idle batch writes nothing.
"""

import json
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from radiocov.config import RETENTION_DAYS, STAGING_ROOT
from radiocov.functions.names import is_single_report_archive
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.ledger import TASK_KEY
from radiocov.plans import discovery
from radiocov.plans.ingest import IngestionJob, check_landed_archives
from radiocov.plans.progress import read_ledger
from radiocov.schemas import TIMESTAMP_TYPE, to_ddl, create_empty_df
from radiocov.session import run_concurrently
from radiocov.sources.filesystem import Folder
from radiocov.sources.scratch import job_scratch
from radiocov.sources.series import find_first_free_index

WORKER_FILTERS = {
    "all": "true",
    "singles": is_single_report_archive("filename"),
    "bundles": f"NOT {is_single_report_archive('filename')}",
}
"""Default SQL predicates for assigning tasks to workers, keyed by worker name."""

_WORK_ITEM_COLUMNS = (*TASK_KEY, "filetime")
_PENDING_SCHEMA = {
    "filename": "string",
    "nid": "bigint",
    "filetime": TIMESTAMP_TYPE,
    "waiting_since": TIMESTAMP_TYPE,
}


class BatchResult(NamedTuple):
    """Counts of the tasks a batch finished and the tasks still waiting for their files."""

    finished: int
    waiting: int


@dataclass(frozen=True)
class Worker:
    """Ingests the tasks matching ``takes``, a SQL predicate on ``filename`` and ``nid``.

    The predicate defaults to ``WORKER_FILTERS[name]``. Workers with disjoint tasks can run
    concurrently. A new worker starts with all unfinished tasks in the ledger. A file that is
    missing for the whole retention period is no longer polled, and its task stays open.
    """

    ingestion: IngestionJob
    name: str = "all"
    takes: str | None = None

    def work(self, archives: DataFrame | str) -> BatchResult:
        """Process one batch, reading archives from a DataFrame or a staging directory.

        The checkpoint is written last, so the next batch completes any interrupted work.
        """
        warehouse = self.ingestion.warehouse
        as_of = self.ingestion.as_of
        checkpoint_dir = Folder(
            warehouse.spark, f"{warehouse.root}/workers/{self.name}"
        )
        batch_id = find_first_free_index(
            lambda index: checkpoint_dir.exists(str(index))
        )
        start_offset, pending_count, pending_df = _load_checkpoint(
            checkpoint_dir, batch_id
        )
        end_offset = discovery.get_work_list_series(warehouse).end(start_offset)
        is_idle = batch_id > 0 and end_offset == start_offset

        with job_scratch(warehouse.spark) as scratch:
            items_df = (
                discovery.read_work_items_between(warehouse, start_offset, end_offset)
                if batch_id
                else self._backlog()
            )
            items_df = items_df.filter(self.takes or WORKER_FILTERS[self.name]).select(
                *_WORK_ITEM_COLUMNS
            )
            if pending_count:
                _, pending_df, landed = check_landed_archives(pending_df, archives)
                is_idle = is_idle and not landed
                items_df = items_df.union(
                    pending_df.filter("has_landed").select(*_WORK_ITEM_COLUMNS)
                )
                pending_df = pending_df.filter("NOT has_landed").select(
                    *_PENDING_SCHEMA
                )
            if is_idle:
                return BatchResult(0, pending_count)

            tasks_df = self.ingestion.run_dispatched(items_df, archives)
            missing_df = tasks_df.filter("NOT has_landed").selectExpr(
                *_WORK_ITEM_COLUMNS, literal(as_of)
            )
            pending_df, metrics = scratch.keep_and_measure(
                pending_df.union(missing_df)
                .groupBy(*TASK_KEY)
                .agg(
                    *named_exprs(
                        filetime="min(filetime)", waiting_since="max(waiting_since)"
                    )
                )
                .filter(
                    f"waiting_since > {literal(as_of - timedelta(days=RETENTION_DAYS))}"
                ),
                waiting="count(*)",
            )
            with checkpoint_dir.publishing(str(batch_id)) as temp_path:
                pending_df.write.parquet(f"{temp_path}/pending")
                progress = json.dumps({"position": end_offset} | metrics)
                Folder(checkpoint_dir.spark, temp_path).write_text("progress", progress)
            return BatchResult(
                tasks_df.filter("has_landed").count(), metrics["waiting"]
            )

    def _backlog(self) -> DataFrame:
        warehouse = self.ingestion.warehouse
        unfinished_df = (
            read_ledger(warehouse).filter("taskend IS NULL").select(*_WORK_ITEM_COLUMNS)
        )
        return unfinished_df.union(
            discovery.read_work_items(warehouse).select(*_WORK_ITEM_COLUMNS)
        )


def _load_checkpoint(
    checkpoint_dir: Folder, batch_id: int
) -> tuple[int, int, DataFrame]:
    """Return the offset, pending task count and pending tasks that a batch starts from."""
    if not batch_id:
        return 0, 0, create_empty_df(checkpoint_dir.spark, _PENDING_SCHEMA)
    progress = json.loads(checkpoint_dir.read_text(f"{batch_id - 1}/progress"))
    pending_df = checkpoint_dir.spark.read.schema(to_ddl(_PENDING_SCHEMA)).parquet(
        f"{checkpoint_dir.path}/{batch_id - 1}/pending"
    )
    return progress["position"], progress["waiting"], pending_df


def hourly_cycle(
    ingestion: IngestionJob,
    listing_df: DataFrame,
    registry_df: DataFrame,
    archives: DataFrame | str,
    staging_root: str = STAGING_ROOT,
) -> tuple[DataFrame, BatchResult]:
    """Run discovery and the ``singles`` and ``bundles`` workers concurrently on one warehouse.

    Returns the dispatched files and the summed batch results of both workers. A work list
    published after a worker has started is processed in the next cycle.
    """
    discovery_args = ingestion.warehouse, listing_df, registry_df, ingestion.as_of
    dispatched_df, *batch_results = run_concurrently(
        partial(discovery.discover, *discovery_args, staging_root=staging_root),
        *(
            partial(Worker(ingestion, name).work, archives)
            for name in ("singles", "bundles")
        ),
    )
    return dispatched_df, BatchResult(*map(sum, zip(*batch_results, strict=True)))
