"""Main ingestion job: load landed archives into the counter, sample detail and sample tables.

Archives are selected by path before any content is read. Each document is extracted and parsed
once. Its samples are materialised in a scratch table, from which each output reads only the
columns it needs. All outputs are committed atomically with a record of their source archives and
documents, so the job is idempotent: a rerun or a replayed batch opens no archives and adds no rows.

Jobs may ingest different archives concurrently. A job commits nothing if it finds at commit time
that another job has loaded any of the same documents.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from radiocov import catalog
from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.sql import named_exprs
from radiocov.functions.times import is_late
from radiocov.operators import counters
from radiocov.operators.detail import filter_by_allowlist, serving_detail
from radiocov.operators.ledger import (
    TASK_KEY,
    get_archive_tasks,
    unfinished,
    with_prior_state,
)
from radiocov.operators.rollups import daily_operator_rollup
from radiocov.operators.samples import explode_samples
from radiocov.plans.progress import read_ledger_for_tasks, mark_begun, mark_finished
from radiocov.plans.records import (
    PATH_RANGE_AGGS,
    filter_selected_files,
    filter_by_path_range,
    upsert_file_records,
)
from radiocov.schemas import NEIGHBOUR_FIELDS, create_empty_df
from radiocov.session import run_concurrently
from radiocov.sources.archives import (
    DOCUMENT_KEYS,
    IS_SINGLE,
    MEMBER_KEYS,
    list_members,
)
from radiocov.sources.dated import Table
from radiocov.sources.folders import find_task_archives
from radiocov.sources.scratch import job_scratch, get_result_scratch
from radiocov.sources.series import CommitSequence
from radiocov.sources.warehouse import Update, Warehouse
from radiocov.sources.xml_reports import apply_retention, parse_members

COUNTER_TABLES: dict[Table, Callable[..., DataFrame]] = {
    catalog.SERVING_COUNTERS: counters.serving_counters,
    catalog.NEIGHBOUR_COUNTERS: counters.neighbour_counters,
    catalog.OPERATOR_COUNTERS: counters.comparison_counters,
    catalog.NEIGHBOUR_OPERATOR_COUNTERS: counters.neighbour_operator_counters,
    catalog.CARRIER_COUNTERS: counters.carrier_counters,
}

# Neighbour fields required by the counters and the serving detail.
_COUNTED_FIELDS = ("LteNcRSRP", "LteNcEarfcn", "LteNcPci", "GsmNcellCarrierRSSI")

# monotonically_increasing_id() starts each Spark partition at a new multiple of this step.
_TASK_STEP = 1 << 33
_SERIAL = "monotonically_increasing_id()"
_HIGHEST_ROW = f"greatest(sample_serial % {_TASK_STEP}, doc_serial % {_TASK_STEP})"


def parse_archive_members(members: DataFrame, as_of: datetime) -> DataFrame:
    """Parse archive members into reports, setting a reject ``reason`` on the unusable ones."""
    return apply_retention(parse_members(members), as_of).selectExpr(
        "* EXCEPT (reason, status)", "coalesce(reason, nullif(status, 'ok')) AS reason"
    )


def rejects(outcomes: DataFrame) -> DataFrame:
    """Return the rejected inputs. ``member_no`` is null when a whole archive was rejected."""
    member_no_expr = f"IF({IS_SINGLE} OR reason = 'bad_archive', NULL, member_no)"
    return outcomes.filter("reason IS NOT NULL AND piece_no = 0").selectExpr(
        "* EXCEPT (member_no)", f"{member_no_expr} AS member_no"
    )


def _size_bytes(archives: DataFrame) -> str:
    return (
        "size_bytes" if "size_bytes" in archives.columns else "bigint(length(content))"
    )


def find_unprocessed_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Return the paths of new or repaired archives, with an ``is_repair`` flag.

    An archive counts as repaired if it was damaged and its landing time or size has since changed.
    """
    candidates = archives.selectExpr("file_path", "false AS is_repair")
    if warehouse.is_new(catalog.ARCHIVES):
        return candidates
    processed = warehouse.read_alongside(catalog.ARCHIVES, candidates)
    new_archives = candidates.join(processed, "file_path", "left_anti")
    damaged = processed.filter("is_damaged")
    path_range = damaged.select(*named_exprs(**PATH_RANGE_AGGS)).first().asDict()
    if path_range["first"] is None:
        return new_archives
    repaired = (
        filter_selected_files(archives, damaged, path_range)
        .select(
            "file_path", "landed_at", *named_exprs(size_bytes=_size_bytes(archives))
        )
        .join(damaged, ["file_path", "landed_at", "size_bytes"], "left_anti")
    )
    return new_archives.union(repaired.selectExpr("file_path", "true"))


def check_landed_archives(
    tasks: DataFrame, archives: DataFrame | str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the candidate archives, the tasks with a ``has_landed`` flag, and the landed count.

    ``archives`` is either a DataFrame, which is filtered to the tasks' path range, or a staging
    folder, which is searched only for the tasks' files.
    """
    if isinstance(archives, DataFrame):
        path_range = tasks.selectExpr("filename AS file_path").select(
            *named_exprs(**PATH_RANGE_AGGS)
        )
        archives = filter_by_path_range(archives, path_range.first().asDict())
    else:
        archives = find_task_archives(tasks, archives)
    landed = archives.selectExpr("file_path AS filename", "nid", "true AS has_landed")
    flagged_tasks, metrics = get_result_scratch(tasks.sparkSession).keep_and_measure(
        tasks.join(landed, list(TASK_KEY), "left").fillna({"has_landed": False}),
        landed="count_if(has_landed)",
    )
    return archives, flagged_tasks, metrics["landed"]


@dataclass(frozen=True)
class IngestionJob:
    """Ingest archives into a warehouse from ``landed_archives`` or an equivalent folder.

    Reports older than the retention period at ``as_of`` are rejected. Sample detail is stored for
    the ``detail_stations``, if any. With ``keep_samples``, all samples are stored in ``ue_samples``
    for maps and other analyses. With ``by_content``, formats are detected from magic bytes instead
    of file names. Every run against a warehouse should use the same output tables, because
    documents are never reloaded.
    """

    warehouse: Warehouse
    as_of: datetime
    detail_stations: DataFrame | None = None
    rules: Rules = LEGACY_RULES
    counter_tables: Sequence[Table] = tuple(COUNTER_TABLES)
    keep_samples: bool = False
    by_content: bool = False

    def load(self, archives: DataFrame, chosen: DataFrame | None = None) -> None:
        """Load and commit the new documents from all archives, or only from the ``chosen`` paths."""
        with self.warehouse.update() as update:
            self.write(update, archives, chosen)

    def run(self, archives: DataFrame) -> None:
        """Load new or repaired archives regardless of their ledger state, and update the ledger."""
        tasks = get_archive_tasks(archives).selectExpr("*", "true AS has_landed")
        unprocessed = find_unprocessed_archives(
            self.warehouse, archives
        ).withColumnRenamed("file_path", "filename")
        pending = (
            with_prior_state(tasks, read_ledger_for_tasks(self.warehouse, tasks))
            .join(unprocessed, "filename", "left")
            .filter("prior_state != 'finished' OR is_repair IS NOT NULL")
        )
        with job_scratch(self.warehouse.spark):
            self._work(*_materialise_and_count(pending.distinct()), archives)

    def resume(self, archives: DataFrame) -> DataFrame:
        """Process the archives that are unfinished in the ledger and return their ``prior_state``."""
        tasks = get_archive_tasks(archives).selectExpr("*", "true AS has_landed")
        pending, counts = _materialise_and_count(
            unfinished(tasks, read_ledger_for_tasks(self.warehouse, tasks))
        )
        self._work(pending, counts, archives)
        return pending.selectExpr("filename AS file_path", "nid", "prior_state")

    def run_dispatched(
        self, work_items: DataFrame, archives: DataFrame | str
    ) -> DataFrame:
        """Process the unfinished tasks in ``work_items`` and return them with a ``has_landed`` flag.

        ``archives`` is a DataFrame or a staging folder. All tasks are marked as begun, and those
        whose file is missing stay unfinished for a later run.
        """
        tasks = work_items.groupBy(*TASK_KEY).agg(
            *named_exprs(filetime="min(filetime)")
        )
        tasks, counts = _materialise_and_count(
            unfinished(tasks, read_ledger_for_tasks(self.warehouse, work_items))
        )
        archives, tasks, landed_count = check_landed_archives(tasks, archives)
        self._work(tasks, counts, archives if landed_count else None)
        return tasks.select(*TASK_KEY, "filetime", "has_landed")

    def _work(self, tasks: DataFrame, seen: dict, archives: DataFrame | None) -> None:
        """Mark the tasks as begun, load the landed archives, and mark their tasks as finished.

        An interrupted run leaves its tasks begun, and a retry adds only the missing data. A task
        whose file is still missing gets a single begin event rather than one per run.
        """
        if not seen["tasks"]:
            return
        start_time = time.monotonic()
        landed_tasks = tasks.filter("has_landed")
        tasks_to_begin = tasks.filter("has_landed OR NOT all_begun")
        mark_begun(self.warehouse, tasks_to_begin, self.as_of, any_new=seen["new"] > 0)
        if archives is not None:
            self.load(archives, landed_tasks.selectExpr("filename AS file_path"))
            finished_at = self.as_of + timedelta(seconds=time.monotonic() - start_time)
            mark_finished(self.warehouse, landed_tasks, finished_at)

    def add_late_reports(self, archives: DataFrame) -> list[str]:
        """Load only the documents that landed too late for the hourly runs.

        The daily rollup is rebuilt for the affected days in the same transaction. Those days are
        returned so that their reports can be rerun.
        """
        counter_table = catalog.OPERATOR_COUNTERS
        with self.warehouse.update() as update:
            written = self.write(
                update, archives, only=is_late("starttime", "landed_at")
            )
            days = counter_table.days_of(written[counter_table])
            all_counters = update.read(counter_table, days).union(
                written[counter_table]
            )
            update.write(
                catalog.DAILY_ROLLUP,
                daily_operator_rollup(all_counters, self.rules),
                days,
            )
        return days

    def write(
        self,
        update: Update,
        archives: DataFrame,
        chosen: DataFrame | None = None,
        only: str | None = None,
    ) -> dict[Table, DataFrame]:
        """Write the new documents within ``update`` and return the written counters.

        ``chosen`` restricts the archives to the given paths. ``only`` is a SQL predicate on
        documents; when it is set, the archives are not recorded as processed.
        """
        candidates = (
            archives
            if chosen is None
            else archives.join(chosen, "file_path", "left_semi")
        )
        with job_scratch(update.spark) as scratch:
            day_expr = catalog.ARCHIVES.day
            unprocessed, metrics = scratch.keep_and_measure(
                find_unprocessed_archives(update, candidates).selectExpr(
                    "*", f"{day_expr} AS path_day"
                ),
                days="collect_set(path_day)",
                repaired="collect_set(IF(is_repair, path_day, NULL))",
                **PATH_RANGE_AGGS,
            )
            if not metrics["days"]:
                return {
                    table: create_empty_df(update.spark, table.layout)
                    for table in self.counter_tables
                }

            def build_audit_writes(outcomes: DataFrame) -> list:
                records = {} if only else self._stamped(_records(outcomes))
                upsert = partial(
                    upsert_file_records,
                    update,
                    files=unprocessed,
                    days=metrics["repaired"],
                )
                return [partial(upsert, table, df) for table, df in records.items()]

            return self.store(
                update,
                filter_selected_files(archives, unprocessed, metrics),
                metrics["days"],
                build_audit_writes,
                only,
            )

    def store(
        self,
        update: Update,
        archives: DataFrame,
        days: list[str],
        build_audit_writes: Callable[[DataFrame], list[Callable]],
        only: str | None = None,
    ) -> dict[Table, DataFrame]:
        """Extract archives whose path dates are in ``days`` and write the members not yet loaded.

        ``build_audit_writes`` receives one outcome row per document or reject, and returns
        additional writes to run.
        """
        size_column = named_exprs(size_bytes=_size_bytes(archives))
        members = list_members(
            archives.withColumn("size_bytes", *size_column), self.by_content
        )
        new_members = members.join(
            update.read(catalog.DOCUMENTS, days), list(MEMBER_KEYS), "left_anti"
        )
        reports = parse_archive_members(new_members, self.as_of).filter(
            f"piece_no > 0 OR {only or 'true'}"
        )
        if self.keep_samples:
            numbered_reports = reports.selectExpr("*", f"{_SERIAL} AS doc_serial")
            parsed = explode_samples(
                numbered_reports, NEIGHBOUR_FIELDS, sample_serial=_SERIAL
            )
        else:
            parsed = explode_samples(reports, _COUNTED_FIELDS)
        samples = parsed.filter("sample_no IS NOT NULL")
        outcomes = parsed.filter("piece_no = 0 AND coalesce(sample_no, 0) = 0")

        writes = [partial(update.write_all, self._measurements(samples, outcomes))]
        writes += (
            [partial(self._write_samples, update, samples)] if self.keep_samples else []
        )
        written = run_concurrently(*writes, *build_audit_writes(outcomes))[0]

        def has_write_conflict() -> bool:
            table = catalog.DOCUMENTS
            if self.warehouse.folders(table, days) == update.folders(table, days):
                return False
            return (
                not written[table]
                .join(self.warehouse.read(table, days), list(MEMBER_KEYS))
                .isEmpty()
            )

        update.refuse_if(
            has_write_conflict, "another job has loaded some of the same documents"
        )
        return written

    def _measurements(
        self, samples: DataFrame, outcomes: DataFrame
    ) -> dict[Table, DataFrame]:
        outputs = {
            table: COUNTER_TABLES[table](samples, self.rules, DOCUMENT_KEYS)
            for table in self.counter_tables
        }
        if self.detail_stations is not None:
            detail = serving_detail(samples, DOCUMENT_KEYS)
            outputs[catalog.SERVING_DETAIL] = filter_by_allowlist(
                detail, self.detail_stations
            )
        return self._stamped(
            outputs | {catalog.DOCUMENTS: outcomes.filter("reason IS NULL")}
        )

    def _stamped(self, outputs: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
        return {
            table: catalog.with_lineage(df, self.as_of) for table, df in outputs.items()
        }

    def _write_samples(self, update: Update, samples: DataFrame) -> None:
        """Write the samples with IDs from a newly reserved block that fits every Spark partition.

        Samples from large reports are numbered separately, so they get odd IDs to avoid collisions.
        """
        partition_id_expr = f"greatest(sample_serial, doc_serial) DIV {_TASK_STEP}"
        size_exprs = (
            f"coalesce(max({expr}), 0) + 1"
            for expr in (partition_id_expr, _HIGHEST_ROW)
        )
        num_partitions, rows_per_partition = samples.selectExpr(*size_exprs).first()
        first_id = _reserve_ids(self.warehouse, 2 * num_partitions * rows_per_partition)

        def build_id_expr(serial_col: str) -> str:
            return f"{first_id} + 2 * ({serial_col} DIV {_TASK_STEP} * {rows_per_partition} + {serial_col} % {_TASK_STEP})"

        extra_columns = named_exprs(
            sample_id=f"{build_id_expr('sample_serial')} + int(piece_no > 0)",
            doc_id=build_id_expr("doc_serial"),
            arrived_at="landed_at",
        )
        update.write(catalog.SAMPLES, samples.select("*", *extra_columns))


def _materialise_and_count(tasks: DataFrame) -> tuple[DataFrame, dict]:
    count_exprs = {"tasks": "count(*)", "new": "count_if(prior_state = 'new')"}
    return get_result_scratch(tasks.sparkSession).keep_and_measure(tasks, **count_exprs)


def _records(outcomes: DataFrame) -> dict[Table, DataFrame]:
    is_damaged = "count_if(reason NOT IN ('skipped_member', 'expired')) > 0"
    by_archive = outcomes.groupBy("file_path", "nid", "landed_at", "size_bytes")
    return {
        catalog.REJECTS: rejects(outcomes),
        catalog.ARCHIVES: by_archive.agg(*named_exprs(is_damaged=is_damaged)),
    }


def _reserve_ids(warehouse: Warehouse, count: int) -> int:
    """Reserve ``count`` IDs, unique even across concurrent runs, and return the first one."""
    id_blocks = CommitSequence(warehouse, "sample-ids")

    def reserve_block(update: Update) -> int:
        latest = update.read_commits(
            catalog.FREE_IDS, [id_blocks.commit(id_blocks.end() - 1)]
        )
        first_id = latest.selectExpr("coalesce(max(first_id), 0)").first()[0]
        update.write(
            catalog.FREE_IDS, update.spark.sql(f"SELECT {first_id + count} AS first_id")
        )
        return first_id

    return id_blocks.extend(reserve_block)
