"""Reprocess inputs that ingestion could not extract, detecting formats from magic bytes.

Servers deliver gzip files named ``.zip``, uncompressed XML inside bundles, and nested bundles.
Ingestion infers formats from file names and rejects these inputs. This job retries only those.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from radiocov.catalog import REJECTS, with_lineage
from radiocov.functions.sql import named_exprs
from radiocov.plans.ingest import IngestionJob, rejects
from radiocov.plans.records import (
    PATH_RANGE_AGGS,
    filter_selected_files,
    upsert_file_records,
)
from radiocov.sources.dated import Days
from radiocov.sources.folders import find_task_archives
from radiocov.sources.scratch import job_scratch

# Rejects with a part number already went through content-based detection, so a retry cannot help.
_IS_RECOVERABLE = (
    "reason IN ('bad_archive', 'bad_member', 'skipped_member') AND part_no IS NULL"
)


def recover(
    ingestion: IngestionJob, archives: DataFrame | str, days: Days | None = None
) -> DataFrame:
    """Load reports from the unreadable and skipped inputs of the given days (default: all).

    ``archives`` is a DataFrame or a staging folder. Returns the rejects that were eligible for
    recovery. Each is replaced by one reject per nested item that is still unusable, so a rerun
    opens no archives. Rejects whose archive no longer exists are left unchanged.
    """
    ingestion = replace(ingestion, by_content=True)
    with ingestion.warehouse.update() as update, job_scratch(update.spark) as scratch:
        existing_rejects = update.read(REJECTS, days)
        recoverable = existing_rejects.filter(_IS_RECOVERABLE)
        members_expr = "IF(count(member_no) = count(*), collect_set(member_no), NULL)"
        retry_files = recoverable.groupBy("file_path").agg(
            *named_exprs(only_members=members_expr)
        )
        if not isinstance(archives, DataFrame):
            archives = find_task_archives(
                retry_files.selectExpr("file_path AS filename"), archives
            )
        retry_files, metrics = scratch.keep_and_measure(
            retry_files.join(archives, "file_path", "left_semi"),
            days=f"collect_set({REJECTS.day})",
            **PATH_RANGE_AGGS,
        )

        def build_audit_writes(outcomes: DataFrame) -> list:
            unrecoverable = update.read(REJECTS, metrics["days"]).filter(
                f"NOT ({_IS_RECOVERABLE})"
            )
            new_rejects = with_lineage(rejects(outcomes), ingestion.as_of).select(
                *REJECTS.layout
            )
            merged_rejects = new_rejects.unionByName(
                unrecoverable.join(retry_files, "file_path", "left_semi")
            )
            return [
                partial(
                    upsert_file_records,
                    update,
                    REJECTS,
                    merged_rejects,
                    retry_files,
                    metrics["days"],
                )
            ]

        if metrics["days"]:
            ingestion.store(
                update,
                filter_selected_files(archives, retry_files, metrics, "inner"),
                metrics["days"],
                build_audit_writes,
            )
    return recoverable
