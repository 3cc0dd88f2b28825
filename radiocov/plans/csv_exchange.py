"""Jobs that convert, merge and load files for deployments that exchange counters as CSV."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.names import parent_folder, table_suffix
from radiocov.functions.sql import named_exprs, once, is_in
from radiocov.functions.text import nonempty_lines
from radiocov.operators.detail import neighbour_detail, serving_detail
from radiocov.operators.samples import explode_samples
from radiocov.partitioning import repartition_for_write
from radiocov.plans.ingest import COUNTER_TABLES
from radiocov.plans.records import (
    PATH_RANGE_AGGS,
    read_selected_files,
    upsert_file_records,
)
from radiocov.schemas import CSV_LAYOUTS, NEIGHBOUR_DETAIL_COLUMNS, NEIGHBOUR_FIELDS
from radiocov.session import run_concurrently, clone_session
from radiocov.sources.counter_csv import (
    matches_layout,
    parse_lines,
    read_lines,
    write_csv,
)
from radiocov.sources.dated import Table
from radiocov.sources.filesystem import create_folder_atomically
from radiocov.sources.folders import with_content
from radiocov.sources.scratch import job_scratch, temporary_scratch
from radiocov.sources.warehouse import Warehouse
from radiocov.sources.xml_reports import (
    apply_retention,
    parse_reports,
    repartition_for_parsing,
)

_DETAIL_FIELDS = [
    name for name in NEIGHBOUR_FIELDS if name.lower() in NEIGHBOUR_DETAIL_COLUMNS
]
_LINES = nonempty_lines("string(csv_text)")
_MERGE_LEVELS = ("source", "output")
# Spark's default open cost of 4 MB per file would pack only a few small files into each task.
_MANY_SMALL_FILES = {"spark.sql.files.openCostInBytes": "128k"}
_OUTPUT_HASH = "xxhash64(output)"


def converted_path(target: str, table: str) -> str:
    """Return a table's ``convert_reports`` output path, named so ``load_files`` recognises it."""
    return f"{target}/reports.{table}.csv"


def convert_reports(
    reports: DataFrame, target: str, as_of: datetime, rules: Rules = LEGACY_RULES
) -> None:
    """Convert plain XML reports to the seven CSV layouts in the new directory ``target``.

    Invalid and expired reports are listed with their status in ``<target>/rejects``. The directory
    is published atomically once all outputs are written.
    """
    spark = reports.sparkSession
    retained_reports = apply_retention(
        parse_reports(repartition_for_parsing(reports)), as_of
    )
    with create_folder_atomically(spark, target) as staging_dir, job_scratch(spark):
        parsed = explode_samples(retained_reports, _DETAIL_FIELDS)
        samples = parsed.filter("sample_no IS NOT NULL")
        outputs = {
            table: compute_counters(samples, rules, ["report_id"])
            for table, compute_counters in COUNTER_TABLES.items()
        }
        outputs[catalog.SERVING_DETAIL] = serving_detail(samples, keep=())
        outputs[catalog.NEIGHBOUR_DETAIL] = neighbour_detail(samples, keep=())
        rejected_reports = parsed.filter("status != 'ok' AND piece_no = 0").select(
            "report_id", "status"
        )
        run_concurrently(
            partial(rejected_reports.write.csv, f"{staging_dir}/rejects", header=True),
            *(
                partial(write_csv, df, table, converted_path(staging_dir, table.name))
                for table, df in outputs.items()
            ),
        )


def _safe_folder_name(path: str) -> str:
    """Return SQL for a filesystem-safe name: a hash of the full path plus its sanitized suffix."""
    sanitized_suffix = f"regexp_replace(right({path}, 80), '[^A-Za-z0-9._-]', '_')"
    return f"left(sha2({path}, 256), 24) || '-' || {sanitized_suffix}"


def merge_files(files: DataFrame, target: str) -> None:
    """Merge completed CSV files into one output per directory and table, keeping every line.

    Each output is the partition ``<target>/source=<parent of the folder>/output=<merged name>``. It
    contains a single file unless the data is too large for one task. Both partition values are
    shortened, so the lookup table ``<target>/_names/all`` stores each output's full
    ``merged_name``, ``<folder>.<table>.csv``.
    """
    merged_name = (
        f"{parent_folder('file_path')} || '.' || {table_suffix('file_path')} || '.csv'"
    )
    source = parent_folder("merged_name")
    partition_exprs = named_exprs(
        source=_safe_folder_name(source), output=_safe_folder_name("merged_name")
    )
    completed_files = files.select("*", *named_exprs(merged_name=merged_name)).filter(
        "merged_name IS NOT NULL"
    )
    completed_files = completed_files.select("*", *partition_exprs)
    file_contents = with_content(completed_files, "csv_text")
    lines = file_contents.selectExpr(*_MERGE_LEVELS, f"explode({_LINES}) AS line")
    with create_folder_atomically(files.sparkSession, target) as staging_dir:
        repartition_for_write(lines, "output").write.partitionBy(*_MERGE_LEVELS).text(
            staging_dir
        )
        completed_files.select("output", "merged_name").distinct().write.parquet(
            f"{staging_dir}/_names/all"
        )


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """Read every ``line`` written by ``merge_files``, with its ``merged_name``.

    Small outputs are packed into one task and large ones are split, up to the session's file split
    size. The join key is a hash of the long partition value, or the value itself if hashes collide.
    """
    name_lookup = spark.read.schema("output string, merged_name string").parquet(
        f"{target}/_names/all"
    )
    lines = read_lines(clone_session(spark, _MANY_SMALL_FILES), target, _MERGE_LEVELS)
    hash_collisions = (
        name_lookup.groupBy(*named_exprs(key=_OUTPUT_HASH)).count().filter("count > 1")
    )
    join_key = named_exprs(key=_OUTPUT_HASH if hash_collisions.isEmpty() else "output")
    # A join runs in its left side's session, so the config override affects only the lines scan.
    joined_df = name_lookup.select(*join_key, "merged_name").join(
        lines.select(*join_key, "line"), "key"
    )
    return joined_df.select("line", "merged_name")


def _read_validated_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines, with ``fits`` flagging those that match their table's schema.

    A file with nothing to load yields one row with a null ``line``.
    """
    suffix = table_suffix("file_path")
    table_name_expr = f"IF({is_in(suffix, CSV_LAYOUTS)}, {suffix}, NULL)"
    validation_cases = " ".join(
        f"WHEN '{table}' THEN {matches_layout('line', table)}" for table in CSV_LAYOUTS
    )
    lines_expr = f"IF(table_name IS NULL, NULL, {_LINES})"
    return (
        files.select("*", *named_exprs(table_name=once(table_name_expr)))
        .selectExpr("file_path", "table_name", f"explode_outer({lines_expr}) AS line")
        .select(
            "*",
            *named_exprs(
                fits=f"line IS NULL OR CASE table_name {validation_cases} END"
            ),
        )
    )


def load_files(warehouse: Warehouse, files: DataFrame, as_of: datetime) -> None:
    """Append each CSV file atomically to the table named by its suffix.

    Every file is recorded in ``csv_files`` as ``loaded``, ``rejected`` or ``skipped``. A file with
    any invalid line is written to ``csv_quarantine`` instead of being loaded. Later runs reprocess
    only rejected files, and load them if they have been fixed.
    """
    status = """CASE WHEN table_name IS NULL THEN 'skipped'
                     WHEN every(fits) THEN 'loaded' ELSE 'rejected' END"""
    with warehouse.update() as transaction, temporary_scratch(
        warehouse.spark
    ) as scratch:
        processed_files = transaction.read_alongside(catalog.CSV_FILES, files).filter(
            "status != 'rejected'"
        )
        pending_paths = files.select("file_path").join(
            processed_files, "file_path", "left_anti"
        )
        pending_paths, path_range = scratch.keep_and_measure(
            pending_paths, **PATH_RANGE_AGGS
        )
        if path_range["first"] is None:
            return
        pending_files = read_selected_files(
            files, pending_paths, path_range, "csv_text"
        )
        lines = scratch.keep(
            _read_validated_lines(pending_files), partition_by=["table_name"]
        )
        invalid_paths = scratch.keep(
            lines.filter("NOT fits").select("file_path").distinct()
        )
        valid_lines = lines.filter("line IS NOT NULL").join(
            invalid_paths, "file_path", "left_anti"
        )
        outputs = {
            table: parse_lines(valid_lines.filter(f"table_name = '{name}'"), name)
            for name, table in catalog.MEASUREMENT_TABLES.items()
        }
        file_records = {
            catalog.CSV_FILES: lines.groupBy("file_path", "table_name").agg(
                *named_exprs(status=status)
            ),
            catalog.CSV_QUARANTINE: read_selected_files(
                files, invalid_paths, path_range, "csv_text"
            ).select("*", *named_exprs(table_name=table_suffix("file_path"))),
        }

        def write_table(table: Table, df: DataFrame) -> None:
            df = catalog.with_lineage(df, as_of)
            if table in file_records:
                upsert_file_records(transaction, table, df, pending_paths)
            else:
                transaction.write(table, df)

        run_concurrently(
            *(
                partial(write_table, *output)
                for output in (outputs | file_records).items()
            )
        )
