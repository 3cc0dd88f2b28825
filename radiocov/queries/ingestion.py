"""Queries that ingest landed archives and summarize the resulting warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.functions.sql import literal, named_exprs, is_in
from radiocov.operators.ledger import TASK_KEY
from radiocov.operators.rollups import truncate_to_grain, daily_operator_rollup
from radiocov.plans.discovery import read_work_items
from radiocov.plans.ingest import IngestionJob, parse_archive_members, rejects
from radiocov.plans.progress import read_ledger
from radiocov.plans.recovery import recover
from radiocov.plans.reporting import build_coverage_grid, build_reports
from radiocov.plans.workers import hourly_cycle
from radiocov.queries.workspace import (
    AS_OF,
    compute_control_totals,
    new_warehouse,
    create_warehouse_with_ledger,
)
from radiocov.schemas import CELL_PERIOD, SERVING_MEASURES
from radiocov.sources.archives import IS_SINGLE, list_members
from radiocov.sources.tables import read_table
from radiocov.sources.warehouse import Warehouse

FIRST_CYCLE_CUTOFF = datetime(2024, 2, 2)

# Column summed as the control total for each table written by ingestion.
_CONTROL_TOTAL_COLUMNS = {
    catalog.SERVING_COUNTERS: "sc_rsrp_numerator",
    catalog.NEIGHBOUR_COUNTERS: "nc_rsrpdiff_numerator",
    catalog.OPERATOR_COUNTERS: "rsrp_maxavg_cmcc",
    catalog.NEIGHBOUR_OPERATOR_COUNTERS: "nc_rsrp_accumulate",
    catalog.CARRIER_COUNTERS: "freq_rsrp_accumulate",
    catalog.SERVING_DETAIL: "ltescrsrp",
}
_LOAD_METRIC_COLUMNS = ["samples", "scinfo_rows", "rejects"]
_PROGRESS_COUNT_COLUMNS = ["begun_rows", "finished_rows"]


def _ingest_into_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime, archive_filter: str
) -> Warehouse:
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    archives = read_table(spark, data_dir, "landed_archives").filter(archive_filter)
    IngestionJob(warehouse, as_of, read_table(spark, data_dir, "enb_sp")).run(archives)
    return warehouse


def _compute_ingestion_totals(warehouse: Warehouse) -> DataFrame:
    keys = ["file_path", "table_name", "eci"]
    return compute_control_totals(warehouse, _CONTROL_TOTAL_COLUMNS, keys, "level_sum")


def ingest_bundles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest bundles and return the row count and control total per archive, table and cell."""
    return _compute_ingestion_totals(
        _ingest_into_warehouse(spark, data_dir, as_of, f"NOT {IS_SINGLE}")
    )


def ingest_singles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest single-report archives and return serving counters with other tables' row counts."""
    warehouse = _ingest_into_warehouse(spark, data_dir, as_of, IS_SINGLE)
    row_count_exprs = {
        f"{name}_rows": f"sum(IF(table_name = '{name}', row_count, 0))"
        for name in ("nccounter", "nccmpcounter", "freqcounter", "scinfo")
    }
    keys = ["file_path", "eci"]
    return (
        warehouse.read(catalog.SERVING_COUNTERS)
        .select(*keys, "starttime", "enbid", *SERVING_MEASURES)
        .join(
            _compute_ingestion_totals(warehouse)
            .groupBy(*keys)
            .agg(*named_exprs(**row_count_exprs)),
            keys,
        )
    )


def _summarize_by_archive(warehouse: Warehouse) -> DataFrame:
    """Return load metrics per processed archive. A metric is null if it has no source rows."""
    aggregates_by_table = {
        catalog.DOCUMENTS: {"documents": "count(*)", "recovered": "count(part_no)"},
        catalog.SERVING_COUNTERS: {
            "samples": "sum(sc_rsrp_counter)",
            "recovered_samples": "sum(sc_rsrp_counter) FILTER (WHERE part_no IS NOT NULL)",
        },
        catalog.SERVING_DETAIL: {"scinfo_rows": "count(*)"},
        catalog.REJECTS: {"rejects": "count(*)"},
    }
    summary = warehouse.read(catalog.ARCHIVES).select("file_path", "nid")
    for table, aggregates in aggregates_by_table.items():
        table_metrics = (
            warehouse.read(table).groupBy("file_path").agg(*named_exprs(**aggregates))
        )
        summary = summary.join(table_metrics, "file_path", "left")
    return summary


def _summarize_by_task(warehouse: Warehouse) -> DataFrame:
    """Return load metrics per task, with counts of its total, started and finished ledger rows."""
    progress_exprs = named_exprs(
        ledger_rows="count(*)",
        begun_rows="count(taskbegin)",
        finished_rows="count(taskend)",
    )
    load_metrics = _summarize_by_archive(warehouse).withColumnRenamed(
        "file_path", "filename"
    )
    tasks = (
        read_ledger(warehouse)
        .groupBy(*TASK_KEY)
        .agg(*progress_exprs)
        .join(load_metrics, list(TASK_KEY), "left")
    )
    return tasks.fillna(0, _LOAD_METRIC_COLUMNS)


def ingest_dispatched(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process unfinished ledger tasks and return each task's outcome and load metrics."""
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    tasks = IngestionJob(
        warehouse, as_of, read_table(spark, data_dir, "enb_sp")
    ).run_dispatched(
        read_table(spark, data_dir, "filelist"),
        read_table(spark, data_dir, "landed_archives"),
    )
    outcome = named_exprs(
        outcome="IF(has_landed, IF(documents > 0, 'loaded', 'rejected'), 'absent')"
    )
    return tasks.join(_summarize_by_task(warehouse), list(TASK_KEY)).select(
        *TASK_KEY, *outcome, *_LOAD_METRIC_COLUMNS, *_PROGRESS_COUNT_COLUMNS
    )


def concurrent_hourly_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    first_cycle_cutoff: datetime = FIRST_CYCLE_CUTOFF,
) -> DataFrame:
    """Run two cycles of discovery concurrently with two workers and summarize each ledger task.

    The first cycle only includes archives that landed before ``first_cycle_cutoff``.
    """
    warehouse = create_warehouse_with_ledger(spark, data_dir)
    table_names = "enb_sp", "remote_listing", "source_registry", "landed_archives"
    stations, listing, registry, archives = (
        read_table(spark, data_dir, name) for name in table_names
    )
    for cycle_archives in (
        archives.filter(f"landed_at < {literal(first_cycle_cutoff)}"),
        archives,
    ):
        hourly_cycle(
            IngestionJob(warehouse, as_of, stations), listing, registry, cycle_archives
        )
    dispatched_tasks = read_work_items(warehouse).select(*TASK_KEY, "route")
    return (
        _summarize_by_task(warehouse)
        .join(dispatched_tasks, list(TASK_KEY), "left")
        .select(
            *TASK_KEY,
            *named_exprs(dispatched="route IS NOT NULL"),
            "ledger_rows",
            *_PROGRESS_COUNT_COLUMNS,
            *_LOAD_METRIC_COLUMNS,
        )
    )


def recover_rejects(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest archives, reprocess the rejects and return recovery metrics per archive.

    The initial load detects formats by file name; recovery detects them by content.
    """
    warehouse = new_warehouse(spark)
    archives = read_table(spark, data_dir, "landed_archives")
    ingestion = IngestionJob(warehouse, as_of, read_table(spark, data_dir, "enb_sp"))
    ingestion.load(archives)
    reprocessed_counts = (
        recover(ingestion, archives)
        .groupBy("file_path")
        .agg(*named_exprs(reopened="count(*)"))
    )
    metric_columns = ["reopened", "recovered", "samples", "recovered_samples"]
    return (
        archives.select("file_path")
        .join(_summarize_by_archive(warehouse), "file_path", "left")
        .join(reprocessed_counts, "file_path", "left")
        .select("file_path", *metric_columns)
        .fillna(0, metric_columns)
    )


def reject_bad_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine unusable archives, members and reports, and return their rejection reasons."""
    archives = read_table(spark, data_dir, "landed_archives").select(
        "file_path", "content"
    )
    parse_results = parse_archive_members(list_members(archives), as_of)
    warehouse = new_warehouse(spark)
    warehouse.append(
        catalog.REJECTS, catalog.with_lineage(rejects(parse_results), as_of)
    )
    return warehouse.read(catalog.REJECTS).select("file_path", "member_no", "reason")


def late_file_recompute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append late-arriving reports to the counters and return the recomputed daily rollup."""
    counter_table = catalog.OPERATOR_COUNTERS
    daily_table = catalog.DAILY_ROLLUP
    counters = catalog.with_lineage(read_table(spark, data_dir, "cmpcounter"), as_of)
    warehouse = new_warehouse(spark)
    with warehouse.update() as update:
        update.write_all(
            {counter_table: counters, daily_table: daily_operator_rollup(counters)}
        )

    ingestion = IngestionJob(warehouse, as_of, counter_tables=[counter_table])
    affected_days = ingestion.add_late_reports(
        read_table(spark, data_dir, "landed_archives")
    )

    late_counters = truncate_to_grain(
        warehouse.read(counter_table, affected_days).filter("file_path IS NOT NULL"),
        "day",
    )
    return (
        warehouse.read(daily_table)
        .join(late_counters.groupBy(*CELL_PERIOD).count(), list(CELL_PERIOD), "left")
        .select(
            *CELL_PERIOD,
            "rsrp_count_cmcc",
            "rsrp_weak_cmcc",
            "rsrp_count_chun",
            "rsrp_count_chte",
            *named_exprs(
                late_rows="coalesce(count, 0)",
                rebuilt=is_in(daily_table.day, affected_days),
            ),
        )
    )


def archives_to_county_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline end to end and return daily own-network coverage per county."""
    warehouse = new_warehouse(spark)
    ingestion = IngestionJob(
        warehouse, as_of, counter_tables=[catalog.OPERATOR_COUNTERS]
    )
    ingestion.load(read_table(spark, data_dir, "landed_archives"))
    build_reports(
        warehouse,
        warehouse.read(catalog.OPERATOR_COUNTERS),
        read_table(spark, data_dir, "eutrancell_res"),
        warehouse.days(catalog.OPERATOR_COUNTERS),
    )
    return warehouse.read(catalog.COUNTY_COVERAGE)


def archives_to_coverage_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest all landed archives and build the coverage grid from the stored samples."""
    warehouse = new_warehouse(spark)
    ingestion = IngestionJob(warehouse, as_of, counter_tables=[], keep_samples=True)
    ingestion.load(read_table(spark, data_dir, "landed_archives"))
    build_coverage_grid(warehouse, read_table(spark, data_dir, "enb_sites"))
    return warehouse.read(catalog.COVERAGE_GRID)
