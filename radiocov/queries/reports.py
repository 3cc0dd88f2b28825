"""Queries for rollups and cell and county reports, including publish and export jobs."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.sql import literal
from radiocov.operators import inventory, reports, rollups
from radiocov.plans import reporting
from radiocov.queries.workspace import (
    AS_OF,
    compute_control_totals,
    days_between,
    new_warehouse,
)
from radiocov.sources.scratch import new_scratch_path
from radiocov.sources.tables import read_table

FIRST_RUN_AT = datetime(2024, 2, 1, 6)
RERUN_DAYS = days_between(date(2024, 1, 31), date(2024, 2, 2))


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eutrancell_res")


def daily_operator_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Aggregate own-network and competitor counters per day and cell."""
    return rollups.daily_operator_rollup(
        read_table(spark, data_dir, "cmpcounter"), rules
    )


def monthly_operator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate own-network and competitor counters per calendar month and cell."""
    return rollups.monthly_operator_rollup(read_table(spark, data_dir, "cmpcounter"))


def cell_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compute mean RSRP, coverage rates and flags per cell and day."""
    return reports.compute_cell_kpis(
        daily_operator_rollup(spark, data_dir, rules), rules
    )


def rival_levels(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compute competitor coverage gap grades and the coverage margin per cell and day."""
    return reports.compute_competitor_grades(
        daily_operator_rollup(spark, data_dir, rules), rules
    )


def county_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory rows per county."""
    return inventory.county_cell_counts(_read_inventory(spark, data_dir))


def county_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compute own-network coverage and weak outdoor cell counts per county and day."""
    cell_report = reports.cell_report(
        daily_operator_rollup(spark, data_dir, rules), rules
    )
    return reports.county_coverage(cell_report, _read_inventory(spark, data_dir))


def county_rival_report(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compare the three operators per county and day."""
    cell_report = reports.cell_report(
        daily_operator_rollup(spark, data_dir, rules), rules
    )
    return reports.county_rival_report(
        cell_report, _read_inventory(spark, data_dir), rules
    )


def samples_to_county_rivals(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compare the three operators per county and day, directly from the parsed samples."""
    daily_totals = rollups.daily_operator_totals(
        read_table(spark, data_dir, "ue_samples"), rules
    )
    cell_report = reports.cell_report(daily_totals, rules)
    return reports.county_rival_report(
        cell_report, _read_inventory(spark, data_dir), rules
    )


def daily_reports(
    spark: SparkSession,
    data_dir: str,
    day: date | str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the four report tables for a day and return the county competitor report.

    ``day`` is a date or a ``yyyyMMdd`` string and defaults to the day before ``as_of``.
    """
    warehouse = new_warehouse(spark)
    days = [reporting.report_day(day, as_of)]
    counters = read_table(spark, data_dir, "cmpcounter")
    reporting.build_reports(warehouse, counters, _read_inventory(spark, data_dir), days)
    return warehouse.read(catalog.COUNTY_RIVALS)


def export_reports(
    spark: SparkSession,
    data_dir: str,
    day: date | str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build and export a day's reports, and return the cell report read back from its CSV."""
    day = reporting.report_day(day, as_of)
    export_path = new_scratch_path(spark, "export")
    counters = read_table(spark, data_dir, "cmpcounter")
    cell_inventory = _read_inventory(spark, data_dir)
    reporting.build_and_export(
        new_warehouse(spark), counters, cell_inventory, day, export_path
    )
    return reporting.read_export(spark, export_path, day, "cell_report")


def rerun_report_days(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = FIRST_RUN_AT,
    days: Iterable[date | str] = RERUN_DAYS,
) -> DataFrame:
    """Build all reports as of ``first_run_at``, then recompute only ``days`` with the latest data.

    Return the resulting row and own-network sample counts per table and day.
    """
    warehouse = new_warehouse(spark)
    counters = read_table(spark, data_dir, "cmpcounter")
    cell_inventory = _read_inventory(spark, data_dir)
    first_run_counters = counters.filter(f"loaded_at < {literal(first_run_at)}")
    reporting.build_reports(warehouse, first_run_counters, cell_inventory)
    reporting.build_reports(warehouse, counters, cell_inventory, days, replace=True)
    sample_count_columns = {
        table: "rsrp_count_cmcc" if "eci" in table.layout else "sum_rsrp_count_cmcc"
        for table in catalog.REPORT_TABLES
    }
    return compute_control_totals(
        warehouse, sample_count_columns, ["table_name", "starttime"], "own_samples"
    )
