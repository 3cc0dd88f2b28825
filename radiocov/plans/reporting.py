"""Build, rebuild and export the daily report tables."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.sql import literal
from radiocov.operators import geo, reports, rollups
from radiocov.schemas import to_ddl
from radiocov.session import run_concurrently
from radiocov.sources.dated import Days, Table
from radiocov.sources.filesystem import Folder
from radiocov.sources.warehouse import Warehouse

EXPORT_TABLES = {
    "cell_report": catalog.CELL_REPORT,
    "county_coverage": catalog.COUNTY_COVERAGE,
    "county_rivals": catalog.COUNTY_RIVALS,
}
# Standard CSV that preserves whitespace and distinguishes null (empty field) from empty string ("").
_CSV_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def parse_date(day: date | str) -> date:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` string. Dates are returned unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def report_day(day: date | str | None, as_of: datetime) -> date:
    """Return the report date, defaulting to the day before ``as_of``."""
    return as_of.date() - timedelta(days=1) if day is None else parse_date(day)


def filter_by_start_date(df: DataFrame, days: Iterable[date | str]) -> DataFrame:
    """Filter to rows that start on the given days, using range predicates to allow data skipping."""
    day_starts = (
        datetime.combine(parse_date(day), datetime.min.time()) for day in days
    )
    predicates = (
        f"(starttime >= {literal(start)} AND starttime < {literal(start + timedelta(days=1))})"
        for start in day_starts
    )
    return df.filter(" OR ".join(predicates) or "false")


def build_reports(
    warehouse: Warehouse,
    counters: DataFrame,
    inventory: DataFrame,
    days: Iterable[date | str] | None = None,
    replace: bool = False,
    rules: Rules = LEGACY_RULES,
) -> None:
    """Build the daily rollup, the cell report and both county reports, and commit them atomically.

    ``days`` defaults to all days in ``counters``. Days that already have reports are skipped unless
    ``replace`` is set, which removes a day's old rows even if it no longer has any counters.
    """
    days = catalog.DAILY_ROLLUP.days_of(counters) if days is None else days
    target_days = {parse_date(day).isoformat() for day in days if day != "undated"}
    with warehouse.update() as update:
        if not replace:
            target_days -= set(update.days(catalog.CELL_REPORT, target_days))
        if not target_days:
            return
        rollup = rollups.daily_operator_rollup(
            filter_by_start_date(counters, sorted(target_days)), rules
        )
        daily_rollup = update.write(catalog.DAILY_ROLLUP, rollup, replacing=target_days)
        cell_report = reports.cell_report(daily_rollup, rules)
        update.write_all(
            {
                catalog.CELL_REPORT: cell_report,
                catalog.COUNTY_COVERAGE: reports.county_coverage(
                    cell_report, inventory
                ),
                catalog.COUNTY_RIVALS: reports.county_rival_report(
                    cell_report, inventory, rules
                ),
            },
            replacing=target_days,
        )


def build_coverage_grid(
    warehouse: Warehouse,
    sites: DataFrame,
    days: Days | None = None,
    rules: Rules = LEGACY_RULES,
) -> None:
    """Overwrite the coverage grid using the stored samples for the given days (default: all)."""
    with warehouse.update() as update:
        samples = update.read(catalog.SAMPLES, days).selectExpr(
            "*", "size(array_compact(neighbours.ltencrsrp)) AS neighbour_levels"
        )
        grid = geo.grid_coverage(
            geo.get_located_samples(samples, sites, rules), ["neighbour_levels"]
        )
        update.write(catalog.COVERAGE_GRID, grid, replacing=["undated"])


def export_reports(warehouse: Warehouse, day: date | str, export_root: str) -> str:
    """Export a day's three reports as gzipped CSV and return the output folder.

    The folder is ``<export_root>/<yyyyMMdd>/edition-<n>`` and only appears once complete. A rerun
    writes a new version instead of overwriting, so transfers in progress are not affected.
    """
    day = parse_date(day)
    if not warehouse.folders(catalog.CELL_REPORT, [day]):
        raise LookupError(f"the reports of {day} have not been built")
    export_dir = Folder(warehouse.spark, f"{export_root}/{day:%Y%m%d}")
    version_name = f"edition-{_get_latest_export_version(export_dir) + 1}"
    with export_dir.publishing(version_name) as staging_path:

        def export_table(name: str, table: Table) -> None:
            writer = warehouse.read(table, [day]).write.options(**_CSV_EXPORT_OPTIONS)
            writer.csv(f"{staging_path}/{name}_{day:%Y%m%d}", compression="gzip")

        run_concurrently(
            *(partial(export_table, *report) for report in EXPORT_TABLES.items())
        )
    return f"{export_dir.path}/{version_name}"


def build_and_export(
    warehouse: Warehouse,
    counters: DataFrame,
    inventory: DataFrame,
    day: date | str,
    export_root: str,
    rules: Rules = LEGACY_RULES,
) -> str:
    """Rebuild a day's reports from the current counters, export them, and return the folder."""
    build_reports(warehouse, counters, inventory, [day], replace=True, rules=rules)
    return export_reports(warehouse, day, export_root)


def read_export(
    spark: SparkSession, export_root: str, day: date | str, report_name: str
) -> DataFrame:
    """Read the latest exported version of one of the ``EXPORT_TABLES`` for a day."""
    day = parse_date(day)
    export_dir = Folder(spark, f"{export_root}/{day:%Y%m%d}")
    path = f"{export_dir.path}/edition-{_get_latest_export_version(export_dir)}/{report_name}_{day:%Y%m%d}"
    reader = spark.read.schema(to_ddl(EXPORT_TABLES[report_name].layout)).options(
        **_CSV_EXPORT_OPTIONS
    )
    # Use a nullValue that never occurs in the data, so only unquoted empty fields are read as null.
    return reader.csv(path, multiLine=True, mode="FAILFAST", nullValue="\0")


def _get_latest_export_version(export_dir: Folder) -> int:
    versions = (name.removeprefix("edition-") for name in export_dir.names())
    return max((int(version) for version in versions if version.isdigit()), default=0)
