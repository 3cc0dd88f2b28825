"""Command-line interface. Run with ``python -m radiocov <job> ...`` or through ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from radiocov import catalog, queries
from radiocov.config import (
    BACKUP_ROOT,
    LOOK_BACK_HOURS,
    STAGING_ROOT,
    VENDOR_LAYOUTS,
    Rules,
)
from radiocov.operators.manifest import get_lookback_days, select_sources
from radiocov.plans import (
    compaction,
    csv_exchange,
    discovery,
    progress,
    reporting,
    rollups,
)
from radiocov.plans.ingest import IngestionJob
from radiocov.plans.recovery import recover
from radiocov.plans.revisions import revise_hours
from radiocov.plans.workers import WORKER_FILTERS, BatchResult, Worker, hourly_cycle
from radiocov.schemas import CSV_LAYOUTS
from radiocov.session import build_session
from radiocov.sources import folders, tables
from radiocov.sources.registry import get_active_sources
from radiocov.sources.scratch import job_scratch
from radiocov.sources.warehouse import Warehouse
from radiocov.streaming.files import follow_work_lists, poll
from radiocov.streaming.hours import close_hours


def _parse_vendor_manager(text: str) -> tuple[str, str]:
    vendor, _, manager = text.partition("=")
    if vendor not in VENDOR_LAYOUTS or not manager:
        raise argparse.ArgumentTypeError(
            f"expected VENDOR=ID with one of {list(VENDOR_LAYOUTS)}"
        )
    return vendor, manager


_DATE_ARGUMENT = {"type": reporting.parse_date, "metavar": "YYYYMMDD"}
_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "tables": {"help": "folder with the input tables, each as <name>.parquet"},
    "jdbc-url": {
        "help": "database that holds the input tables, if --tables is not given"
    },
    "files": {"help": "read the files below this folder instead of a table of files"},
    "mounts": {
        "help": "list the servers mounted below this folder instead of reading a listing"
    },
    "registry": {
        "help": "read the server registry from this file instead of its table"
    },
    "target": {"required": True, "help": "folder to write to"},
    "to-jdbc-url": {"required": True, "help": "database to write to"},
    "as-of": {"type": datetime.fromisoformat, "help": "the present (default: now)"},
    "day": {**_DATE_ARGUMENT, "help": "default: the day before --as-of"},
    "days": {**_DATE_ARGUMENT, "nargs": "+"},
    "sources": {"nargs": "+", "metavar": "ID", "help": "default: all servers"},
    "managers": {
        "type": _parse_vendor_manager,
        "nargs": "+",
        "required": True,
        "metavar": "VENDOR=ID",
    },
    "staging-root": {"default": STAGING_ROOT},
    "backup-root": {"default": BACKUP_ROOT},
    "table": {"required": True, "choices": catalog.TABLES, "metavar": "NAME"},
    "name": {"required": True},
    "replace": {
        "action": "store_true",
        "help": "rebuild days that already have reports",
    },
    "corrected": {"action": "store_true", "help": "use the corrected counting rules"},
    "keep-samples": {
        "action": "store_true",
        "help": "also store all samples, for the maps",
    },
    "by-content": {
        "action": "store_true",
        "help": "tell formats from bytes instead of names",
    },
    "worker": {
        "choices": WORKER_FILTERS,
        "default": "all",
        "help": "which tasks to take (default: all)",
    },
    "inbox": {
        "required": True,
        "help": "folder in which Parquet files of counters arrive",
    },
    "dispatched": {
        "action": "store_true",
        "help": "follow the work lists instead of the folder",
    },
    "once": {
        "action": "store_true",
        "help": "stop when all files that have landed are done",
    },
}
_TABLE_OPTIONS = ("tables", "jdbc-url")
_FILE_OPTIONS = (*_TABLE_OPTIONS, "files")
_INGESTION_OPTIONS = (
    "warehouse",
    *_FILE_OPTIONS,
    "as-of",
    "corrected",
    "keep-samples",
    "by-content",
)


def _command(*options: str):
    """Register a ``Jobs`` method as a subcommand that accepts the given options."""

    def decorator(method):
        method.options = options
        return method

    return decorator


def _print_progress(result: BatchResult) -> None:
    print(f"finished {result.finished} archives; {result.waiting} have not landed")


class Jobs:
    """CLI subcommands and the helpers that resolve their inputs from the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.as_of = getattr(options, "as_of", None) or datetime.now()
        self.rules = Rules(corrected=getattr(options, "corrected", False))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def table(self, name: str) -> DataFrame:
        if self.options.tables:
            return tables.read_table(self.spark, self.options.tables, name)
        if self.options.jdbc_url:
            return tables.read_jdbc_table(self.spark, self.options.jdbc_url, name)
        raise SystemExit(
            f"this job reads the table {name}: give --tables or --jdbc-url"
        )

    def files(
        self, name: str, read_folder: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        folder = self.options.files
        return read_folder(self.spark, folder) if folder else self.table(name)

    def archives(self, days: list[date] | None = None) -> DataFrame:
        return self.files(
            "landed_archives", partial(folders.read_archive_folder, days=days)
        )

    def staged(self) -> DataFrame | str:
        return self.options.files or self.table("landed_archives")

    def listing(
        self,
        mount_root: str | None,
        days: list[date],
        source_ids: list[str] | None = None,
    ) -> DataFrame:
        if not mount_root:
            return self.table("remote_listing")
        sources_df = select_sources(get_active_sources(self.registry()), source_ids)
        return folders.list_mounted_servers(sources_df, mount_root, days)

    def registry(self) -> DataFrame:
        if self.options.registry:
            return tables.read_registry_file(self.spark, self.options.registry)
        return self.table("source_registry")

    def ingestion(self) -> IngestionJob:
        has_tables = self.options.tables or self.options.jdbc_url
        stations_df = self.table("enb_sp") if has_tables else None
        return IngestionJob(
            self.warehouse,
            self.options.as_of or datetime.now(),
            stations_df,
            self.rules,
            keep_samples=self.options.keep_samples,
            by_content=getattr(self.options, "by_content", False),
        )

    def days_or_yesterday(self) -> list:
        return self.options.days or [reporting.report_day(None, self.as_of)]

    def keep_running(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"availableNow": True}
            if self.options.once
            else {"processingTime": "1 minute"}
        )
        writer.trigger(**trigger).start().awaitTermination()

    @_command(*_INGESTION_OPTIONS, "mounts", "registry", "staging-root")
    def hourly_cycle(self) -> None:
        """Run discovery, the single-report worker and the bundle worker concurrently."""
        listing_df = self.listing(
            self.options.mounts, get_lookback_days(self.as_of, LOOK_BACK_HOURS)
        )
        inputs = self.ingestion(), listing_df, self.registry(), self.staged()
        dispatched_df, result = hourly_cycle(*inputs, self.options.staging_root)
        print(f"dispatched {dispatched_df.count()} files")
        _print_progress(result)

    @_command("warehouse", *_FILE_OPTIONS, "registry", "as-of", "staging-root")
    def discover(self) -> None:
        """Dispatch new report files from the last four hours."""
        listing_df = self.listing(
            self.options.files, get_lookback_days(self.as_of, LOOK_BACK_HOURS)
        )
        inputs = self.warehouse, listing_df, self.registry(), self.as_of
        dispatched_df = discovery.discover(
            *inputs, staging_root=self.options.staging_root
        )
        print(f"dispatched {dispatched_df.count()} files")

    @_command(
        "warehouse",
        *_FILE_OPTIONS,
        "registry",
        "as-of",
        "days",
        "sources",
        "staging-root",
    )
    def catch_up(self) -> None:
        """Dispatch missed files for the given days (default: the last 168 hours)."""
        days = discovery.get_catch_up_days(self.as_of, self.options.days)
        listing_df = self.listing(self.options.files, days, self.options.sources)
        inputs = self.warehouse, listing_df, self.registry(), self.as_of
        job_args = self.options.days, self.options.sources, self.options.staging_root
        print(f"dispatched {discovery.catch_up(*inputs, *job_args).count()} files")

    @_command("warehouse", *_FILE_OPTIONS, "registry", "as-of", "staging-root")
    def resend(self) -> None:
        """Retry stalled files from the last week with exponential backoff."""
        listing_df = self.listing(
            self.options.files, discovery.get_catch_up_days(self.as_of, None)
        )
        inputs = self.warehouse, listing_df, self.registry(), self.as_of
        resent_df = discovery.resend(*inputs, staging_root=self.options.staging_root)
        print(f"sent {resent_df.count()} files again")

    @_command(
        "warehouse",
        *_FILE_OPTIONS,
        "managers",
        "days",
        "as-of",
        "backup-root",
        "staging-root",
    )
    def backfill(self) -> None:
        """Add backup files for the given managers and days to the bundle work list."""
        managers_by_vendor: dict[str, list[str]] = {}
        for vendor, manager in self.options.managers:
            managers_by_vendor.setdefault(vendor, []).append(manager)
        days = self.days_or_yesterday()
        listing_df = self.files(
            "remote_listing", partial(folders.list_backup_store, days=days)
        )
        roots = self.options.backup_root, self.options.staging_root
        queued_df = discovery.backfill(
            self.warehouse, listing_df, managers_by_vendor, days, self.as_of, *roots
        )
        print(f"listed {queued_df.count()} files")

    @_command("warehouse", *_TABLE_OPTIONS)
    def record_events(self) -> None:
        """Merge the workers' task begin and end events into the ledger."""
        progress.record_events(self.warehouse, self.table("task_events"))

    @_command(*_INGESTION_OPTIONS)
    def ingest(self) -> None:
        """Ingest landed archives into the counter and sample detail tables."""
        self.ingestion().run(self.archives())

    @_command(*_INGESTION_OPTIONS, "worker")
    def ingest_dispatched(self) -> None:
        """Ingest files from new work lists, plus pending files that have since landed."""
        _print_progress(
            Worker(self.ingestion(), self.options.worker).work(self.staged())
        )

    @_command("warehouse", *_FILE_OPTIONS, "as-of", "corrected", "keep-samples", "days")
    def recover(self) -> None:
        """Reprocess unreadable and skipped inputs, detecting formats by content (default: all days)."""
        reprocessed_df = recover(self.ingestion(), self.staged(), self.options.days)
        print(f"looked at {reprocessed_df.count()} rejects")

    @_command(*_INGESTION_OPTIONS)
    def resume(self) -> None:
        """Ingest archives that are not marked as finished in the ledger."""
        print(f"finished {self.ingestion().resume(self.archives()).count()} archives")

    @_command(*_INGESTION_OPTIONS)
    def add_late(self) -> None:
        """Ingest late reports and rebuild the daily roll-up for the affected days."""
        print("rebuilt days:", *self.ingestion().add_late_reports(self.archives()))

    @_command(*_INGESTION_OPTIONS, "dispatched", "worker", "days", "once")
    def stream_ingest(self) -> None:
        """Once a minute, ingest dispatched files or new files in the last week's folders."""

        def get_current_time() -> datetime:
            return self.options.as_of or datetime.now()

        def ingest_recent() -> None:
            self.ingestion().run(
                self.archives(
                    discovery.get_catch_up_days(get_current_time(), self.options.days)
                )
            )

        if self.options.dispatched:
            worker = Worker(self.ingestion(), self.options.worker)
            self.keep_running(follow_work_lists(worker, self.staged, get_current_time))
        else:
            self.keep_running(poll(self.warehouse, "ingest", ingest_recent))

    @_command("warehouse", "inbox", "once")
    def close_hours(self) -> None:
        """Publish each hour's cell coverage once it is final, and store late counters separately."""
        counters_df = tables.stream_table(self.spark, self.options.inbox, "cmpcounter")
        self.keep_running(close_hours(counters_df, self.warehouse))

    @_command("warehouse", "days")
    def revise_hours(self) -> None:
        """Merge new late counters into their closed hours for the given days (default: all)."""
        print("revised days:", *revise_hours(self.warehouse, self.options.days))

    @_command("warehouse", *_TABLE_OPTIONS, "days", "as-of", "replace", "corrected")
    def daily_reports(self) -> None:
        """Publish the four report tables for the given days (default: yesterday)."""
        days = self.days_or_yesterday()
        inputs = self.warehouse.read(catalog.OPERATOR_COUNTERS, days), self.table(
            "eutrancell_res"
        )
        reporting.build_reports(
            self.warehouse, *inputs, days, self.options.replace, self.rules
        )

    @_command("warehouse", "days", "as-of")
    def rollups(self) -> None:
        """Update the neighbour and monthly tables for the months of the given days (default: yesterday)."""
        print(
            "summed days:",
            *rollups.build_rollups(self.warehouse, self.days_or_yesterday()),
        )

    @_command("warehouse", *_TABLE_OPTIONS, "target", "day", "as-of", "corrected")
    def export(self) -> None:
        """Rebuild a day's reports, and export the cell and county reports as compressed CSV."""
        day = reporting.report_day(self.options.day, self.as_of)
        inputs = self.warehouse.read(catalog.OPERATOR_COUNTERS, [day]), self.table(
            "eutrancell_res"
        )
        job_args = day, self.options.target, self.rules
        print(reporting.build_and_export(self.warehouse, *inputs, *job_args))

    @_command("warehouse", *_TABLE_OPTIONS, "days", "corrected")
    def coverage_grid(self) -> None:
        """Rebuild the coverage grid from the stored samples for the given days (default: all)."""
        sites_df = self.table("enb_sites")
        reporting.build_coverage_grid(
            self.warehouse, sites_df, self.options.days, self.rules
        )

    @_command(*_FILE_OPTIONS, "target", "as-of", "corrected")
    def xml_to_csv(self) -> None:
        """Convert plain XML reports into the seven CSV layouts."""
        reports_df = self.files("xml_reports", folders.read_xml_folder)
        csv_exchange.convert_reports(
            reports_df, self.options.target, self.as_of, self.rules
        )

    @_command(*_FILE_OPTIONS, "target")
    def merge_csv(self) -> None:
        """Merge the CSV files of each bundle into one output per table."""
        files_df = self.files("counter_files", folders.read_csv_folder)
        csv_exchange.merge_files(files_df, self.options.target)

    @_command("warehouse", *_FILE_OPTIONS, "as-of")
    def load_csv(self) -> None:
        """Load each CSV file into the table named by its suffix."""
        files_df = self.files("counter_files", folders.read_csv_folder)
        csv_exchange.load_files(self.warehouse, files_df, self.as_of)

    @_command("warehouse", "table", "days")
    def compact(self) -> None:
        """Compact a table's fragmented daily partitions into fewer files."""
        table = catalog.TABLES[self.options.table]
        print(
            "compacted days:",
            *compaction.compact(self.warehouse, table, self.options.days),
        )

    @_command("warehouse", *_TABLE_OPTIONS, "table", "as-of")
    def adopt(self) -> None:
        """Bootstrap the warehouse's ledger or operator counters from an existing table."""
        table = catalog.TABLES[self.options.table]
        if table not in (catalog.LEDGER, catalog.OPERATOR_COUNTERS):
            raise SystemExit("only filelist and cmpcounter can be adopted")
        if self.warehouse.days(table):
            raise SystemExit(f"the warehouse already has rows in {table.name}")
        self.warehouse.append(
            table, catalog.with_lineage(self.table(table.name), self.as_of)
        )

    @_command("warehouse", "table", "days", "as-of", "to-jdbc-url")
    def to_database(self) -> None:
        """Append the given days of a table (default: yesterday) to the database table of the same name."""
        table = catalog.TABLES[self.options.table]
        days = self.days_or_yesterday()
        is_ledger = table == catalog.LEDGER
        warehouse = self.warehouse
        df = (
            progress.read_ledger(warehouse, days)
            if is_ledger
            else warehouse.read(table, days)
        )
        columns = CSV_LAYOUTS.get(table.name, table.layout)
        tables.append_jdbc_table(
            df.select(*columns), self.options.to_jdbc_url, table.name
        )

    @_command("name", "tables", "target")
    def query(self) -> None:
        """Run a predefined query and write its result as Parquet."""
        query_registry = queries.get_query_registry()
        if self.options.name not in query_registry or not self.options.tables:
            raise SystemExit(
                f"give --tables, and as --name one of: {', '.join(sorted(query_registry))}"
            )
        query_registry[self.options.name](
            self.spark, self.options.tables
        ).write.parquet(self.options.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="radiocov", description="LTE coverage analytics jobs"
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for name, method in vars(Jobs).items():
        if hasattr(method, "options"):
            help_text = method.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            )
            subparser.set_defaults(job=method)
            for option in method.options:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with job_scratch(spark):
        options.job(Jobs(spark, options))
