"""Warehouse table definitions."""

from datetime import datetime

from pyspark.sql import DataFrame

from radiocov import schemas
from radiocov.functions.names import (
    base_name,
    extract_timestamp,
    path_date,
    parse_timestamp_hour,
)
from radiocov.functions.sql import literal, named_exprs
from radiocov.schemas import CELL_PERIOD, TIMESTAMP_TYPE, columns_of_type
from radiocov.sources.dated import Table

# Source and load time of a counter or detail row. Only documents detected by content have a part_no.
LINEAGE_SCHEMA = {
    "file_path": "string",
    "member_no": "int",
    "part_no": "int",
    "loaded_at": TIMESTAMP_TYPE,
}

MEASUREMENT_TABLES = {
    name: Table(
        name,
        schema | LINEAGE_SCHEMA,
        "starttime" if "starttime" in schema else "dw_end_date",
    )
    for name, schema in schemas.CSV_LAYOUTS.items()
}
SERVING_COUNTERS = MEASUREMENT_TABLES["sccounter"]
NEIGHBOUR_COUNTERS = MEASUREMENT_TABLES["nccounter"]
OPERATOR_COUNTERS = MEASUREMENT_TABLES["cmpcounter"]
NEIGHBOUR_OPERATOR_COUNTERS = MEASUREMENT_TABLES["nccmpcounter"]
CARRIER_COUNTERS = MEASUREMENT_TABLES["freqcounter"]
SERVING_DETAIL = MEASUREMENT_TABLES["scinfo"]
NEIGHBOUR_DETAIL = MEASUREMENT_TABLES["ncinfo"]

SAMPLES = Table("ue_samples", schemas.INPUT_LAYOUTS["ue_samples"])
FREE_IDS = Table("free_sample_ids", {"first_id": "bigint"}, "NULL")
COVERAGE_GRID = Table(
    "coverage_grid",
    {
        "city": "string",
        **columns_of_type("int", ("grid_x", "grid_y")),
        **columns_of_type("bigint", ("samples", "weak_samples")),
        **columns_of_type("double", ("mean_dbm", "coverage_rate")),
        **columns_of_type("bigint", ("cells", "main_eci", "neighbour_levels")),
    },
    "NULL",
)

# Daily report tables. Both county tables have daily granularity despite their "_m" suffix.
DAILY_ROLLUP = Table("cmpcounter_d", schemas.COUNTER_LAYOUTS["cmpcounter"])
CELL_REPORT = Table("eutruncelltdd_upperall_d", schemas.CELL_REPORT)
COUNTY_COVERAGE = Table("city_country_m", schemas.COUNTY_COVERAGE)
COUNTY_RIVALS = Table("city_country_opponent_m", schemas.COUNTY_RIVALS)
REPORT_TABLES = (DAILY_ROLLUP, CELL_REPORT, COUNTY_COVERAGE, COUNTY_RIVALS)

_OPERATOR_SUMS_SCHEMA = {
    **CELL_PERIOD,
    **columns_of_type("bigint", schemas.OPERATOR_MEASURES),
}
MONTHLY_ROLLUP = Table(
    "cmpcounter_m", {**_OPERATOR_SUMS_SCHEMA, "days_reported": "bigint"}
)
DAILY_SUMS = Table("cmpcounter_day_sums", MONTHLY_ROLLUP.layout)
SUMMED_DAYS = Table(
    "summed_days", {"summed_day": "date", "sources": "string"}, "summed_day"
)
DAILY_NEIGHBOURS = Table("nccmpcounter_d", schemas.COUNTER_LAYOUTS["nccmpcounter"])
MONTHLY_NEIGHBOURS = Table("nccmpcounter_m", schemas.COUNTER_LAYOUTS["nccmpcounter"])
TOP_NEIGHBOURS = Table(
    "nccmpcounter_top10", {**DAILY_NEIGHBOURS.layout, "place": "int"}
)

# Tasks as first dispatched or imported, and their later timestamp updates. read_ledger merges the two.
LEDGER = Table(
    "filelist", schemas.LEDGER, path_date("filename"), bucketed_by="filename", buckets=8
)
TASK_STAMPS = Table(
    "task_stamps", schemas.INPUT_LAYOUTS["task_events"], LEDGER.dated_by
)
_WORK_ITEM_SCHEMA = {
    "filename": "string",
    "nid": "bigint",
    "filetime": TIMESTAMP_TYPE,
    "route": "string",
    "source_path": "string",
    "tasksend": TIMESTAMP_TYPE,
}
WORK_LISTS = {
    "bundle": Table("bundle_work_list", _WORK_ITEM_SCHEMA, "tasksend"),
    "single": Table("single_work_list", _WORK_ITEM_SCHEMA, "tasksend"),
}

# Processed-file records are partitioned by the date in the file's path or name, so a rerun finds
# all of its earlier records without scanning other partitions.
_PATH_DATE = path_date("file_path")
_NAME_DATE = parse_timestamp_hour(extract_timestamp(base_name("file_path")))
_DOCUMENT_SCHEMA = {**LINEAGE_SCHEMA, "enbid": "bigint", "starttime": TIMESTAMP_TYPE}
DOCUMENTS = Table("ingested_documents", _DOCUMENT_SCHEMA, _PATH_DATE)
_ARCHIVE_SCHEMA = {
    "file_path": "string",
    "nid": "bigint",
    "landed_at": TIMESTAMP_TYPE,
    "size_bytes": "bigint",
}
_LOAD_STATUS_SCHEMA = {"loaded_at": TIMESTAMP_TYPE, "is_damaged": "boolean"}
ARCHIVES = Table("ingested_archives", _ARCHIVE_SCHEMA | _LOAD_STATUS_SCHEMA, _PATH_DATE)
REJECTS = Table("rejected_inputs", {**LINEAGE_SCHEMA, "reason": "string"}, _PATH_DATE)
_CSV_FILE_SCHEMA = {
    "file_path": "string",
    "table_name": "string",
    "loaded_at": TIMESTAMP_TYPE,
}
CSV_FILES = Table("csv_files", {**_CSV_FILE_SCHEMA, "status": "string"}, _NAME_DATE)
CSV_QUARANTINE = Table(
    "csv_quarantine", {**_CSV_FILE_SCHEMA, "csv_text": "string"}, _NAME_DATE
)

DELIVERIES = Table(
    "deliveries",
    {
        "enbid": "bigint",
        "starttime": TIMESTAMP_TYPE,
        "doc_id": "bigint",
        "samples": "bigint",
    },
)
DEDUPLICATED_SERVING_COUNTERS = Table(
    "sccounter_deduplicated",
    {
        **CELL_PERIOD,
        "doc_id": "bigint",
        **columns_of_type("bigint", schemas.SERVING_MEASURES),
    },
)

# State tables for the streaming jobs.
LIVE_DAILY_ROLLUP = Table(
    "live_cmpcounter_d", {**_OPERATOR_SUMS_SCHEMA, "source_rows": "bigint"}
)
LIVE_COUNTY_HOURS = Table(
    "live_county_hours",
    {
        "hour_start": TIMESTAMP_TYPE,
        **columns_of_type("string", ("city", "country")),
        **columns_of_type("bigint", ("samples", "weak_samples", "level_sum")),
    },
    "hour_start",
)
LIVE_CELL_WINDOWS = Table(
    "live_cell_windows",
    {
        "eci": "bigint",
        "window_start": TIMESTAMP_TYPE,
        **columns_of_type("bigint", ("samples", "weak_samples")),
    },
    "window_start",
    hourly=True,
)
LIVE_SESSIONS = Table(
    "live_sessions",
    {
        **columns_of_type("bigint", ("enbid", "ue_id")),
        **columns_of_type(TIMESTAMP_TYPE, ("first_ts", "last_ts")),
        **columns_of_type("bigint", ("samples", "weak_samples")),
        "lowest_dbm": "int",
    },
    "first_ts",
    hourly=True,
)
LIVE_TASKS = Table(
    "live_tasks",
    {
        "filename": "string",
        **columns_of_type("bigint", ("nid", "attempts")),
        **columns_of_type(TIMESTAMP_TYPE, ("first_begin", "last_begin", "last_end")),
        "state": "string",
        "begins": f"array<{TIMESTAMP_TYPE}>",
    },
    parse_timestamp_hour(extract_timestamp(base_name("filename"))),
    hourly=True,
)
CLOSED_HOURS = Table(
    "closed_hours",
    {
        "hour_start": TIMESTAMP_TYPE,
        **columns_of_type("bigint", ("eci", "counter_rows", "samples", "weak_samples")),
    },
    "hour_start",
)
LATE_COUNTERS = Table("late_counters", schemas.INPUT_LAYOUTS["cmpcounter"])
REVISED_HOURS = Table(
    "revised_hours", {**CLOSED_HOURS.layout, "late_rows": "bigint"}, "hour_start"
)
REVISED_DAYS = Table("revised_days", SUMMED_DAYS.layout, "summed_day")

TABLES = {
    table.name: table
    for table in (
        *MEASUREMENT_TABLES.values(),
        SAMPLES,
        COVERAGE_GRID,
        *REPORT_TABLES,
        MONTHLY_ROLLUP,
        DAILY_SUMS,
        SUMMED_DAYS,
        DAILY_NEIGHBOURS,
        MONTHLY_NEIGHBOURS,
        TOP_NEIGHBOURS,
        LEDGER,
        TASK_STAMPS,
        *WORK_LISTS.values(),
        ARCHIVES,
        DOCUMENTS,
        REJECTS,
        CSV_FILES,
        CSV_QUARANTINE,
        DELIVERIES,
        DEDUPLICATED_SERVING_COUNTERS,
        LIVE_DAILY_ROLLUP,
        LIVE_COUNTY_HOURS,
        LIVE_CELL_WINDOWS,
        LIVE_SESSIONS,
        LIVE_TASKS,
        CLOSED_HOURS,
        LATE_COUNTERS,
        REVISED_HOURS,
        REVISED_DAYS,
    )
}


def with_lineage(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add any missing lineage columns, using ``loaded_at`` for the load time and null for the rest."""
    defaults = dict.fromkeys(LINEAGE_SCHEMA, "NULL") | {"loaded_at": literal(loaded_at)}
    existing_columns = df.columns
    return df.select(
        "*",
        *named_exprs(
            **{k: v for k, v in defaults.items() if k not in existing_columns}
        ),
    )
