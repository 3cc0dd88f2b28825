"""Queries that write, merge and load counter files in the counter CSV dialect."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.functions.sql import named_exprs
from radiocov.functions.text import NIL, split_csv_fields
from radiocov.operators.detail import (
    filter_by_allowlist,
    neighbour_detail,
    serving_detail,
)
from radiocov.plans import csv_exchange
from radiocov.queries.workspace import AS_OF, new_warehouse
from radiocov.schemas import CSV_LAYOUTS
from radiocov.sources.counter_csv import read_lines, write_csv
from radiocov.sources.filesystem import create_folder_atomically
from radiocov.sources.scratch import new_scratch_path
from radiocov.sources.tables import read_table


def _compute_line_statistics(
    spark: SparkSession, output_dir: str, table_names
) -> DataFrame:
    """Count the lines and ``NIL`` fields in the raw CSV output per table, station and cell."""

    def read_output_lines(table_name: str) -> DataFrame:
        columns = list(CSV_LAYOUTS[table_name])
        return read_lines(
            spark, csv_exchange.converted_path(output_dir, table_name)
        ).selectExpr(
            f"'{table_name}' AS table_name",
            f"{columns.index('enbid')} AS station_at",
            "line",
        )

    return (
        reduce(DataFrame.union, map(read_output_lines, table_names))
        .select("*", *named_exprs(fields=split_csv_fields("line")))
        .groupBy(
            "table_name",
            *named_exprs(
                enbid="bigint(fields[station_at])", eci="bigint(fields[station_at + 1])"
            ),
        )
        .agg(
            *named_exprs(
                line_count="count(*)",
                nil_fields=f"sum(size(fields) - size(array_remove(fields, '{NIL}')))",
            )
        )
    )


def xml_to_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert the XML reports to the seven CSV layouts and return line statistics."""
    output_dir = new_scratch_path(spark, "csv")
    csv_exchange.convert_reports(
        read_table(spark, data_dir, "xml_reports"), output_dir, as_of
    )
    return _compute_line_statistics(spark, output_dir, CSV_LAYOUTS)


def write_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both detail tables as CSV for allowlisted stations and return line statistics."""
    samples_df = read_table(spark, data_dir, "ue_samples")
    allowlist_df = read_table(spark, data_dir, "enb_sp")
    detail_dfs = {
        catalog.SERVING_DETAIL: filter_by_allowlist(
            serving_detail(samples_df), allowlist_df
        ),
        catalog.NEIGHBOUR_DETAIL: filter_by_allowlist(
            neighbour_detail(samples_df), allowlist_df
        ),
    }
    output_dir = new_scratch_path(spark, "csv")
    with create_folder_atomically(spark, output_dir) as temp_path:
        for table, df in detail_dfs.items():
            write_csv(df, table, csv_exchange.converted_path(temp_path, table.name))
    return _compute_line_statistics(
        spark, output_dir, [table.name for table in detail_dfs]
    )


def write_counter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operator counters as CSV, partitioned by day, and return the lines read back."""
    output_dir = new_scratch_path(spark, "csv")
    with create_folder_atomically(spark, output_dir) as temp_path:
        write_csv(
            read_table(spark, data_dir, "cmpcounter"),
            catalog.OPERATOR_COUNTERS,
            temp_path,
        )
    lines_df = read_lines(spark, output_dir)
    return lines_df.groupBy(*named_exprs(report_day="to_date(day)"), "line").agg(
        *named_exprs(copies="count(*)")
    )


def merge_counter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bundle's CSV files by table and return the merged lines read back."""
    output_dir = new_scratch_path(spark, "csv")
    csv_exchange.merge_files(read_table(spark, data_dir, "counter_files"), output_dir)
    lines_df = csv_exchange.read_merged(spark, output_dir)
    return lines_df.groupBy("merged_name", "line").agg(*named_exprs(copies="count(*)"))


def load_counter_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the CSV files into their tables and return each file's status and control totals."""
    warehouse = new_warehouse(spark)
    csv_exchange.load_files(
        warehouse, read_table(spark, data_dir, "counter_files"), as_of
    )

    def read_row_metrics(table_name: str) -> DataFrame:
        columns = list(CSV_LAYOUTS[table_name])
        null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
        df = warehouse.read(catalog.MEASUREMENT_TABLES[table_name])
        return df.selectExpr(
            "file_path", f"{null_count_expr} AS nulls", f"{columns[-1]} AS last_field"
        )

    aggregations = {
        "row_count": "count(*)",
        "null_fields": "sum(nulls)",
        "last_field_sum": "sum(last_field)",
    }
    row_metrics_df = reduce(DataFrame.union, map(read_row_metrics, CSV_LAYOUTS))
    return (
        warehouse.read(catalog.CSV_FILES)
        .select("file_path", "table_name", "status")
        .join(
            row_metrics_df.groupBy("file_path").agg(*named_exprs(**aggregations)),
            "file_path",
            "left",
        )
        .fillna(0, list(aggregations))
    )
