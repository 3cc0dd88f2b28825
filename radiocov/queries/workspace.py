"""Shared helpers for the built-in jobs: defaults, scratch warehouses and control totals."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from radiocov.catalog import LEDGER
from radiocov.functions.sql import literal, named_exprs
from radiocov.sources.dated import Table
from radiocov.sources.scratch import new_scratch_path
from radiocov.sources.tables import read_table
from radiocov.sources.warehouse import Warehouse

AS_OF = datetime(2024, 2, 3, 1, 20)
"""Default as-of timestamp. It is fixed so that results over stored tables are reproducible."""


def days_between(start_date: date, end_date: date) -> tuple[date, ...]:
    return tuple(
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_with_ledger(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with a copy of the ledger in ``data_dir``."""
    warehouse = new_warehouse(spark)
    warehouse.append(LEDGER, read_table(spark, data_dir, "filelist"))
    return warehouse


def compute_control_totals(
    warehouse: Warehouse,
    sum_columns: Mapping[Table, str],
    group_keys: Sequence[str],
    total_alias: str,
) -> DataFrame:
    """Compute ``row_count`` and the sum of one column per table, aliased as ``total_alias``.

    Each of ``group_keys`` must be a column common to all the tables, or ``table_name``.
    """
    table_dfs = (
        warehouse.read(table)
        .select("*", *named_exprs(table_name=literal(table.name), amount=column))
        .select(*group_keys, "amount")
        for table, column in sum_columns.items()
    )
    agg_exprs = named_exprs(row_count="count(*)", **{total_alias: "sum(amount)"})
    return reduce(DataFrame.union, table_dfs).groupBy(*group_keys).agg(*agg_exprs)
