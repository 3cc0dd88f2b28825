"""Audit records that let jobs identify the input files they have already processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from radiocov.sources.dated import Table
from radiocov.sources.folders import with_content
from radiocov.sources.warehouse import Update

PATH_RANGE_AGGS = {"first": "min(file_path)", "last": "max(file_path)"}


def filter_by_path_range(files: DataFrame, path_range: dict) -> DataFrame:
    """Filter files to a path range computed with ``PATH_RANGE_AGGS``.

    Paths start with their date, so the scan can skip historical data.
    """
    return files.filter(
        col("file_path").between(path_range["first"], path_range["last"])
    )


def filter_selected_files(
    files: DataFrame, selected: DataFrame, path_range: dict, how: str = "left_semi"
) -> DataFrame:
    """Filter files to the ``selected`` paths, which must lie within ``path_range``."""
    return filter_by_path_range(files, path_range).join(selected, "file_path", how)


def read_selected_files(
    files: DataFrame, selected: DataFrame, path_range: dict, content_col: str
) -> DataFrame:
    """Return the selected files with their content, without opening any other file."""
    return with_content(filter_selected_files(files, selected, path_range), content_col)


def upsert_file_records(
    update: Update,
    table: Table,
    rows: DataFrame,
    files: DataFrame,
    days: list[str] | None = None,
) -> DataFrame:
    """Replace any existing records for ``files`` with ``rows`` and return the written rows.

    Only the partitions containing existing records for those files are rewritten. They are looked
    up unless ``days`` is given.
    """
    if days is None and not update.is_new(table):
        existing = update.read_alongside(table, files)
        days = table.days_of(existing.join(files, "file_path", "left_semi"))
    unchanged = update.read(table, days or ()).join(files, "file_path", "left_anti")
    return update.write(
        table, unchanged.unionByName(rows.select(*table.layout)), replacing=days or ()
    )
