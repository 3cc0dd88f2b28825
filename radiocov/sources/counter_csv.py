"""Read and write the CSV dialect of the counter and detail tables.

There is no header, nulls are written as ``NIL``, signal level sums end in ``.0`` and timestamps
include milliseconds. ``cmpcounter`` quotes its timestamp and its carrier string. The file name
suffix identifies the table: ``<document>.<table>.csv``.

Spark's CSV writer does not support per-column quoting and its reader cannot distinguish a missing
field from a null one, so lines are formatted and validated with string expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from radiocov.functions.sql import let, named_exprs
from radiocov.functions.text import (
    NIL,
    QUOTED_FIELD,
    full_match,
    quoted,
    split_csv_fields,
    unquote_field,
)
from radiocov.functions.times import DATE_PATTERN, TIME_PATTERN, format_timestamp_millis
from radiocov.partitioning import repartition_for_write
from radiocov.schemas import (
    CSV_LAYOUTS,
    TIMESTAMP_TYPE,
    to_ddl,
    create_empty_df,
    columns_of_type,
)
from radiocov.sources.filesystem import Folder
from radiocov.sources.dated import Table

_LEVEL_SUM_MARKERS = ("_avg_", "_maxavg_", "_numerator", "_accumulate")
# Legacy files use this marker for an unknown operator.
_UNKNOWN_OPERATOR = "None"

_INTEGER_TYPES = ("int", "bigint")
_VALUE_PATTERNS = {
    "date": DATE_PATTERN,
    TIMESTAMP_TYPE: TIME_PATTERN,
    **dict.fromkeys(_INTEGER_TYPES, r"[+-]?\d+(?:\.0)?"),
}


def _format_field_sql(table: str, column: str, sql_type: str) -> str:
    text = (
        format_timestamp_millis(column)
        if sql_type == TIMESTAMP_TYPE
        else f"string({column})"
    )
    if any(marker in column for marker in _LEVEL_SUM_MARKERS):
        text = f"{text} || '.0'"
    elif table == "cmpcounter" and sql_type in (TIMESTAMP_TYPE, "string"):
        text = quoted(text)
    return f"coalesce({text}, '{NIL}')"


def csv_line_sql(table: str) -> str:
    """Return a SQL expression that serializes a row of ``table`` as a CSV line."""
    fields = (
        _format_field_sql(table, column, sql_type)
        for column, sql_type in CSV_LAYOUTS[table].items()
    )
    return f"concat_ws(',', {', '.join(fields)})"


def write_csv(rows: DataFrame, table: Table, path: str) -> None:
    """Write counter or detail rows as CSV to a new directory, partitioned by day."""
    lines_df = rows.select(*named_exprs(line=csv_line_sql(table.name), day=table.day))
    repartition_for_write(lines_df, "day").write.partitionBy("day").text(path)


def read_lines(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ("day",)
) -> DataFrame:
    """Read each ``line`` of an output directory, along with its ``partition_columns``."""
    schema = columns_of_type("string", ("line", *partition_columns))
    if Folder(spark, path).is_empty():
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).text(path, lineSep="\n")


def _get_null_markers(column: str) -> tuple[str, ...]:
    return (NIL, _UNKNOWN_OPERATOR) if column == "nc_operator" else (NIL,)


def _field_pattern(column: str, sql_type: str) -> str:
    if sql_type == "string":
        return f'(?:{QUOTED_FIELD}|(?!")[^,]*)'
    value_pattern = "|".join((_VALUE_PATTERNS[sql_type], *_get_null_markers(column)))
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _strip_quotes(field: str) -> str:
    return f"""btrim({field}, '"')"""


def matches_layout(line: str, table: str) -> str:
    """Return a SQL predicate that checks a line's field count and types against ``table``."""
    schema = CSV_LAYOUTS[table]
    checks = [
        full_match(line, ",".join(_field_pattern(*column) for column in schema.items()))
    ]
    # Dates and timestamps come first in every schema, so no quoted comma can precede them.
    for position, sql_type in enumerate(schema.values(), start=1):
        if sql_type in ("date", TIMESTAMP_TYPE):
            text = _strip_quotes(f"split_part({line}, ',', {position})")
            checks.append(
                f"({text} = '{NIL}' OR try_cast({text} AS {sql_type}) IS NOT NULL)"
            )
    # Integers with fewer than ten digits cannot overflow, so most lines need no split for this check.
    range_checks = " AND ".join(
        f"(fields[{index}] NOT RLIKE '[0-9]' OR {_parse_field_sql(f'fields[{index}]', *column)} IS NOT NULL)"
        for index, column in enumerate(schema.items())
        if column[1] in _INTEGER_TYPES
    )
    all_in_range = let(range_checks, fields=split_csv_fields(line))
    return f"IF({' AND '.join(checks)}, {line} NOT RLIKE '[0-9]{{10}}' OR {all_in_range}, false)"


def _parse_field_sql(field: str, column: str, sql_type: str) -> str:
    text = unquote_field(field) if sql_type == "string" else _strip_quotes(field)
    for null_marker in _get_null_markers(column):
        text = f"nullif({text}, '{null_marker}')"
    value = f"substring_index({text}, '.', 1)" if sql_type in _INTEGER_TYPES else text
    return f"try_cast({value} AS {sql_type})"


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Replace each ``line`` with its typed columns. Lines must match the schema of ``table``."""
    column_exprs = {
        column: _parse_field_sql(f"get(fields, {position})", column, sql_type)
        for position, (column, sql_type) in enumerate(CSV_LAYOUTS[table].items())
    }
    return (
        lines_df.select("*", *named_exprs(fields=split_csv_fields("line")))
        .select("*", *named_exprs(**column_exprs))
        .drop("line", "fields")
    )
