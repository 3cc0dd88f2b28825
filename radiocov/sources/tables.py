"""I/O for Parquet and JDBC tables, and for the server registry file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from radiocov.functions.sql import named_exprs
from radiocov.schemas import INPUT_LAYOUTS, conform_to_schema, to_ddl


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_LAYOUTS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table over JDBC. ``options`` are Spark options such as ``partitionColumn``."""
    return conform_to_schema(
        spark.read.jdbc(url, table_name, properties=dict(options or {})),
        INPUT_LAYOUTS[table_name],
    )


def append_jdbc_table(
    df: DataFrame, url: str, table_name: str, options: Mapping[str, str] | None = None
) -> None:
    """Append rows to a JDBC table. A task retried after committing inserts duplicates."""
    df.write.jdbc(url, table_name, mode="append", properties=dict(options or {}))


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream an input table from the Parquet files that arrive anywhere under ``folder``."""
    reader = spark.readStream.schema(to_ddl(INPUT_LAYOUTS[table_name]))
    return reader.option("recursiveFileLookup", True).parquet(str(folder))


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry file's lines as raw bytes, in the ``source_registry`` schema."""
    # Latin-1 round-trips every byte, and no GBK character contains a line terminator byte.
    lines_expr = r"split(decode(content, 'ISO-8859-1'), '\r?\n')"
    return (
        spark.read.load(str(path), format="binaryFile")
        .selectExpr(f"posexplode({lines_expr}) AS (position, line)")
        .select(
            *named_exprs(
                line_no="bigint(position + 1)", raw_line="encode(line, 'ISO-8859-1')"
            )
        )
    )
