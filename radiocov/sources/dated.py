"""Parquet storage for warehouse tables: partitioned by day and optionally bucketed."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from radiocov.functions.sql import literal
from radiocov.partitioning import repartition_for_write, get_default_parallelism
from radiocov.schemas import (
    Layout,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    columns_of_type,
)
from radiocov.sources.filesystem import Folder

Days = Iterable[date | str]
"""Dates or ISO date strings. Rows with a null date go in the ``"undated"`` partition."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema, and the date column or expression it is partitioned by.

    Tables updated throughout the day are partitioned ``hourly``, with ``day`` values such as
    ``2024-01-30T10``. A table that is ``bucketed_by`` a column can be joined on it without a shuffle.
    """

    name: str
    layout: Layout = field(compare=False)
    dated_by: str = "starttime"
    hourly: bool = False
    bucketed_by: str | None = None
    buckets: int = 1

    @property
    def day(self) -> str:
        """The SQL expression for a row's ``day`` partition value."""
        hour_suffix = (
            f" || 'T' || lpad(hour({self.dated_by}), 2, '0')" if self.hourly else ""
        )
        return f"coalesce(string(to_date({self.dated_by})){hour_suffix}, 'undated')"

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values, which are bounded by date range, not row count."""
        return sorted(
            row.day for row in df.selectExpr(f"{self.day} AS day").distinct().collect()
        )

    def stored_days(self, days: Days) -> set[str]:
        """Return the partition values for ``days``. In an hourly table, each date adds its 24 hours."""
        partitions = set(map(str, days))
        dates = [
            partition
            for partition in partitions
            if self.hourly and "T" not in partition
        ]
        return partitions | {f"{day}T{hour:02}" for day in dates for hour in range(24)}

    def save(
        self,
        df: DataFrame,
        target: Folder,
        subpartition_by: str | None = None,
        num_tasks: int | None = None,
    ) -> set[str]:
        """Write ``df`` to ``<target>/day=<date>`` and return the partition values written.

        The number of files per day depends on its size, or is one per bucket in a bucketed table.
        With ``subpartition_by``, an unbucketed table instead gets one file per day and value of
        that column, written by ``num_tasks`` tasks.
        """
        partition_columns = (
            ["day", subpartition_by]
            if subpartition_by and not self.bucketed_by
            else ["day"]
        )
        output_df = df.selectExpr("*", f"{self.day} AS day")
        output_df = conform_to_schema(
            output_df, self.layout | columns_of_type("string", partition_columns)
        )
        if bucket_key := self.bucketed_by:
            writer = output_df.repartition(self.buckets, bucket_key).write.bucketBy(
                self.buckets, bucket_key
            )
            with _temporary_catalog_table(target.spark) as name:
                writer.sortBy(bucket_key).saveAsTable(
                    name, "parquet", partitionBy=partition_columns, path=target.uri
                )
        elif subpartition_by:
            partitioned_df = output_df.repartition(
                num_tasks or get_default_parallelism(output_df), *partition_columns
            )
            partitioned_df.write.parquet(target.path, partitionBy=partition_columns)
        else:
            repartition_for_write(output_df, "day").write.parquet(
                target.path, partitionBy=partition_columns
            )
        return {name.removeprefix("day=") for name in target.names()}

    def scan(self, base_dir: Folder, subdirs: list[str]) -> DataFrame:
        """Read the given subdirectories of ``base_dir``."""
        spark = base_dir.spark
        schema_ddl = to_ddl(self.layout)
        if not subdirs:
            return create_empty_df(spark, self.layout)
        if not self.bucketed_by:
            paths = (f"{base_dir.path}/{subdir}" for subdir in subdirs)
            return spark.read.schema(schema_ddl).parquet(
                *paths, recursiveFileLookup=True
            )
        location = literal(f"{base_dir.uri}/{{{','.join(subdirs)}}}")
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION {location}
                    CLUSTERED BY ({self.bucketed_by}) INTO {self.buckets} BUCKETS"""
            )
            return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark supports bucketing only via its catalog.

    Dropping the table on exit affects neither its files nor the DataFrames created from it.
    """
    name = f"radiocov_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
