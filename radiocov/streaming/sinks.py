"""Exactly-once sinks for writing micro-batches to the warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from radiocov.functions.sql import sum_columns
from radiocov.sources.dated import Table
from radiocov.sources.filesystem import Folder
from radiocov.sources.scratch import temporary_scratch
from radiocov.sources.warehouse import Update, Warehouse

# Spark sets these local properties during a batch. The query ID is persisted in the checkpoint.
_STREAM_ID = "sql.streaming.queryId"
_BATCH_NUMBER = "streaming.sql.batchId"


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> Folder:
    """Return a stream's checkpoint folder, located in the warehouse so it stays with the data."""
    return Folder(warehouse.spark, f"{warehouse.root}/streams/{name}")


class BatchStateStore:
    """Persists a small string of state from one micro-batch to the next, across restarts."""

    def __init__(self, warehouse: Warehouse, stream_name: str, first: str):
        self._home = get_checkpoint_folder(warehouse, stream_name).child("baton")
        self._first = first

    def _batch(self) -> int:
        return int(self._home.spark.sparkContext.getLocalProperty(_BATCH_NUMBER))

    def received(self) -> str:
        return (
            self._home.read_text(str(self._batch())) if self._batch() else self._first
        )

    def hand_on(self, state: str) -> None:
        """Save state for the next batch. A replay has the same rows, so existing state is kept."""
        if not self._home.exists(next_batch_id := str(self._batch() + 1)):
            self._home.write_text(next_batch_id, state)


def foreach_batch_idempotent(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Update, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that commits the output of ``write_batch`` once per batch ID.

    Spark replays the last batch after a failure, which is detected by its batch ID. A committed
    batch is still consumed by a no-op write, since aggregation state only advances when it is.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = f"{name}-{warehouse.spark.sparkContext.getLocalProperty(_STREAM_ID)}-{batch_id}"
        if warehouse.has_commit(commit_id):
            batch_df.write.save(format="noop", mode="append")
        else:
            with warehouse.update(commit_id) as update:
                write_batch(update, batch_df)

    checkpoint = get_checkpoint_folder(warehouse, name).path
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def merge_partitions(
    update: Update,
    table: Table,
    changes_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected day or hour partitions with ``merge(existing rows, changes_df)``."""
    with temporary_scratch(update.spark) as scratch:
        changes_df, metrics = scratch.keep_and_measure(
            changes_df, days=f"collect_set({table.day})"
        )
        if partitions := metrics["days"]:
            update.write(
                table,
                merge(update.read(table, partitions), changes_df),
                replacing=partitions,
            )


def add_to_totals(
    update: Update, table: Table, keys: Sequence[str], deltas_df: DataFrame
) -> None:
    """Add deltas to a table of running totals, summing every column that is not in ``keys``."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns(name for name in table.layout if name not in keys)
        )

    merge_partitions(
        update,
        table,
        sum_by_key(deltas_df),
        lambda old, new: sum_by_key(old.unionByName(new)),
    )
