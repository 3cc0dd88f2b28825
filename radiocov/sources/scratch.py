"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession

from radiocov.functions.sql import named_exprs
from radiocov.sources.filesystem import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_job_scratch: ContextVar["Scratch | None"] = ContextVar("job_scratch", default=None)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="radiocov-")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """Truncates lineage by writing a DataFrame to Parquet and reading it back.

    Unlike ``checkpoint()``, this allows column pruning, and the optimizer sees the actual data
    size instead of an estimate that compounds with every iteration.
    If ``compression`` is not set, the session's Parquet codec is used.
    """

    def __init__(self, path: str, compression: str | None = None):
        self._path = path
        self._compression = compression

    def keep(self, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self._path}/{uuid.uuid4().hex}"
        rows.write.parquet(
            path, partitionBy=partition_by, compression=self._compression
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize the rows and compute aggregate metrics in the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(observation, *named_exprs(**aggregates))
        )
        return materialized_df, observation.get


@contextmanager
def temporary_scratch(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Scratch]:
    """Yield scratch space that is deleted when the block exits."""
    with Folder(spark, scratch_root(spark)).temporary() as path:
        yield Scratch(path, compression)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until garbage collection triggers their cleanup, so a chain of
    materialized steps accumulates shuffle files that are never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield temporary scratch space that also stores the results materialized within the block."""
    with temporary_scratch(spark) as scratch:
        token = _job_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _job_scratch.reset(token)


def get_result_scratch(spark: SparkSession) -> Scratch:
    """Return the scratch space for materialized results.

    Outside a ``job_scratch`` block, results go under the scratch root and are not cleaned up.
    """
    return _job_scratch.get() or Scratch(new_scratch_path(spark, "result"))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in scratch space for later reads."""
    return get_result_scratch(rows.sparkSession).keep(rows)
