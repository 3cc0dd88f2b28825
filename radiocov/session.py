"""Helpers for creating Spark sessions and running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affects results, so the library also works in any other session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sets and sketches are small here; the default falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # The JVM does not JIT-compile larger methods, and interpreting them is much slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One ingestion generates more than the default 100 classes, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # No job adds JARs. Per-session class loaders slow down compilation and prevent class reuse.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("radiocov")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, leaving the original session unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for all actions to finish, then returns their results or raises the first failure in
    argument order.
    """
    with_spark_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_spark_properties(action)) for action in actions]
    return [future.result() for future in futures]
