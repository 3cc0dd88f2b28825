"""Hourly coverage per cell, finalised once the look-back period has passed.

Open hours are event-time windows in Spark's state store. When the watermark passes an hour, it is
evicted and appended to ``closed_hours``, so state is bounded to a few hours per cell however long
the stream runs. Spark would drop rows that arrive after that, so the raw rows also bypass the
aggregation and the late ones are stored unaggregated in ``late_counters``.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, window
from pyspark.sql.streaming import DataStreamWriter

from radiocov.catalog import CLOSED_HOURS, LATE_COUNTERS
from radiocov.config import LOOK_BACK_HOURS
from radiocov.functions.sql import literal, named_exprs, is_in, sum_columns
from radiocov.functions.times import EPOCH, to_utc_instant, to_wall_clock, hour_start
from radiocov.schemas import to_ddl, create_empty_df, columns_of_type
from radiocov.session import clone_session
from radiocov.sources.dated import Days
from radiocov.sources.scratch import temporary_scratch
from radiocov.sources.warehouse import Update, Warehouse
from radiocov.streaming.sinks import (
    BatchStateStore,
    get_checkpoint_folder,
    foreach_batch_idempotent,
)

_STREAM_NAME = "hour_close"
# The look-back is measured from the window start, but the watermark applies to the window end.
_WATERMARK_DELAY = f"{LOOK_BACK_HOURS - 1} HOURS"
# This AQE rule prunes empty shuffle stages, which also discards metrics observed upstream of them.
_PRESERVE_OBSERVATIONS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}
CELL_HOUR_KEYS = ("hour_start", "eci")
MEASURE_EXPRS = {
    "counter_rows": "1L",
    "samples": "coalesce(rsrp_count_cmcc, 0)",
    "weak_samples": "coalesce(rsrp_weak_cmcc, 0)",
}


def select_hourly_measures(counters: DataFrame, sign: int = 1) -> DataFrame:
    """Select each counter row's hour, cell and measures, with the measures scaled by ``sign``."""
    signed_exprs = {name: f"{sign} * {expr}" for name, expr in MEASURE_EXPRS.items()}
    return counters.select(
        *named_exprs(hour_start=hour_start("starttime"), eci="eci", **signed_exprs)
    )


def _exclude_late_rows(
    closing_df: DataFrame, late_df: DataFrame, late_count: int
) -> DataFrame:
    """Subtract late rows from the totals of evicted windows.

    Spark still aggregates late rows into a window during the batch that evicts it. If the batch has
    no late rows, the evicted totals are final and the second aggregation is skipped.
    """
    if not late_count:
        return closing_df.select(*CELL_HOUR_KEYS, *MEASURE_EXPRS)
    combined_df = closing_df.select(
        *CELL_HOUR_KEYS, *MEASURE_EXPRS, lit(True).alias("is_closing")
    ).union(select_hourly_measures(late_df, sign=-1).selectExpr("*", "false"))
    totals_df = combined_df.groupBy(*CELL_HOUR_KEYS).agg(
        *sum_columns(MEASURE_EXPRS), *named_exprs(is_closing="any(is_closing)")
    )
    return totals_df.filter("is_closing AND counter_rows > 0")


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, relying on a union running in its left operand's session."""
    return create_empty_df(spark, CLOSED_HOURS.layout).unionByName(
        batch_df, allowMissingColumns=True
    )


def close_hours(counters: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Publish each hour once, after seeing a period that starts at least four hours later.

    A row is late if an earlier batch closed its hour. Duplicate rows are all counted, replayed
    batches are skipped, and published hours are immutable. A single far-future period advances the
    watermark and closes every hour before it, so subsequent rows are stored as late.
    """
    timestamped_df = counters.select(
        "*", *named_exprs(event_time=to_utc_instant("starttime"))
    )
    evicted_df = (
        timestamped_df.withWatermark("event_time", _WATERMARK_DELAY)
        .groupBy(window("event_time", "1 hour"), "eci")
        .agg(
            *named_exprs(
                **{name: f"sum({expr})" for name, expr in MEASURE_EXPRS.items()}
            )
        )
        .select(
            *named_exprs(hour_start=to_wall_clock("window.start")),
            "eci",
            *MEASURE_EXPRS,
        )
    )
    cutoff_store = BatchStateStore(warehouse, _STREAM_NAME, first=str(EPOCH))
    # AQE is disabled in a stateful stream's own session, so it cannot size partitions to the data.
    aqe_session = clone_session(warehouse.spark, _PRESERVE_OBSERVATIONS_CONF)

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        cutoff = f"TIMESTAMP_NTZ {literal(cutoff_store.received())}"
        observation = Observation()
        batch_cutoff = f"{hour_start('max(starttime)')} - INTERVAL {_WATERMARK_DELAY}"
        rebound_df = _rebind_to_session(aqe_session, batch_df)
        observed_df = rebound_df.observe(
            observation,
            *named_exprs(horizon=f"string(greatest({cutoff}, {batch_cutoff}))"),
        )
        output_df = observed_df.filter(f"starttime IS NULL OR starttime < {cutoff}")
        with temporary_scratch(update.spark) as scratch:
            staged_df, counts = scratch.keep_and_measure(
                output_df.hint("rebalance", "hour_start", "starttime"),
                closing="count(hour_start)",
                late="count_if(hour_start IS NULL)",
            )
            closing_df = staged_df.filter("hour_start IS NOT NULL")
            late_df = staged_df.filter("hour_start IS NULL")
            writes = {LATE_COUNTERS: late_df} if counts["late"] else {}
            if counts["closing"]:
                writes[CLOSED_HOURS] = _exclude_late_rows(
                    closing_df, late_df, counts["late"]
                )
            update.write_all(writes)
        cutoff_store.hand_on(observation.get["horizon"])

    combined_df = evicted_df.unionByName(counters, allowMissingColumns=True)
    return foreach_batch_idempotent(combined_df, warehouse, _STREAM_NAME, write_batch)


def read_open_hours(warehouse: Warehouse) -> DataFrame:
    """Read the running totals from the state store, as of the last committed batch."""
    checkpoint = get_checkpoint_folder(warehouse, _STREAM_NAME)
    if not checkpoint.names("commits"):
        return create_empty_df(warehouse.spark, CLOSED_HOURS.layout)
    return warehouse.spark.read.load(checkpoint.path, format="statestore").selectExpr(
        f"{to_wall_clock('key.window.start')} AS hour_start",
        "key.eci",
        f"inline(array(CAST(value AS struct<{to_ddl(columns_of_type('bigint', MEASURE_EXPRS))}>)))",
    )


def hourly_coverage(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Return coverage per cell for open and closed hours, with late rows totalled separately."""
    days = None if days is None else list(map(str, days))
    open_df = read_open_hours(warehouse).filter(
        "true" if days is None else is_in(CLOSED_HOURS.day, days)
    )
    combined_df = (
        open_df.selectExpr("*", "'open' AS kind")
        .union(warehouse.read(CLOSED_HOURS, days).selectExpr("*", "'closed'"))
        .union(
            select_hourly_measures(warehouse.read(LATE_COUNTERS, days)).selectExpr(
                "*", "'late'"
            )
        )
    )

    def build_sum_expr(column: str, *kinds: str) -> str:
        """Sum ``column`` for the first of ``kinds`` that has data.

        An hour is published just before it leaves the state store, so it can briefly be in both.
        """
        sums_by_kind = (f"sum(IF(kind = '{kind}', {column}, NULL))" for kind in kinds)
        return f"coalesce({', '.join(sums_by_kind)}, 0)"

    on_time_exprs = {
        name: build_sum_expr(name, "closed", "open")
        for name in ("samples", "weak_samples")
    }
    return combined_df.groupBy(*CELL_HOUR_KEYS).agg(
        *named_exprs(
            closed="any(kind != 'open')",
            **on_time_exprs,
            coverage_rate=f"1 - try_divide({on_time_exprs['weak_samples']}, {on_time_exprs['samples']})",
            late_rows=build_sum_expr("counter_rows", "late"),
            late_samples=build_sum_expr("samples", "late"),
            late_weak_samples=build_sum_expr("weak_samples", "late"),
        )
    )
