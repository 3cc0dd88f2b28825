"""Incrementally aggregated coverage: the daily rollup, hourly county stats and weak-cell alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from radiocov.catalog import LIVE_CELL_WINDOWS, LIVE_COUNTY_HOURS, LIVE_DAILY_ROLLUP
from radiocov.config import EFFECTIVE_SAMPLE_THRESHOLD
from radiocov.functions.radio import IS_WEAK, SERVING_DBM, below_target, coverage_rate
from radiocov.functions.sql import named_exprs
from radiocov.functions.times import hour_start, quarter_hour_start
from radiocov.operators.inventory import COUNTY_KEY, get_cell_counties
from radiocov.operators.rollups import truncate_to_grain
from radiocov.schemas import CELL_PERIOD
from radiocov.sources.dated import Days
from radiocov.sources.warehouse import Update, Warehouse
from radiocov.streaming.sinks import add_to_totals, foreach_batch_idempotent

_COVERAGE_RATE = coverage_rate("weak_samples", "samples")


def maintain_daily_rollup(
    counters: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the daily sums of all counters received so far in ``live_cmpcounter_d``."""

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        increments_df = truncate_to_grain(batch_df, "day").selectExpr(
            "*", "1 AS source_rows"
        )
        add_to_totals(update, LIVE_DAILY_ROLLUP, list(CELL_PERIOD), increments_df)

    return foreach_batch_idempotent(counters, warehouse, "daily_rollup", upsert_batch)


def maintain_county_hours(
    samples_df: DataFrame, inventory_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the sums read by ``county_hours``, pre-aggregating per cell before the join."""
    cell_counties_df = get_cell_counties(inventory_df)

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        cell_hours_df = batch_df.groupBy(
            "eci", *named_exprs(hour_start=hour_start("starttime"))
        ).agg(
            *named_exprs(
                samples="count(*)",
                weak_samples=f"count_if({IS_WEAK})",
                level_sum=f"sum({SERVING_DBM})",
            )
        )
        key_cols = ["hour_start", *COUNTY_KEY]
        add_to_totals(
            update,
            LIVE_COUNTY_HOURS,
            key_cols,
            cell_hours_df.join(cell_counties_df, "eci"),
        )

    serving_rsrp_df = samples_df.filter("ltescrsrp IS NOT NULL").select(
        "starttime", "eci", "ltescrsrp"
    )
    return foreach_batch_idempotent(
        serving_rsrp_df, warehouse, "county_hours", upsert_batch
    )


def county_hours(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Return the current coverage of the operator's own network per county and hour."""
    return (
        warehouse.read(LIVE_COUNTY_HOURS, days)
        .select(
            "*",
            *named_exprs(mean_dbm="level_sum / samples", coverage_rate=_COVERAGE_RATE),
        )
        .drop("level_sum")
    )


def maintain_cell_windows(
    counters: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain per-cell sums over one-hour sliding windows with a 15-minute slide."""
    latest_window_start = quarter_hour_start("starttime")
    windows_df = counters.selectExpr(
        "*", "explode(array(0, 15, 30, 45)) AS age"
    ).select(
        "eci",
        *named_exprs(
            window_start=f"{latest_window_start} - make_dt_interval(0, 0, age)",
            samples="coalesce(rsrp_count_cmcc, 0)",
            weak_samples="coalesce(rsrp_weak_cmcc, 0)",
        ),
    )

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        add_to_totals(update, LIVE_CELL_WINDOWS, ["eci", "window_start"], batch_df)

    return foreach_batch_idempotent(windows_df, warehouse, "cell_windows", upsert_batch)


def weak_cell_alerts(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Return the active alerts. An alert clears once new rows raise its window's rate to target."""
    return (
        warehouse.read(LIVE_CELL_WINDOWS, days)
        .select("*", *named_exprs(coverage_rate=_COVERAGE_RATE))
        .filter(
            f"samples > {EFFECTIVE_SAMPLE_THRESHOLD} AND {below_target('coverage_rate')}"
        )
    )
