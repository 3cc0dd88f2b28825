"""Apply late-arriving counters to hourly windows that have already closed.

Published hours are immutable. Revisions are stored in a separate table, which only has rows where
late counters exist. A day's revisions are recomputed from all of its late rows, so no row is
double-counted.
"""

from pyspark.sql import DataFrame

from radiocov.catalog import CLOSED_HOURS, LATE_COUNTERS, REVISED_DAYS, REVISED_HOURS
from radiocov.functions.sql import named_exprs, sum_columns
from radiocov.plans.upkeep import detect_changed_partitions
from radiocov.sources.dated import Days
from radiocov.sources.warehouse import Warehouse
from radiocov.streaming.hours import (
    MEASURE_EXPRS,
    CELL_HOUR_KEYS,
    select_hourly_measures,
)


def revise_hours(warehouse: Warehouse, days: Days | None = None) -> list[str]:
    """Revise the days with new late counters among ``days`` (default: all) and return them.

    Only those partitions are read. The stream can keep running; the next run picks up its new rows.
    """
    with warehouse.update() as update:
        changes = detect_changed_partitions(update, [LATE_COUNTERS], REVISED_DAYS, days)
        if not changes.days:
            return []
        late_measures = select_hourly_measures(update.read(LATE_COUNTERS, changes.days))
        closed_hours = update.read(CLOSED_HOURS, changes.days)
        revised_hours = (
            late_measures.select("*", *named_exprs(late_rows="1L"))
            .unionByName(closed_hours, allowMissingColumns=True)
            .groupBy(*CELL_HOUR_KEYS)
            .agg(*sum_columns([*MEASURE_EXPRS, "late_rows"]))
            .filter("late_rows > 0")
        )
        update.write_all(
            {REVISED_HOURS: revised_hours, REVISED_DAYS: changes.notes}, changes.days
        )
    return changes.days


def read_final_hours(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Read the latest measures per closed hour and cell, with the original ``published_rate``."""
    days = None if days is None else list(days)

    def build_rate_expr(prefix: str) -> str:
        return f"1 - try_divide({prefix}weak_samples, {prefix}samples)"

    closed_hours = warehouse.read(CLOSED_HOURS, days).alias("closed")
    revised_hours = warehouse.read(REVISED_HOURS, days).alias("revised")
    latest_measures = {
        name: f"coalesce(revised.{name}, closed.{name})" for name in MEASURE_EXPRS
    }
    columns = named_exprs(
        **latest_measures,
        late_rows="coalesce(late_rows, 0)",
        published_rate=build_rate_expr("closed."),
    )
    joined = closed_hours.join(revised_hours, list(CELL_HOUR_KEYS), "full").select(
        *CELL_HOUR_KEYS, *columns
    )
    return joined.select("*", *named_exprs(coverage_rate=build_rate_expr("")))
