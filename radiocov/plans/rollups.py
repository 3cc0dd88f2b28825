"""Incrementally maintain the neighbour tables and the monthly tables by date partition.

Period rows are aggregated once into daily tables, and monthly tables are built from the daily sums.
The job checkpoints which counter folders each day was aggregated from. This lets it detect days
that have since received late rows or been overwritten, without scanning their data.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from radiocov import catalog
from radiocov.operators import rollups
from radiocov.plans.reporting import parse_date
from radiocov.plans.upkeep import detect_changed_partitions
from radiocov.sources.dated import Table
from radiocov.sources.warehouse import Warehouse

_PERIOD_TABLES = (catalog.OPERATOR_COUNTERS, catalog.NEIGHBOUR_OPERATOR_COUNTERS)


def _expand_to_full_months(days: Iterable[date | str]) -> set[str]:
    months = {parse_date(day).isoformat()[:7] for day in days}
    return {f"{month}-{day:02}" for month in months for day in range(1, 32)}


def build_rollups(
    warehouse: Warehouse, days: Iterable[date | str] | None = None
) -> list[str]:
    """Refresh the months containing ``days`` (default: all) and return the recomputed days.

    The result matches a full rebuild, but period rows are only read for changed days. New days are
    added to the stored monthly totals. A previously aggregated day cannot be subtracted from those
    totals, because a null sum differs from 0, so its month is recomputed from the daily tables.
    """
    candidate_days = None if days is None else _expand_to_full_months(days)
    with warehouse.update() as update:
        changed_days, reprocessed_days, checkpoints = detect_changed_partitions(
            update, _PERIOD_TABLES, catalog.SUMMED_DAYS, candidate_days
        )
        if not changed_days:
            return []

        counters, neighbours = (
            update.read(table, changed_days) for table in _PERIOD_TABLES
        )
        daily_outputs = update.write_all(
            {
                catalog.DAILY_SUMS: rollups.daily_operator_sums(counters),
                catalog.DAILY_NEIGHBOURS: rollups.neighbour_rollup(neighbours, "day"),
                catalog.SUMMED_DAYS: checkpoints,
            },
            replacing=changed_days,
        )
        top_neighbours = rollups.top_neighbours(daily_outputs[catalog.DAILY_NEIGHBOURS])
        update.write(catalog.TOP_NEIGHBOURS, top_neighbours, replacing=changed_days)

        changed_months = {f"{day[:7]}-01" for day in changed_days}
        rebuilt_month_days = _expand_to_full_months(reprocessed_days)

        def read_partial_aggregates(
            daily_table: Table, monthly_table: Table
        ) -> DataFrame:
            unchanged_daily_sums = update.read(
                daily_table, rebuilt_month_days.difference(changed_days)
            )
            existing_monthly_sums = update.read(
                monthly_table, changed_months - rebuilt_month_days
            )
            return (
                daily_outputs[daily_table]
                .union(unchanged_daily_sums)
                .union(existing_monthly_sums)
            )

        operator_partials = read_partial_aggregates(
            catalog.DAILY_SUMS, catalog.MONTHLY_ROLLUP
        )
        neighbour_partials = read_partial_aggregates(
            catalog.DAILY_NEIGHBOURS, catalog.MONTHLY_NEIGHBOURS
        )
        update.write_all(
            {
                catalog.MONTHLY_ROLLUP: rollups.aggregate_months(operator_partials),
                catalog.MONTHLY_NEIGHBOURS: rollups.neighbour_rollup(
                    neighbour_partials, "month"
                ),
            },
            replacing=changed_months,
        )
    return changed_days
