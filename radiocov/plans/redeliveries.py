"""Deduplicate serving counters so that redelivered reports are not double-counted.

A delivery is the set of samples in one document for one station and period. For each station and
period, the delivery with the most samples is kept. Ties go to the newest document.
"""

from pyspark.sql import DataFrame

from radiocov.catalog import DEDUPLICATED_SERVING_COUNTERS, DELIVERIES
from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.counters import serving_counters
from radiocov.sources.scratch import temporary_scratch
from radiocov.sources.warehouse import Warehouse

_STATION_PERIOD_KEY = ["enbid", "starttime"]
_DELIVERY_KEY = [*_STATION_PERIOD_KEY, "doc_id"]


def upsert_deliveries(warehouse: Warehouse, counters: DataFrame) -> None:
    """Upsert the serving counters of complete deliveries, rewriting only the affected partitions.

    Superseded deliveries are also recorded, so the upsert is idempotent and order-independent.
    """
    table = DEDUPLICATED_SERVING_COUNTERS
    days = table.days_of(counters)
    with warehouse.update() as update:
        existing_deliveries = update.read(DELIVERIES, days)
        new_counters = counters.join(
            existing_deliveries, _DELIVERY_KEY, "left_anti"
        ).select(*table.layout)
        new_deliveries = new_counters.groupBy(*_DELIVERY_KEY).agg(
            *named_exprs(samples="sum(sc_rsrp_counter)")
        )
        best_deliveries = (
            existing_deliveries.unionByName(new_deliveries)
            .groupBy(*_STATION_PERIOD_KEY)
            .agg(*named_exprs(doc_id="max(struct(samples, doc_id)).doc_id"))
        )
        deduplicated = (
            update.read(table, days)
            .unionByName(new_counters)
            .join(best_deliveries, _DELIVERY_KEY, "left_semi")
        )
        update.write_all(
            {
                table: deduplicated,
                DELIVERIES: existing_deliveries.unionByName(new_deliveries),
            },
            replacing=days,
        )


def upsert_by_arrival_date(
    warehouse: Warehouse, samples: DataFrame, rules: Rules = LEGACY_RULES
) -> None:
    """Upsert deliveries in batches grouped by their first arrival date."""
    arrivals = samples.groupBy(*_DELIVERY_KEY).agg(
        *named_exprs(arrival="to_date(min(arrived_at))")
    )
    with temporary_scratch(warehouse.spark) as scratch:
        counters, metrics = scratch.keep_and_measure(
            serving_counters(samples, rules).join(arrivals, _DELIVERY_KEY),
            dates="collect_set(arrival)",
        )
        for arrival_date in sorted(metrics["dates"]):
            upsert_deliveries(
                warehouse, counters.filter(f"arrival = {literal(arrival_date)}")
            )


def read_deduplicated(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated counters with the number of ``deliveries`` per station and period."""
    delivery_counts = (
        warehouse.read(DELIVERIES)
        .groupBy(*_STATION_PERIOD_KEY)
        .agg(*named_exprs(deliveries="count(*)"))
    )
    return warehouse.read(DEDUPLICATED_SERVING_COUNTERS).join(
        delivery_counts, _STATION_PERIOD_KEY
    )
