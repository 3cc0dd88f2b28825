"""Coverage, overlap, carrier and handset metrics by area.

Rows are pre-aggregated per cell before joining the inventory, so busy cells do not skew the join.
"""

from pyspark.sql import DataFrame

from radiocov.config import LEGACY_RULES, RIVALS, VERY_WEAK_DBM, WEAK_DBM, Rules
from radiocov.functions.carrier_sets import (
    extract_carrier_groups,
    extract_group_label,
    extract_carriers,
)
from radiocov.functions.radio import IS_WEAK, SERVING_DBM, coverage_rate, is_overlapped
from radiocov.functions.sql import named_exprs
from radiocov.operators.counters import get_strongest_per_carrier, with_operator
from radiocov.operators.inventory import (
    COUNTY_KEY,
    get_cell_cities,
    get_cell_counties,
    get_primary_counties,
)
from radiocov.partitioning import join_dimension

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def monthly_coverage_hierarchy(counters: DataFrame, inventory: DataFrame) -> DataFrame:
    """Roll up each operator's monthly coverage rate by county, city and network.

    The result also includes the previous month's CMCC rate.
    """
    weak_cols = {
        "cmcc": "rsrp_weak_cmcc",
        **{rival: f"rsrp_weak_{rival}_110" for rival in RIVALS},
    }
    cell_aggs = {
        f"weak_{name}": f"coalesce(sum({column}), 0)"
        for name, column in weak_cols.items()
    }
    cell_aggs |= {
        f"count_{name}": f"coalesce(sum(rsrp_count_{name}), 0)" for name in weak_cols
    }
    rates = {
        f"rate_{name}": coverage_rate(f"sum(weak_{name})", f"sum(count_{name})")
        for name in weak_cols
    }
    scope = "IF(city IS NULL, 'network', IF(country IS NULL, 'city', 'county'))"
    previous_month_rate = """max(rate_cmcc) OVER (
        PARTITION BY city, country ORDER BY year(month_start) * 12 + month(month_start)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    grouping_sets = [
        ["month_start", *COUNTY_KEY[:depth]] for depth in range(len(COUNTY_KEY) + 1)
    ]
    return (
        counters.groupBy(
            "eci", *named_exprs(month_start="trunc(to_date(starttime), 'month')")
        )
        .agg(*named_exprs(**cell_aggs))
        .join(get_primary_counties(inventory), "eci")
        .groupingSets(grouping_sets, "month_start", *COUNTY_KEY)
        .agg(*named_exprs(cells="count(*)", own_samples="sum(count_cmcc)", **rates))
        .select(
            "month_start",
            *named_exprs(scope=scope),
            *COUNTY_KEY,
            "cells",
            "own_samples",
            *rates,
            *named_exprs(previous_rate_cmcc=previous_month_rate),
        )
    )


def county_overlap(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the overlapping coverage rate and the worst cell per county and day."""
    return (
        samples.filter("ltescrsrp IS NOT NULL")
        .groupBy(*named_exprs(report_day="to_date(starttime)"), "eci")
        .agg(
            *named_exprs(
                samples="count(*)", overlapped=f"count_if({is_overlapped(SERVING_DBM)})"
            )
        )
        .join(get_cell_counties(inventory), "eci")
        .groupBy("report_day", *COUNTY_KEY)
        .agg(
            *named_exprs(
                cells="count(*)",
                samples="sum(samples)",
                overlapped="sum(overlapped)",
                overlap_rate="sum(overlapped) / sum(samples)",
                worst_eci="IF(sum(overlapped) > 0, min_by(eci, struct(-overlapped, eci)), NULL)",
            )
        )
    )


def county_carrier_coverage(
    samples: DataFrame, inventory: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Compute each carrier's signal strength and detection rate (``reach``) per county."""
    counties = get_cell_counties(inventory)
    served_counts = (
        samples.groupBy("eci")
        .agg(*named_exprs(served="count(ltescrsrp)"))
        .join(counties, "eci")
        .groupBy(*COUNTY_KEY)
        .agg(*named_exprs(served="sum(served)"))
    )
    metrics = {
        "samples": "sum(samples)",
        "cells": "count(*)",
        "mean_dbm": "sum(level_sum) / sum(samples)",
        "rate_110": "sum(good) / sum(samples)",
        "rate_113": "sum(usable) / sum(samples)",
    }
    return (
        get_strongest_per_carrier(samples, ["eci"])
        .filter("freq IS NOT NULL")
        .groupBy("eci", "freq")
        .agg(
            *named_exprs(
                samples="count(*)",
                level_sum="sum(level)",
                good=f"count_if(level >= {WEAK_DBM})",
                usable=f"count_if(level >= {VERY_WEAK_DBM})",
            )
        )
        .join(counties, "eci")
        .groupBy(*COUNTY_KEY, "freq")
        .agg(*named_exprs(**metrics))
        .join(served_counts, list(COUNTY_KEY))
        .transform(with_operator, "freq", rules)
        .selectExpr(
            *COUNTY_KEY, "freq", "nc_operator", *metrics, "samples / served AS reach"
        )
    )


def carrier_footprint(counters: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each carrier's cell count and active dates per city from the stored carrier sets."""
    carrier_key = ["operator_label", "freq"]
    return (
        counters.selectExpr(
            "eci",
            "starttime",
            f"explode({extract_carrier_groups('arfcn_str')}) AS part",
        )
        .select(
            "*",
            *named_exprs(
                report_day="to_date(starttime)",
                operator_label=extract_group_label("part"),
            ),
        )
        .selectExpr("*", f"explode({extract_carriers('part')}) AS freq")
        .filter("freq IS NOT NULL")
        .select("eci", "report_day", *carrier_key)
        .distinct()
        .groupBy("eci", *carrier_key)
        .agg(
            *named_exprs(
                days="count(*)", first_day="min(report_day)", last_day="max(report_day)"
            )
        )
        .join(get_cell_cities(inventory), "eci")
        .groupBy("city", *carrier_key)
        .agg(
            *named_exprs(
                cells="count(*)",
                cell_days="sum(days)",
                first_day="min(first_day)",
                last_day="max(last_day)",
            )
        )
    )


def distinct_handsets(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Estimate total and weak distinct handset connections per county, daily and overall.

    Overall rows have a null ``report_day``. Each task aggregates its samples into fixed-size
    HyperLogLog sketches per county and day, and the overall estimate is the union of the daily
    sketches. The inventory is joined before aggregating here because a per-cell sketch would be
    larger than most cells' raw samples.
    """
    connected_samples = samples.filter("ue_id IS NOT NULL")
    daily_sketches = (
        join_dimension(
            connected_samples,
            get_cell_counties(inventory),
            ["eci"],
            spread_by=["sample_id"],
        )
        .groupBy(*COUNTY_KEY, *named_exprs(day="to_date(starttime)"))
        .agg(
            *named_exprs(
                samples="count(*)",
                seen=f"hll_sketch_agg(ue_id, {_SKETCH_BITS})",
                weak=f"hll_sketch_agg(IF({IS_WEAK}, ue_id, NULL), {_SKETCH_BITS})",
            )
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(day, NULL)) AS report_day")
        .groupBy(*COUNTY_KEY, "report_day")
        .agg(
            *named_exprs(
                samples="sum(samples)",
                handsets="hll_sketch_estimate(hll_union_agg(seen))",
                weak_handsets="hll_sketch_estimate(hll_union_agg(weak))",
            )
        )
    )
