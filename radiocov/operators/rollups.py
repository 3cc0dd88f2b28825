"""Daily and monthly rollups of per-period counters."""

from pyspark.sql import DataFrame

from radiocov.config import LEGACY_RULES, Rules
from radiocov.functions.carrier_sets import serialize_carrier_set, extract_carriers
from radiocov.functions.sql import named_exprs, sum_columns
from radiocov.functions.text import NIL
from radiocov.functions.times import midnight, month_start
from radiocov.operators.counters import neighbour_operator_counters, operator_counters
from radiocov.schemas import (
    CELL_PERIOD,
    NEIGHBOUR_ID,
    NEIGHBOUR_OPERATOR_MEASURES,
    OPERATOR_MEASURES,
)

_PERIOD_START = {"day": midnight("starttime"), "month": month_start("starttime")}


def truncate_to_grain(df: DataFrame, grain: str) -> DataFrame:
    """Truncate ``starttime`` to the start of its ``"day"`` or ``"month"``."""
    return df.withColumn("starttime", *named_exprs(starttime=_PERIOD_START[grain]))


def daily_operator_rollup(
    counters: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Build ``cmpcounter_d``: operator counters aggregated by day, station and cell.

    Under the legacy rules, ``arfcn_str`` and ``rsrp_maxavg_cmcc`` are left null.
    """
    if rules.corrected:
        return _complete_daily_rollup(counters, rules)
    return (
        truncate_to_grain(counters, "day")
        .groupBy(*CELL_PERIOD)
        .agg(*sum_columns(OPERATOR_MEASURES))
        .select(
            "*", *named_exprs(arfcn_str="string(NULL)", rsrp_maxavg_cmcc="bigint(NULL)")
        )
    )


def _complete_daily_rollup(counters: DataFrame, rules: Rules) -> DataFrame:
    truncated_df = truncate_to_grain(counters, "day")
    agg_exprs = {
        name: f"sum({name})" if "avg" in name else f"coalesce(sum({name}), 0)"
        for name in (*OPERATOR_MEASURES, "rsrp_maxavg_cmcc")
    }
    carriers = (
        truncated_df.selectExpr(
            "*", f"explode_outer({extract_carriers('arfcn_str')}) AS carrier"
        )
        .groupBy(*CELL_PERIOD)
        .agg(
            *named_exprs(
                carriers="collect_set(carrier)",
                unnamed=f"any(contains(arfcn_str, '{NIL}'))",
            )
        )
    )
    return (
        truncated_df.groupBy(*CELL_PERIOD)
        .agg(*named_exprs(**agg_exprs))
        .join(carriers, list(CELL_PERIOD))
        .select(
            *CELL_PERIOD,
            *OPERATOR_MEASURES,
            *named_exprs(
                arfcn_str=serialize_carrier_set("carriers", "unnamed", rules.carriers)
            ),
            "rsrp_maxavg_cmcc",
        )
    )


def daily_operator_totals(samples: DataFrame, rules: Rules = LEGACY_RULES) -> DataFrame:
    """Compute the daily rollup measures directly from samples, skipping the per-document grain."""
    return operator_counters(truncate_to_grain(samples, "day"), rules, document=())


def monthly_operator_rollup(counters: DataFrame) -> DataFrame:
    """Build ``cmpcounter_m``: operator counters and number of days reported per calendar month."""
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = "shiftleft(1L, day(to_date(starttime)))"
    return (
        truncate_to_grain(counters.select("*", *named_exprs(day_bit=day_bit)), "month")
        .groupBy(*CELL_PERIOD)
        .agg(
            *sum_columns(OPERATOR_MEASURES),
            *named_exprs(days_reported="bigint(bit_count(bit_or(day_bit)))"),
        )
    )


def daily_operator_sums(counters: DataFrame) -> DataFrame:
    """Compute daily partial aggregates for ``cmpcounter_m``, each with ``days_reported`` of 1."""
    daily_sums = (
        truncate_to_grain(counters, "day")
        .groupBy(*CELL_PERIOD)
        .agg(*sum_columns(OPERATOR_MEASURES))
    )
    return daily_sums.select("*", *named_exprs(days_reported="1L"))


def aggregate_months(partial_sums: DataFrame) -> DataFrame:
    """Build ``cmpcounter_m`` from daily sums, or from partial monthly sums over disjoint days."""
    agg_exprs = sum_columns([*OPERATOR_MEASURES, "days_reported"])
    return (
        truncate_to_grain(partial_sums, "month").groupBy(*CELL_PERIOD).agg(*agg_exprs)
    )


def neighbour_rollup(counters: DataFrame, grain: str) -> DataFrame:
    """Build ``nccmpcounter_d`` or ``nccmpcounter_m``: per-neighbour counters by day or month."""
    return (
        truncate_to_grain(counters, grain)
        .groupBy(*CELL_PERIOD, *NEIGHBOUR_ID)
        .agg(
            *sum_columns(NEIGHBOUR_OPERATOR_MEASURES),
            *named_exprs(nc_operator="max(nc_operator)"),
        )
    )


def daily_neighbour_totals(
    samples: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Build ``nccmpcounter_d`` directly from samples, skipping the per-document grain."""
    return neighbour_operator_counters(
        truncate_to_grain(samples, "day"), rules, document=()
    )


def union_daily_and_monthly(daily_neighbours: DataFrame) -> DataFrame:
    """Union the daily per-neighbour rows with their monthly rollup, labelled by ``grain``."""
    monthly_neighbours = neighbour_rollup(daily_neighbours, "month")
    return daily_neighbours.selectExpr("'day' AS grain", "*").unionByName(
        monthly_neighbours.selectExpr("'month' AS grain", "*")
    )


def top_neighbours(daily_neighbours: DataFrame, places: int = 10) -> DataFrame:
    """Build ``nccmpcounter_top10``: the top ``places`` neighbours by count per cell and day."""
    rank = """row_number() OVER (
        PARTITION BY starttime, enbid, eci
        ORDER BY nc_rsrp_count DESC, ltencearfcn NULLS LAST, ltencpci NULLS LAST)"""
    return daily_neighbours.select(
        *CELL_PERIOD,
        *named_exprs(place=rank),
        *NEIGHBOUR_ID,
        *NEIGHBOUR_OPERATOR_MEASURES,
        "nc_operator",
    ).filter(f"place <= {places}")
