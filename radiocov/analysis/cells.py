"""Per-cell metrics from samples: signal levels, range, propagation and fallback coverage."""

from pyspark.sql import DataFrame

from radiocov.config import CARRIER_PLAN, RIVALS, VERY_WEAK_DBM, CarrierPlan, Rules
from radiocov.functions.radio import (
    IS_WEAK,
    MAX_GSM_RSSI,
    SERVING_DBM,
    coverage_rate,
    range_m,
    rival_grade,
    count_matching,
)
from radiocov.functions.sql import named_exprs
from radiocov.operators.counters import with_best_levels
from radiocov.operators.geo import GRID_KEY
from radiocov.operators.nearest import find_nearest_sites


def corrected_cell_coverage(
    samples: DataFrame, carriers: CarrierPlan = CARRIER_PLAN
) -> DataFrame:
    """Compute corrected coverage rates and rival grade per cell and day, plus the legacy grade.

    Both grades are computed in a single pass. ``changed`` flags the rows where they differ.
    """
    corrected_rules = Rules(carriers, corrected=True)
    legacy_rules = Rules(carriers)

    def build_rate_exprs(suffix: str, rules: Rules) -> dict[str, str]:
        exprs = {
            "rate_cmcc": coverage_rate(
                count_matching(IS_WEAK, rules), "count(ltescrsrp)"
            )
        }
        for rival in RIVALS:
            weak_count = count_matching(f"{rival}_{suffix} < {VERY_WEAK_DBM}", rules)
            exprs[f"rate_{rival}_113"] = coverage_rate(
                weak_count, f"count({rival}_{suffix})"
            )
        return exprs

    corrected_rates = build_rate_exprs("present", corrected_rules)
    legacy_rates = build_rate_exprs("best", legacy_rules)
    grades = named_exprs(
        grade=rival_grade(*corrected_rates.values()),
        legacy_grade=rival_grade(*legacy_rates.values()),
    )
    return (
        with_best_levels(samples, present=corrected_rules, best=legacy_rules)
        .groupBy(*named_exprs(report_day="to_date(starttime)"), "enbid", "eci")
        .agg(*named_exprs(**corrected_rates), *grades)
        .selectExpr("*", "grade != legacy_grade AS changed")
    )


def level_percentiles(samples: DataFrame) -> DataFrame:
    """Compute the 5th (cell edge), 50th and 95th percentile serving level per cell and day.

    There are only 98 possible levels, so a histogram is both exact and smaller than a sketch.
    """
    cell_day_partition = "PARTITION BY report_day, eci"
    percentiles = {
        f"p{percent:02}": f"min(IF(up_to * 100 >= total * {percent}, level, NULL))"
        for percent in (5, 50, 95)
    }
    return (
        samples.filter("ltescrsrp IS NOT NULL")
        .groupBy(
            "eci", *named_exprs(report_day="to_date(starttime)", level=SERVING_DBM)
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({cell_day_partition} ORDER BY level) AS up_to",
            f"sum(count) OVER ({cell_day_partition}) AS total",
        )
        .groupBy("report_day", "eci")
        .agg(*named_exprs(samples="sum(count)", **percentiles))
    )


def cell_footprint_area(located_samples: DataFrame) -> DataFrame:
    """Count the grid squares each cell serves, and how many of them contain weak samples.

    A cell's range limits its number of squares, so they are counted exactly after partial
    aggregation.
    """
    return (
        located_samples.groupBy("eci", *GRID_KEY)
        .agg(*named_exprs(samples="count(*)", weak=f"any({IS_WEAK})"))
        .groupBy("eci")
        .agg(
            *named_exprs(
                samples="sum(samples)",
                squares="count(*)",
                weak_squares="count_if(weak)",
            )
        )
    )


def overshooting_cells(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the share of each cell's samples that are farther away than the nearest other site."""
    far_count = f"sum(IF({range_m('ltesctadv')} > nearest_m, count, 0))"
    return (
        samples.filter("ltesctadv IS NOT NULL")
        .groupBy("enbid", "eci", "ltesctadv")
        .count()
        .join(find_nearest_sites(sites), "enbid")
        .groupBy("enbid", "eci", "nearest_enbid", "nearest_m")
        .agg(
            *named_exprs(
                samples="sum(count)",
                far_samples=far_count,
                far_share=f"{far_count} / sum(count)",
                max_range_m=range_m("max(ltesctadv)"),
            )
        )
    )


def path_loss_fit(samples: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a least-squares regression of serving level on log10(range) for each cell."""
    regr_args = "level, log_range"
    residual_ss = f"regr_syy({regr_args}) - try_divide(pow(regr_sxy({regr_args}), 2), regr_sxx({regr_args}))"
    return (
        samples.filter("ltescrsrp IS NOT NULL AND ltesctadv >= 1")
        .select(
            "*",
            *named_exprs(level=SERVING_DBM, log_range=f"log10({range_m('ltesctadv')})"),
        )
        .groupBy("eci")
        .agg(
            *named_exprs(
                samples="count(*)",
                intercept_dbm=f"regr_intercept({regr_args})",
                slope_db=f"regr_slope({regr_args})",
                rmse_db=f"sqrt(greatest({residual_ss}, 0) / count(*))",
                has_spread="min(ltesctadv) < max(ltesctadv)",
            )
        )
        .filter(f"samples >= {min_samples} AND has_spread")
        .drop("has_spread")
    )


def weak_spot_gsm_cover(samples: DataFrame) -> DataFrame:
    """Summarise GSM fallback coverage and the main GSM carrier for each cell's weak LTE samples."""
    strongest_index = (
        f"int(array_position(neighbours.gsmncellcarrierrssi, {MAX_GSM_RSSI})) - 1"
    )
    return (
        samples.filter(IS_WEAK)
        .select(
            "eci",
            *named_exprs(
                rssi=MAX_GSM_RSSI,
                bcch=f"get(neighbours.gsmncellbcch, {strongest_index})",
            ),
        )
        .groupBy("eci", "bcch")
        .agg(
            *named_exprs(
                samples="count(*)", with_gsm="count(rssi)", rssi_sum="sum(rssi)"
            )
        )
        .groupBy("eci")
        .agg(
            *named_exprs(
                weak_samples="sum(samples)",
                with_gsm="sum(with_gsm)",
                mean_gsm_rssi="try_divide(sum(rssi_sum), sum(with_gsm))",
                main_bcch="min_by(bcch, struct(bcch IS NULL, -samples, bcch))",
            )
        )
    )
