"""The daily cell report and the two county reports derived from it."""

from pyspark.sql import DataFrame

from radiocov.config import (
    EFFECTIVE_SAMPLE_THRESHOLD,
    LEGACY_RULES,
    OPERATORS,
    OUTDOOR,
    RIVALS,
    VERY_WEAK_DBM,
    WEAK_DBM,
    Rules,
)
from radiocov.functions.radio import below_target, coverage_rate, rival_grade, sector_id
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.inventory import (
    COUNTY_KEY,
    county_cell_counts,
    deduplicate_with_counts,
)
from radiocov.schemas import CELL_PERIOD, CELL_REPORT, COUNTY_DAY, COUNTY_RIVALS

COMPETITOR_COLUMNS = tuple(name for name in CELL_REPORT if name.startswith("opponent_"))

_WEAK_THRESHOLDS = (-WEAK_DBM, -VERY_WEAK_DBM)
# Maps the weak-count column suffix of each compared coverage rate to its operator.
_OPERATOR_BY_SUFFIX = {"cmcc": "cmcc"} | {
    f"{rival}_{threshold}": rival for threshold in _WEAK_THRESHOLDS for rival in RIVALS
}
# Grades counted in the county report: the combined grade and one per competitor.
_COUNTED_GRADE_COLUMNS = (
    "opponent_level_113",
    *(f"opponent_level_113_{rival}" for rival in RIVALS),
)


def _project_to_schema(
    df: DataFrame, schema, column_exprs: dict[str, str]
) -> DataFrame:
    return df.select(
        *named_exprs(**{name: column_exprs.get(name, name) for name in schema})
    )


def cell_report(daily_counters: DataFrame, rules: Rules = LEGACY_RULES) -> DataFrame:
    """Build ``eutruncelltdd_upperall_d``: mean RSRP, rates, flags and grades per cell and day.

    A rate is null when its weak count is null, which under the legacy rules includes every cell
    with no weak samples. Flags and competitor grades are never null.
    """
    rates = {
        suffix: coverage_rate(f"rsrp_weak_{suffix}", f"rsrp_count_{count_suffix}")
        for suffix, count_suffix in (
            _OPERATOR_BY_SUFFIX | {"inter_cmcc": "inter_cmcc"}
        ).items()
    }
    own_rate = rates["cmcc"]
    column_exprs = {
        f"rsrp_coverage_rate_{suffix}": rate for suffix, rate in rates.items()
    }
    column_exprs |= {
        "rsrp_avg": "try_divide(rsrp_avg_cmcc, rsrp_count_cmcc)",
        "efct_cell_cmcc": f"IF(rsrp_count_cmcc > {EFFECTIVE_SAMPLE_THRESHOLD}, 1, 0)",
        "weak_cell_cmcc": f"{below_target(own_rate)} IS TRUE",
        "cell_coverage_id": sector_id("eci"),
    }
    for group in (*RIVALS, "inter_cmcc"):
        column_exprs[f"rsrp_avg_{group}"] = (
            f"try_divide(rsrp_avg_{group}_nume, rsrp_count_{group})"
        )
    for rival in RIVALS:
        column_exprs[f"efct_cell_{rival}"] = (
            f"(rsrp_count_{rival} > {EFFECTIVE_SAMPLE_THRESHOLD}) IS TRUE"
        )
        column_exprs[f"opponent_level_113_{rival}"] = rival_grade(
            own_rate, rates[f"{rival}_113"]
        )
    for threshold in _WEAK_THRESHOLDS:
        rival_rates = (rates[f"{rival}_{threshold}"] for rival in RIVALS)
        column_exprs[f"opponent_level_{threshold}"] = rival_grade(
            own_rate, *rival_rates
        )

    first_margin, second_margin = (
        f"({own_rate} - {rates[f'{rival}_113']})" for rival in RIVALS
    )
    # The legacy margin is not a true minimum: it uses the first competitor when both are non-null.
    column_exprs["opponent_coverage_rate_min"] = (
        f"least({first_margin}, {second_margin})"
        if rules.corrected
        else f"IF({first_margin} IS NULL OR {second_margin} IS NULL, {second_margin}, {first_margin})"
    )
    return _project_to_schema(daily_counters, CELL_REPORT, column_exprs)


def compute_cell_kpis(
    daily_counters: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return the cell report without the competitor comparison columns."""
    return cell_report(daily_counters, rules).drop(*COMPETITOR_COLUMNS)


def compute_competitor_grades(
    daily_counters: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return the competitor grades and coverage margin from the cell report."""
    return cell_report(daily_counters, rules).select(*CELL_PERIOD, *COMPETITOR_COLUMNS)


def with_geography(
    cells: DataFrame, inventory: DataFrame, *attributes: str
) -> DataFrame:
    """Enrich cells with their counties and inventory ``attributes``, dropping unmatched cells."""
    return cells.join(deduplicate_with_counts(inventory, *attributes), "eci")


def _weighted_sum(column: str) -> str:
    return f"sum({column} * listings)"


def _count_cells_where(condition: str) -> str:
    return f"sum(IF({condition}, listings, 0))"


def _pooled_rate(suffix: str) -> str:
    return coverage_rate(
        _weighted_sum(f"rsrp_weak_{suffix}"),
        _weighted_sum(f"rsrp_count_{_OPERATOR_BY_SUFFIX[suffix]}"),
    )


def county_coverage(cells: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build ``city_country_m``: own-network coverage and weak outdoor cells per county and day.

    Only inventory rows flagged ``atu_database`` are included. Duplicate rows each count.
    """
    return (
        with_geography(cells, inventory.filter("atu_database"), "cover_type")
        .groupBy(*COUNTY_DAY)
        .agg(
            *named_exprs(
                sum_rsrp_count_cmcc=_weighted_sum("rsrp_count_cmcc"),
                sum_rsrp_weak_cmcc=_weighted_sum("rsrp_weak_cmcc"),
                sum_mro_cell_cmcc="sum(listings)",
                sum_efct_cell_cmcc=_weighted_sum("efct_cell_cmcc"),
                sta_rsrp_coverage_rate_cmcc=_pooled_rate("cmcc"),
                sum_weak_cell=_count_cells_where(
                    f"weak_cell_cmcc AND cover_type = {literal(OUTDOOR)}"
                ),
            )
        )
    )


def aggregate_by_county(cells: DataFrame, inventory: DataFrame) -> DataFrame:
    """Aggregate pooled rates, sample counts and cells trailing a competitor per county and day.

    Only named counties are returned, each joined to its inventory cell count.
    """
    agg_exprs = {"sum_mro_cell_cmcc": "sum(listings)"}
    agg_exprs |= {
        f"sta_rsrp_coverage_rate_{suffix}": _pooled_rate(suffix)
        for suffix in _OPERATOR_BY_SUFFIX
    }
    agg_exprs |= {
        f"{grade}_cell_num": _count_cells_where(f"{grade} > 0")
        for grade in _COUNTED_GRADE_COLUMNS
    }
    agg_exprs |= {
        f"sum_rsrp_count_{name}": _weighted_sum(f"rsrp_count_{name}")
        for name in OPERATORS
    }
    return (
        with_geography(cells, inventory)
        .groupBy(*COUNTY_DAY)
        .agg(*named_exprs(**agg_exprs))
        .join(county_cell_counts(inventory), list(COUNTY_KEY))
    )


def county_rival_report(
    cells: DataFrame, inventory: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Build ``city_country_opponent_m``: a comparison of the three operators per county and day."""
    column_exprs = {
        "cell_base_num_proportion": "sum_mro_cell_cmcc / sum_base_cell_cmcc"
    }
    for threshold in _WEAK_THRESHOLDS:
        margins = {
            rival: f"(sta_rsrp_coverage_rate_cmcc - sta_rsrp_coverage_rate_{rival}_{threshold})"
            for rival in RIVALS
        }
        for rival, margin in margins.items():
            column_exprs[f"dif_sta_rsrp_coverage_rate_cmcc_{rival}_{threshold}"] = (
                margin
            )
        min_margin = f"least({', '.join(margins.values())})"
        # The legacy minimum is null whenever the margin over the last competitor is null.
        column_exprs[f"opponent_coverage_{threshold}_min"] = (
            min_margin
            if rules.corrected
            else f"IF({margins[RIVALS[-1]]} IS NULL, NULL, {min_margin})"
        )
    for grade in _COUNTED_GRADE_COLUMNS:
        column_exprs[f"{grade}_cell_proportion"] = (
            f"{grade}_cell_num / sum_mro_cell_cmcc"
        )
    rival_proportions = (
        column_exprs[f"opponent_level_113_{rival}_cell_proportion"] for rival in RIVALS
    )
    column_exprs["opponent_level_113_cell_proportion_min"] = (
        f"least({', '.join(rival_proportions)})"
    )
    return _project_to_schema(
        aggregate_by_county(cells, inventory), COUNTY_RIVALS, column_exprs
    )
