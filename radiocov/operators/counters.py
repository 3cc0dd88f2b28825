"""Aggregations for the five counter tables, which summarise measurements per cell and report.

Each aggregation takes samples and the key columns of their source ``document``. Per-sample logic
is evaluated within the row, so the only shuffle carries partial aggregates and high-traffic cells
do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from radiocov.config import (
    CARRIER_PLAN,
    CLOSE_GAP_DB,
    LEGACY_RULES,
    OPERATORS,
    RIVALS,
    VERY_WEAK_DBM,
    WEAK_DBM,
    CarrierPlan,
    Rules,
)
from radiocov.functions.carrier_sets import serialize_carrier_set
from radiocov.functions.radio import (
    IS_WEAK,
    SERVING_DBM,
    best_level,
    dbm,
    entries,
    gap_reference_level,
    is_overlapped,
    operator_levels,
    operator_of,
    count_matching,
)
from radiocov.functions.sql import named_exprs
from radiocov.schemas import (
    CARRIER_MEASURES,
    CELL_PERIOD,
    NEIGHBOUR_ID,
    NEIGHBOUR_OPERATOR_MEASURES,
    OPERATOR_MEASURES,
)

DOC_ID = ("doc_id",)

_EXPLODE_NEIGHBOURS = f"inline({entries(*NEIGHBOUR_ID, 'ltencrsrp')})"


def _with_date(counters: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = counters.columns[len(keys) :]
    return counters.selectExpr(*keys, "to_date(starttime) AS dw_end_date", *measures)


def serving_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``sccounter``: covered ("valid"), weak ("invalid") and overlapped samples per cell."""
    keys = [*document, *CELL_PERIOD]
    counters = samples.groupBy(*keys).agg(
        *named_exprs(
            sc_rsrp_valid_counter=count_matching(f"NOT {IS_WEAK}", rules),
            sc_rsrp_counter="count(*)",
            sc_rsrp_numerator=f"sum({SERVING_DBM})",
            sc_overlapcoverage_counter=count_matching(
                is_overlapped(gap_reference_level(rules)), rules
            ),
            sc_rsrp_invalid_counter=count_matching(IS_WEAK, rules),
        )
    )
    return _with_date(counters, keys)


def neighbour_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``nccounter``: per-neighbour counts within 3, 6, 10 and 12 dB of the serving cell."""
    keys = [*document, *CELL_PERIOD, *NEIGHBOUR_ID]
    level = dbm("ltencrsrp")
    gap = f"(serving - {level})"
    counters = (
        samples.selectExpr(
            "*", f"{gap_reference_level(rules)} AS serving", _EXPLODE_NEIGHBOURS
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                nc_rsrp_numerator=f"sum({level})",
                nc_rsrp_counter="count(*)",
                nc_rsrpdiff_numerator=f"sum({gap})",
                nc_rsrp_diff3_counter=count_matching(f"{gap} <= 3", rules),
                nc_rsrp_diff6_counter=count_matching(f"{gap} <= 6", rules),
                nc_rsrp_diff12_counter=count_matching(f"{gap} <= 12", rules),
                nc_rsrp_diff6_valid_counter=count_matching(
                    f"{gap} <= {CLOSE_GAP_DB} AND serving > {WEAK_DBM}", rules
                ),
                nc_rsrp_diff10_counter=count_matching(f"{gap} <= 10", rules),
            )
        )
    )
    return _with_date(counters, keys)


def with_best_levels(samples: DataFrame, **rules_by_suffix: Rules) -> DataFrame:
    """Add ``own_<suffix>``, ``chun_<suffix>`` and ``chte_<suffix>`` for each given set of rules."""
    best_exprs = {
        f"{label}_{suffix}": best_level(operator, f"heard_{suffix}", rules)
        for suffix, rules in rules_by_suffix.items()
        for label, operator in zip(("own", *RIVALS), OPERATORS, strict=True)
    }
    level_exprs = {
        f"heard_{suffix}": operator_levels(rules.carriers)
        for suffix, rules in rules_by_suffix.items()
    }
    return (
        samples.select("*", *named_exprs(**level_exprs))
        .select("*", *named_exprs(**best_exprs))
        .drop(*level_exprs)
    )


def get_best_level_per_operator(
    samples: DataFrame, carriers: CarrierPlan = CARRIER_PLAN
) -> DataFrame:
    """Return each sample's best level per operator: legacy (``_best``) and corrected (``_present``)."""
    return (
        samples.select("sample_id", "ltescrsrp", "neighbours")
        .transform(
            with_best_levels,
            best=Rules(carriers),
            present=Rules(carriers, corrected=True),
        )
        .drop("ltescrsrp", "neighbours")
    )


def _operator_measures(rules: Rules) -> list[Column]:
    is_own_strongest = " AND ".join(
        f"own_best > {competitor}_best" for competitor in RIVALS
    )
    measures = {
        "rsrp_avg_cmcc": f"sum({SERVING_DBM})",
        "rsrp_count_cmcc": count_matching("ltescrsrp IS NOT NULL", rules),
        "rsrp_weak_cmcc": count_matching(IS_WEAK, rules),
        "rsrp_avg_inter_cmcc_nume": f"sum(IF({is_own_strongest}, own_best, NULL))",
        "rsrp_count_inter_cmcc": count_matching(is_own_strongest, rules),
        "rsrp_weak_inter_cmcc": count_matching(
            f"{is_own_strongest} AND own_best < {WEAK_DBM}", rules
        ),
    }
    for competitor in RIVALS:
        measures[f"rsrp_avg_{competitor}_nume"] = f"sum({competitor}_best)"
        measures[f"rsrp_count_{competitor}"] = count_matching(
            f"{competitor}_best IS NOT NULL", rules
        )
        for threshold in (WEAK_DBM, VERY_WEAK_DBM):
            measures[f"rsrp_weak_{competitor}_{-threshold}"] = count_matching(
                f"{competitor}_best < {threshold}", rules
            )
    ordered_measures = {name: measures[name] for name in OPERATOR_MEASURES}
    return named_exprs(**ordered_measures, rsrp_maxavg_cmcc="sum(own_best)")


def operator_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute the ``cmpcounter`` measures: level sums, counts and weak counts per cell and operator.

    The ``inter`` measures cover samples where the home network is stronger than both competitors.
    """
    grouped = with_best_levels(samples, best=rules).groupBy(*document, *CELL_PERIOD)
    return grouped.agg(*_operator_measures(rules))


def carrier_sets(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``arfcn_str``: each cell's distinct neighbour carriers, grouped by operator, as JSON.

    Carriers are collected into a set, so its size does not depend on the number of samples.
    """
    keys = [*document, *CELL_PERIOD]
    return (
        samples.selectExpr(
            *keys, "posexplode_outer(neighbours.ltencearfcn) AS (entry_no, carrier)"
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                carriers="collect_set(carrier)",
                unnamed="count(entry_no) > count(carrier)",
            )
        )
        .select(
            *keys,
            *named_exprs(
                arfcn_str=serialize_carrier_set("carriers", "unnamed", rules.carriers)
            ),
        )
    )


def comparison_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``cmpcounter``: operator counters and carrier sets in a single aggregation.

    This collects the distinct per-sample carrier sets, which have low cardinality within a cell.
    """
    sample_carriers = named_exprs(
        carriers="sort_array(array_distinct(neighbours.ltencearfcn))"
    )
    merged_carriers = named_exprs(
        carriers="array_distinct(flatten(collect_set(carriers)))"
    )
    non_null_carriers = "array_compact(carriers)"
    carriers_json = serialize_carrier_set(
        non_null_carriers, f"size({non_null_carriers}) < size(carriers)", rules.carriers
    )
    return (
        with_best_levels(samples.select("*", *sample_carriers), best=rules)
        .groupBy(*document, *CELL_PERIOD)
        .agg(*_operator_measures(rules), *merged_carriers)
        .selectExpr("* EXCEPT (carriers)", f"{carriers_json} AS arfcn_str")
    )


def _level_aggregates(level: str, aliases: Sequence[str], rules: Rules) -> list[Column]:
    agg_exprs = (
        "count(*)",
        f"sum({level})",
        count_matching(f"{level} < {WEAK_DBM}", rules),
        count_matching(f"{level} < {VERY_WEAK_DBM}", rules),
    )
    return named_exprs(**dict(zip(aliases, agg_exprs, strict=True)))


def with_operator(
    rows: DataFrame, carrier: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Add ``nc_operator``, the operator that owns the carrier in the given column."""
    return rows.select(
        "*", *named_exprs(nc_operator=operator_of(carrier, rules.carriers))
    )


def explode_measured_neighbours(samples: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per neighbour entry where both serving and neighbour levels are non-null."""
    return (
        samples.filter("ltescrsrp IS NOT NULL")
        .selectExpr(*keep, _EXPLODE_NEIGHBOURS)
        .filter("ltencrsrp IS NOT NULL")
    )


def neighbour_operator_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``nccmpcounter``: each neighbour's level sum, weak counts and operator."""
    keys = [*document, *CELL_PERIOD]
    return (
        explode_measured_neighbours(samples, keys)
        .groupBy(*keys, *NEIGHBOUR_ID)
        .agg(*_level_aggregates(dbm("ltencrsrp"), NEIGHBOUR_OPERATOR_MEASURES, rules))
        .transform(with_operator, "ltencearfcn", rules)
    )


def get_strongest_entries(
    samples: DataFrame, keep: Sequence[str], key_fields: Sequence[str]
) -> DataFrame:
    """Return the strongest neighbour entry per ``key_fields`` in each sample with a serving level."""
    # Sort descending so that the first entry for each key is the strongest.
    sorted_entries = f"sort_array({entries(*key_fields, 'ltencrsrp')}, false)"
    matches_previous = " AND ".join(
        f"get(ranked, place - 1).{name} <=> entry.{name}" for name in key_fields
    )
    return (
        samples.filter("ltescrsrp IS NOT NULL")
        .select(*keep, *named_exprs(ranked=sorted_entries))
        .selectExpr("*", "posexplode_outer(ranked) AS (place, entry)")
        .filter(
            f"entry.ltencrsrp IS NOT NULL AND NOT (place > 0 AND {matches_previous})"
        )
        .select(*keep, "entry.*")
    )


def get_strongest_per_carrier(samples: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the strongest ``level`` in dBm per carrier (``freq``) in each sample with a serving level."""
    strongest = get_strongest_entries(samples, keep, ["ltencearfcn"])
    return strongest.select(
        *keep, *named_exprs(freq="ltencearfcn", level=dbm("ltencrsrp"))
    )


def carrier_counters(
    samples: DataFrame, rules: Rules = LEGACY_RULES, document: Sequence[str] = DOC_ID
) -> DataFrame:
    """Build ``freqcounter``: totals of each sample's strongest neighbour per cell and carrier."""
    keys = [*document, *CELL_PERIOD]
    return (
        get_strongest_per_carrier(samples, keys)
        .groupBy(*keys, "freq")
        .agg(*_level_aggregates("level", CARRIER_MEASURES, rules))
        .transform(with_operator, "freq", rules)
    )
