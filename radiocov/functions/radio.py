"""SQL expressions for signal levels, operators, overlap, coverage rates and rival grades.

Constants and functions without a column argument reference the sample columns ``ltescrsrp`` and
``neighbours``. They project individual fields from the ``neighbours`` array before processing it,
so that nested column pruning reads only those fields from Parquet.
"""

from radiocov.config import (
    CELLS_PER_STATION,
    RIVAL_LEAD_MARGIN,
    CLOSE_GAP_DB,
    OPERATORS,
    MIN_OVERLAP_NEIGHBOURS,
    RANGE_STEP_M,
    RIVALS,
    RSRP_OFFSET,
    SECTORS_PER_STATION,
    TARGET_RATE,
    WEAK_DBM,
    CarrierPlan,
    Rules,
)
from radiocov.functions.sql import literal, is_in


def dbm(code: str) -> str:
    return f"({code} - {RSRP_OFFSET})"


def range_m(steps: str) -> str:
    return f"({literal(RANGE_STEP_M)} * ({steps}))"


SERVING_DBM = dbm("ltescrsrp")
IS_WEAK = f"({SERVING_DBM} < {WEAK_DBM})"

_RAW_MAX_GSM_RSSI = "array_max(neighbours.gsmncellcarrierrssi)"
MAX_GSM_RSSI = f"IF({_RAW_MAX_GSM_RSSI} >= 0, {_RAW_MAX_GSM_RSSI}, NULL)"
"""The strongest GSM neighbour of a sample. Negative codes are placeholders and do not count."""


def entries(*fields: str) -> str:
    """Project a sample's neighbour entries to the given fields, preserving their order."""
    return f"arrays_zip({', '.join(f'neighbours.{field}' for field in fields)})"


CARRIER_LEVELS = entries("ltencearfcn", "ltencrsrp")


def operator_of(carrier: str, plan: CarrierPlan) -> str:
    """Return the id of the operator that owns a carrier, or null if it is not in the plan."""
    cases = (
        f"WHEN {is_in(carrier, earfcns)} THEN {operator_id}"
        for operator_id, earfcns in enumerate(plan)
    )
    return f"CASE {' '.join(cases)} END"


def operator_levels(plan: CarrierPlan) -> str:
    """Map a sample's neighbour entries to ``(operator, ltencrsrp)`` structs, preserving their order."""
    pairs = (
        f"{carrier}, {operator_id}"
        for operator_id, earfcns in enumerate(plan)
        for carrier in earfcns
    )
    operator_lookup = (
        f"CAST(map({', '.join(pairs)}) AS map<int, int>)[entry.ltencearfcn]"
    )
    return f"transform({CARRIER_LEVELS}, entry -> struct({operator_lookup} AS operator, entry.ltencrsrp))"


def best_level(operator: str, levels_col: str, rules: Rules) -> str:
    """Return an operator's strongest level in dBm from ``levels_col``, built by ``operator_levels``.

    The serving cell is included for our own network. Under the legacy rules, a null level on our
    network makes its result null, and a null rival level discards that rival's earlier entries.
    """
    is_own_network = operator not in RIVALS
    merge_expr = "greatest(best, entry.ltencrsrp)"
    if not rules.corrected:
        null_check = (
            "entry.ltencrsrp IS NULL OR best IS NULL"
            if is_own_network
            else "entry.ltencrsrp IS NULL"
        )
        merge_expr = f"IF({null_check}, NULL, {merge_expr})"
    matches_operator = f"entry.operator = {OPERATORS.index(operator)}"
    initial = "ltescrsrp" if is_own_network else "int(NULL)"
    return dbm(
        f"aggregate({levels_col}, {initial}, (best, entry) -> IF({matches_operator}, {merge_expr}, best))"
    )


def gap_reference_level(rules: Rules) -> str:
    """Return the serving level used for neighbour gaps. The legacy rules treat null as 0 dBm."""
    return SERVING_DBM if rules.corrected else f"coalesce({SERVING_DBM}, 0)"


def is_overlapped(serving_dbm: str) -> str:
    """Check for at least ``MIN_OVERLAP_NEIGHBOURS`` close neighbours by testing the Nth strongest."""
    nth_strongest = (
        f"get(sort_array(neighbours.ltencrsrp, false), {MIN_OVERLAP_NEIGHBOURS - 1})"
    )
    return f"({serving_dbm} - {dbm(nth_strongest)} <= {CLOSE_GAP_DB})"


def count_matching(condition: str, rules: Rules) -> str:
    """Count matching rows. With no matches, the result is null under the legacy rules, otherwise 0."""
    return (
        f"count_if({condition})"
        if rules.corrected
        else f"sum(IF({condition}, 1, NULL))"
    )


def coverage_rate(weak_count: str, sample_count: str) -> str:
    """Return the fraction of non-weak samples, or null if a count is null or there are no samples."""
    return f"(1 - try_divide({weak_count}, {sample_count}))"


def below_target(rate: str) -> str:
    return f"({rate} < {literal(TARGET_RATE)})"


def rival_grade(own_rate: str, *rival_rates: str) -> str:
    """Return 1 if we miss the target and a rival exceeds it, 2 if we exceed it but clearly trail, else 0."""
    best_rival_rate = f"greatest({', '.join(rival_rates)}, NULL)"
    target = literal(TARGET_RATE)
    return f"""CASE
        WHEN {own_rate} < {target} AND {best_rival_rate} > {target} THEN 1
        WHEN {own_rate} > {target} AND {best_rival_rate} - {own_rate} > {literal(RIVAL_LEAD_MARGIN)} THEN 2
        ELSE 0 END"""


def cell_number(eci: str) -> str:
    """Return the number of a cell within its station."""
    return f"CAST({eci} % {CELLS_PER_STATION} AS int)"


def sector_id(eci: str) -> str:
    """Return a cell's sector id. A station's cells in one sector share an azimuth on different carriers."""
    return f"({cell_number(eci)} % {SECTORS_PER_STATION})"
