"""Detect faults that parameter tuning or antenna adjustment can fix without new infrastructure."""

from pyspark.sql import DataFrame

from radiocov.config import CARRIER_PLAN, WEAK_DBM, CarrierPlan
from radiocov.functions.radio import IS_WEAK, SERVING_DBM, dbm, entries
from radiocov.functions.sql import named_exprs, is_in, record
from radiocov.functions.times import seconds_between
from radiocov.schemas import NEIGHBOUR_ID

_EPOCH_SECOND = f"""floor({seconds_between("TIMESTAMP_NTZ '1970-01-01'", "ts")})"""
_TIME_BUCKET_SECONDS = 3600


def cell_changes(samples: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Count handovers and ping-pong handovers between each pair of cells within a station.

    A handover is two consecutive samples of a connection in different cells, at most
    ``within_seconds`` apart. It is a ping-pong if it reverses the immediately preceding handover.

    Redelivered samples are deduplicated. Samples are ordered by timestamp and then by id within
    hourly buckets, so no task has to sort an entire connection. Each bucket also gets a copy of the
    preceding ``2 * within_seconds`` seconds of samples as lookback.
    """
    last_bucket = (
        f"floor(({_EPOCH_SECOND} + {2 * within_seconds}) / {_TIME_BUCKET_SECONDS})"
    )
    sample_bucket = f"floor({_EPOCH_SECOND} / {_TIME_BUCKET_SECONDS})"
    window = "OVER (PARTITION BY enbid, ue_id, stretch ORDER BY ts, sample_id)"
    is_within_gap = f"ts <= lag(ts) {window} + INTERVAL {within_seconds} SECONDS"
    return (
        samples.filter("ue_id IS NOT NULL")
        .groupBy("enbid", "ue_id", "ts", *named_exprs(to_eci="eci"))
        .agg(*named_exprs(sample_id="min(sample_id)"))
        .selectExpr(
            "*",
            f"explode(sequence(bigint({sample_bucket}), bigint({last_bucket}))) AS stretch",
        )
        .select(
            "*",
            *named_exprs(from_eci=f"IF({is_within_gap}, lag(to_eci) {window}, NULL)"),
        )
        .select("*", *named_exprs(came_from=f"lag(from_eci) {window}"))
        .filter(f"stretch = {sample_bucket} AND from_eci != to_eci")
        .groupBy("enbid", "from_eci", "to_eci")
        .agg(
            *named_exprs(changes="count(*)", ping_pongs="count_if(came_from = to_eci)")
        )
    )


def missed_handovers(
    samples: DataFrame, carriers: CarrierPlan = CARRIER_PLAN, margin_db: int = 3
) -> DataFrame:
    """Count each cell's weak samples that a handover to a CMCC neighbour would have covered.

    The neighbour must be at least ``margin_db`` stronger than the serving cell. The ``main_``
    columns identify the most frequent handover target.
    """
    is_candidate = f"""{is_in("entry.ltencearfcn", carriers.cmcc)}
        AND {dbm("entry.ltencrsrp")} >= greatest({WEAK_DBM}, {SERVING_DBM} + {margin_db})"""
    candidates = (
        f"filter({entries('ltencrsrp', *NEIGHBOUR_ID)}, entry -> {is_candidate})"
    )
    gain_db = "best.ltencrsrp - ltescrsrp"
    sort_key = record(rescued="-avoidable", carrier="carrier", pci="pci")
    return (
        samples.filter(IS_WEAK)
        .select("eci", "ltescrsrp", *named_exprs(best=f"array_max({candidates})"))
        .groupBy("eci", *named_exprs(carrier="best.ltencearfcn", pci="best.ltencpci"))
        .agg(
            *named_exprs(
                weak="count(*)", avoidable="count(best)", gain=f"sum({gain_db})"
            )
        )
        .groupBy("eci")
        .agg(
            *named_exprs(
                weak_samples="sum(weak)",
                avoidable_samples="sum(avoidable)",
                mean_gain_db="try_divide(sum(gain), sum(avoidable))",
                main_earfcn=f"min({sort_key}).carrier",
                main_pci=f"min({sort_key}).pci",
            )
        )
    )


def antenna_bearing_audit(
    samples: DataFrame, min_samples: int = 30, tolerance_deg: float = 30
) -> DataFrame:
    """Estimate the direction of each cell's traffic relative to its antenna from angles of arrival.

    ``deviation_deg`` is the circular mean of the angles, measured clockwise. ``focus`` is the mean
    resultant length, from 0 (fully dispersed) to 1 (a single direction). Concentrated traffic far
    off axis suggests a misaligned antenna or crossed feeders. Cells with fewer than ``min_samples``
    angles are flagged as ``low_evidence``.
    """
    mean_sin, mean_cos = (
        f"avg({function}(radians(ltescaoa / 2)))" for function in ("sin", "cos")
    )
    finding = f"""CASE WHEN samples = 0 THEN 'unknown' WHEN focus < 0.5 THEN 'diffuse'
                       WHEN abs(deviation_deg) > {tolerance_deg} THEN 'off_axis' ELSE 'ok' END"""
    return (
        samples.groupBy("eci")
        .agg(
            *named_exprs(
                samples="count(ltescaoa)",
                deviation_deg=f"degrees(atan2({mean_sin}, {mean_cos}))",
                focus=f"hypot({mean_sin}, {mean_cos})",
            )
        )
        .select(
            "*", *named_exprs(finding=finding, low_evidence=f"samples < {min_samples}")
        )
    )
