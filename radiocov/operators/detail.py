"""Transformations for the two detail tables, which store unaggregated raw codes per sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from radiocov.functions.radio import MAX_GSM_RSSI, entries
from radiocov.partitioning import join_dimension
from radiocov.schemas import NEIGHBOUR_DETAIL_COLUMNS, SERVING_COLUMNS

SAMPLE_ID = ("sample_id",)

_CONTEXT_COLUMNS = ("to_date(starttime) AS dw_end_date", "ts", "ue_id", "enbid", "eci")


def prune_neighbour_fields(samples: DataFrame, *fields: str) -> DataFrame:
    """Keep only the given neighbour fields, as Spark does not prune nested fields across a join."""
    return samples.selectExpr(
        "* EXCEPT (neighbours)", f"{entries(*fields)} AS neighbours"
    )


def filter_by_allowlist(samples: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Filter samples or detail rows to allowlisted stations, ignoring duplicate allowlist entries."""
    allowed_ids = allowlist.select("enbid").distinct()
    return join_dimension(
        samples, allowed_ids, ["enbid"], "left_semi", spread_by=["ts", "ue_id"]
    )


def serving_detail(samples: DataFrame, keep: Sequence[str] = SAMPLE_ID) -> DataFrame:
    """Build ``scinfo``: each sample's serving cell codes and strongest GSM neighbour RSSI."""
    return samples.selectExpr(
        *keep, *_CONTEXT_COLUMNS, f"{MAX_GSM_RSSI} AS maxgsmrssi", *SERVING_COLUMNS
    )


def neighbour_detail(samples: DataFrame, keep: Sequence[str] = SAMPLE_ID) -> DataFrame:
    """Build ``ncinfo``: one row per neighbour entry, including empty and duplicate entries."""
    explode_expr = (
        f"posexplode({entries(*NEIGHBOUR_DETAIL_COLUMNS)}) AS (entry_no, entry)"
    )
    return samples.selectExpr("*", explode_expr).selectExpr(
        *keep, "entry_no", *_CONTEXT_COLUMNS, "entry.*"
    )
