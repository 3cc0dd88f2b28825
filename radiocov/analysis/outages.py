"""Single-station outage simulation: coverage loss and backup cells."""

from pyspark.sql import DataFrame

from radiocov.config import WEAK_DBM
from radiocov.functions.radio import IS_WEAK, dbm, entries
from radiocov.functions.sql import named_exprs, record
from radiocov.partitioning import join_dimension
from radiocov.schemas import NEIGHBOUR_ID
from radiocov.sources.scratch import materialize


def station_outage_impact(
    samples: DataFrame, relations: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count the samples that would lose coverage if a station failed, and find its main backup cell.

    ``relations`` is the output of ``resolve_neighbours``. A covered sample fails over to the
    strongest cell on another site measured at ``WEAK_DBM`` or above. Each cell's relations are
    joined to its samples as a single map column, bounded in size by the number of carriers and
    PCIs, so the backup is selected within each row. The impact columns are null for stations with
    no known location.
    """
    backup_lookup = materialize(
        relations.filter("distance_m > 0")
        .groupBy("enbid", "eci")
        .agg(
            *named_exprs(
                targets=f"""map_from_entries(
                    collect_list(struct(struct({", ".join(NEIGHBOUR_ID)}), target_eci)))"""
            )
        )
    )
    target_eci = (
        f"targets[{record(**{name: f'entry.{name}' for name in NEIGHBOUR_ID})}]"
    )
    candidates = f"""transform(filter(heard, entry -> {dbm("entry.ltencrsrp")} >= {WEAK_DBM}),
                            entry -> {record(weakness="-entry.ltencrsrp", eci=target_eci)})"""
    backup_eci = (
        f"array_min(filter({candidates}, option -> option.eci IS NOT NULL)).eci"
    )
    measurements = samples.select(
        "sample_id",
        "enbid",
        "eci",
        *named_exprs(
            is_covered=f"NOT {IS_WEAK}", heard=entries(*NEIGHBOUR_ID, "ltencrsrp")
        ),
    )
    station_totals = (
        join_dimension(
            measurements,
            backup_lookup,
            ["enbid", "eci"],
            "left",
            spread_by=["sample_id"],
        )
        .groupBy("enbid", *named_exprs(backup=f"IF(is_covered, {backup_eci}, NULL)"))
        .agg(*named_exprs(covered="count_if(is_covered)"))
        .groupBy("enbid")
        .agg(
            *named_exprs(
                covered_samples="sum(covered)",
                lost="sum(IF(backup IS NULL, covered, 0))",
                main="min(IF(backup IS NULL, NULL, struct(-covered AS shortfall, backup)))",
            )
        )
    )
    impact_exprs = {
        "lost_samples": "lost",
        "lost_share": "try_divide(lost, covered_samples)",
        "backup_eci": "main.backup",
        "backup_samples": "coalesce(-main.shortfall, 0)",
    }
    impact_if_located = {
        name: f"IF(x + y IS NULL, NULL, {expr})" for name, expr in impact_exprs.items()
    }
    return station_totals.join(sites, "enbid", "left").select(
        "enbid", "covered_samples", *named_exprs(**impact_if_located)
    )
