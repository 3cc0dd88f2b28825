"""Inter-cell interference analysis: neighbour relations and the overlap graph built from them."""

from pyspark.sql import DataFrame

from radiocov.config import CLOSE_GAP_DB
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.counters import (
    explode_measured_neighbours,
    get_strongest_entries,
)
from radiocov.operators.geo import get_offsets_within_radius, explode_offsets
from radiocov.operators.graph import symmetrise_edges, connected_components, page_rank
from radiocov.operators.inventory import get_cell_channels
from radiocov.operators.nearest import (
    distance,
    get_two_lowest_ids,
    filter_located_sites,
)
from radiocov.partitioning import salted_join
from radiocov.schemas import NEIGHBOUR_ID
from radiocov.sources.scratch import materialize

# Reference signals of two co-channel cells collide if their PCIs are equal modulo this value.
PCI_GROUPS = 3
SEARCH_RADIUS_M = 3000.0

_IS_CLOSE = f"ltescrsrp - ltencrsrp <= {CLOSE_GAP_DB}"


def resolve_neighbours(
    samples: DataFrame,
    inventory: DataFrame,
    sites: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Resolve each neighbour carrier and PCI reported in a cell's samples to an inventory cell.

    Carriers and PCIs are reused across the network, so the nearest matching cell is chosen. The
    join key includes a map tile as wide as the search radius, so each relation joins only the few
    nearby cells with the same PCI, regardless of network size.
    """
    tile_exprs = {
        f"tile_{axis}": f"floor({axis} / {literal(radius_m)})" for axis in "xy"
    }
    site_locations = filter_located_sites(sites).select(
        "enbid", "x", "y", *named_exprs(**tile_exprs)
    )
    cells = (
        inventory.filter("eci IS NOT NULL AND earfcn IS NOT NULL AND pci IS NOT NULL")
        .join(site_locations, "enbid")
        .select(
            *tile_exprs,
            *named_exprs(
                ltencearfcn="earfcn", ltencpci="pci", target="eci", to_x="x", to_y="y"
            ),
        )
        .distinct()
    )
    pruned_cells = get_two_lowest_ids(cells, "target", *NEIGHBOUR_ID, "to_x", "to_y")
    candidates = explode_offsets(
        pruned_cells, get_offsets_within_radius(1.5), *tile_exprs
    )

    relation_key = ["enbid", "eci", *NEIGHBOUR_ID]
    distance_m = distance("x", "y", "to_x", "to_y")
    is_eligible = f"target != eci AND {distance_m} <= {literal(radius_m)}"
    return (
        explode_measured_neighbours(samples, ["enbid", "eci", "ltescrsrp"])
        .filter("ltencearfcn IS NOT NULL AND ltencpci IS NOT NULL")
        .groupBy(*relation_key)
        .agg(*named_exprs(entries="count(*)", close_entries=f"count_if({_IS_CLOSE})"))
        .join(site_locations, "enbid", "left")
        .join(candidates, [*NEIGHBOUR_ID, *tile_exprs], "left")
        .groupBy(*relation_key, "entries", "close_entries")
        .agg(
            *named_exprs(
                best=f"min(IF({is_eligible}, struct({distance_m} AS metres, target), NULL))"
            )
        )
        .selectExpr(
            "* EXCEPT (best)", "best.target AS target_eci", "best.metres AS distance_m"
        )
    )


def build_overlap_edges(relations: DataFrame) -> DataFrame:
    """Build edges from serving cells to overlapping neighbours, weighted by ``close_entries``."""
    return (
        relations.filter("target_eci IS NOT NULL AND close_entries > 0")
        .groupBy(*named_exprs(src="eci", dst="target_eci"))
        .agg(*named_exprs(weight="sum(close_entries)"))
    )


def _count_serving_samples(samples: DataFrame) -> DataFrame:
    return samples.groupBy("eci").agg(*named_exprs(cell_samples="count(ltescrsrp)"))


def pci_mod3_conflicts(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find overlapping co-channel neighbours in the same PCI mod 3 group as the serving cell."""
    return (
        get_strongest_entries(samples, ["eci", "ltescrsrp"], list(NEIGHBOUR_ID))
        .filter(_IS_CLOSE)
        .groupBy("eci", *NEIGHBOUR_ID)
        .agg(*named_exprs(conflict_samples="count(*)"))
        .join(get_cell_channels(inventory), "eci")
        .filter(f"ltencearfcn = earfcn AND pmod(ltencpci - pci, {PCI_GROUPS}) = 0")
        .join(_count_serving_samples(samples), "eci")
        .selectExpr(
            "eci",
            "ltencpci",
            "earfcn",
            "pci",
            "conflict_samples",
            "cell_samples",
            "conflict_samples / cell_samples AS conflict_share",
        )
    )


def overlap_clusters(samples: DataFrame, relations: DataFrame) -> DataFrame:
    """Find connected components of heavily overlapping cells, which must be tuned together.

    Two cells share an edge if either one's ``close_entries`` for the other is at least 20% of its
    sample count.
    """
    strong_edges = (
        build_overlap_edges(relations)
        .join(_count_serving_samples(samples).withColumnRenamed("eci", "src"), "src")
        .filter("weight * 5 >= cell_samples")
    )
    edges = materialize(symmetrise_edges(strong_edges).distinct())
    members = connected_components(edges).selectExpr(
        "node AS eci", "component AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        *named_exprs(cluster_cells="count(*)")
    )
    cells = (
        edges.groupBy(*named_exprs(eci="src"))
        .agg(*named_exprs(links="count(*)"))
        .join(members, "eci")
    )
    key_counts = cluster_sizes.withColumnRenamed("cluster_cells", "count")
    cells_with_size = salted_join(
        cells, cluster_sizes, ["cluster_id"], spread_by=["eci"], counts=key_counts
    )
    return cells_with_size.select(*cells.columns, "cluster_cells")


def interference_rank(relations: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank cells by the direct and indirect interference they cause, using PageRank."""
    return page_rank(build_overlap_edges(relations), iterations).withColumnRenamed(
        "node", "eci"
    )
