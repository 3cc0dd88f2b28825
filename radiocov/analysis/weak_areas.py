"""Grid-based detection of weak coverage areas and selection of candidate sites for new stations."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from radiocov.config import (
    CARRIER_PLAN,
    RIVALS,
    TARGET_RATE,
    WEAK_DBM,
    CarrierPlan,
    Rules,
)
from radiocov.functions.radio import SERVING_DBM, below_target
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.counters import with_best_levels
from radiocov.operators.geo import (
    GRID_KEY,
    get_offsets_within_radius,
    explode_offsets,
    aggregate_by_square,
)
from radiocov.operators.graph import connected_components
from radiocov.partitioning import salted_join, estimate_task_count
from radiocov.sources.scratch import materialize, temporary_scratch

MIN_SQUARE_SAMPLES = 5

# Edges are undirected, so four of the eight neighbour offsets cover every adjacent pair.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]
_TILE_KEYS = ("city", "tile_x", "tile_y")
_TILE_SQUARES = 128
# Keep partitions small: each square takes only a few bytes but costs a Python loop iteration.
_SQUARE_BYTES_PER_TASK = 2 << 20


def grid_rival_gaps(
    located_df: DataFrame, carriers: CarrierPlan = CARRIER_PLAN
) -> DataFrame:
    """Return squares where we miss the coverage target and a rival exceeds it on the same samples."""
    stack_args = ", ".join(f"'{rival}', {rival}_present" for rival in RIVALS)
    return (
        located_df.where("ltescrsrp IS NOT NULL")
        .transform(with_best_levels, present=Rules(carriers, corrected=True))
        .select("*", *named_exprs(own=SERVING_DBM))
        .selectExpr("*", f"stack({len(RIVALS)}, {stack_args}) AS (rival, level)")
        .where("level IS NOT NULL")
        .groupBy(*GRID_KEY, "rival")
        .agg(
            *named_exprs(
                samples="count(*)",
                own_rate=f"count_if(own >= {WEAK_DBM}) / count(*)",
                rival_rate=f"count_if(level >= {WEAK_DBM}) / count(*)",
                mean_lead_db="sum(level - own) / count(*)",
            )
        )
        .where(f"samples >= {MIN_SQUARE_SAMPLES} AND {below_target('own_rate')}")
        .where(f"rival_rate > {literal(TARGET_RATE)}")
    )


def weak_squares(located_df: DataFrame) -> DataFrame:
    """Return squares that meet the minimum sample count and have over 20% weak samples."""
    return (
        aggregate_by_square(located_df)
        .where(f"samples >= {MIN_SQUARE_SAMPLES} AND weak_samples * 5 > samples")
        .where("grid_x IS NOT NULL AND grid_y IS NOT NULL")
        .select(*GRID_KEY, "weak_samples")
    )


def weak_area_clusters(squares_df: DataFrame) -> DataFrame:
    """Cluster adjacent weak squares, including diagonals, into areas keyed by their first square."""
    squares_df = materialize(squares_df).select(
        "*", *named_exprs(node=f"struct({', '.join(GRID_KEY)})")
    )
    edges_df = explode_offsets(
        squares_df.selectExpr(*GRID_KEY, "node AS src"), _FORWARD_NEIGHBOUR_OFFSETS
    ).join(squares_df.selectExpr(*GRID_KEY, "node AS dst"), list(GRID_KEY))
    root_node = "coalesce(component, node)"
    members_df = squares_df.join(connected_components(edges_df), "node", "left").select(
        *GRID_KEY,
        "weak_samples",
        *named_exprs(area_x=f"{root_node}.grid_x", area_y=f"{root_node}.grid_y"),
    )
    area_keys = ["city", "area_x", "area_y"]
    area_aggs = {"area_squares": "count(*)", "area_weak_samples": "sum(weak_samples)"}
    areas_df = members_df.groupBy(*area_keys).agg(*named_exprs(**area_aggs))
    counts_df = areas_df.withColumnRenamed("area_squares", "count")
    joined_df = salted_join(
        members_df, areas_df, area_keys, spread_by=GRID_KEY, counts=counts_df
    )
    return joined_df.select(*GRID_KEY, "area_x", "area_y", *area_aggs)


def _select_sites_within_tiles(squares_df: DataFrame, spacing: int) -> DataFrame:
    """Resolve every square that does not depend on an undecided square in another tile.

    ``chosen`` is null while a square is undecided. Each tile is processed with a read-only halo of
    squares from adjacent tiles.
    """
    neighbour_offsets = [
        offset for offset in get_offsets_within_radius(spacing) if offset != (0, 0)
    ]
    columns = squares_df.columns

    def resolve_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values(
            ["weak_samples", "grid_x", "grid_y"], ascending=[False, True, True]
        )
        visited: dict[tuple[int, int], bool | None] = {}
        for x, y, chosen, in_tile in zip(
            tile_pdf.grid_x, tile_pdf.grid_y, tile_pdf.chosen, tile_pdf.is_own
        ):
            if pd.isna(chosen):
                neighbour_states = {
                    visited.get((x + dx, y + dy), False) for dx, dy in neighbour_offsets
                }
                if True in neighbour_states:
                    chosen = False
                else:
                    chosen = True if in_tile and None not in neighbour_states else None
            visited[x, y] = chosen
        tile_pdf = tile_pdf.assign(
            chosen=pd.array(list(visited.values()), dtype="boolean")
        )
        return tile_pdf.loc[tile_pdf.is_own, columns]

    tile_size = max(_TILE_SQUARES, 2 * spacing)

    def get_tile_index(index: str) -> str:
        return f"floor(({index}) / {tile_size})"

    def explode_tile_indices(index: str) -> str:
        first = get_tile_index(f"{index} - {spacing}")
        last = get_tile_index(f"{index} + {spacing}")
        return f"explode(sequence({first}, {last}))"

    # Shift the tiles by half their size so that the city centre does not fall on a tile corner.
    x, y = (f"{index} + {tile_size // 2}" for index in ("grid_x", "grid_y"))
    return (
        squares_df.select("*", *named_exprs(tile_x=explode_tile_indices(x)))
        .select("*", *named_exprs(tile_y=explode_tile_indices(y)))
        .select(
            "*",
            *named_exprs(
                is_own=f"tile_x = {get_tile_index(x)} AND tile_y = {get_tile_index(y)}"
            ),
        )
        .repartition(
            estimate_task_count(squares_df, _SQUARE_BYTES_PER_TASK), *_TILE_KEYS
        )
        .groupBy(*_TILE_KEYS)
        .applyInPandas(resolve_tile, squares_df.schema)
    )


def new_site_candidates(squares_df: DataFrame, spacing: int = 3) -> DataFrame:
    """Select candidate sites for new stations and count the weak squares and samples near each.

    The result is identical to a sequential greedy pass over the squares by descending weak sample
    count, selecting each one that is more than ``spacing`` squares from all earlier selections.
    Fixed-size tiles are processed in parallel, iterating until all cross-tile dependencies resolve.
    """
    with temporary_scratch(squares_df.sparkSession) as scratch:
        checkpoint = partial(
            scratch.keep_and_measure, undecided="count_if(chosen IS NULL)"
        )
        squares_df, metrics = checkpoint(
            squares_df.selectExpr("*", "boolean(NULL) AS chosen")
        )
        while metrics["undecided"]:
            squares_df, metrics = checkpoint(
                _select_sites_within_tiles(squares_df, spacing)
            )
        candidates_df = squares_df.where("chosen").selectExpr(
            *GRID_KEY, f"struct({', '.join(GRID_KEY)}, weak_samples) AS candidate"
        )
        return materialize(
            explode_offsets(candidates_df, get_offsets_within_radius(spacing))
            .join(squares_df, list(GRID_KEY))
            .groupBy("candidate")
            .agg(
                *named_exprs(
                    near_squares="count(*)", near_weak_samples="sum(weak_samples)"
                )
            )
            .select("candidate.*", "near_squares", "near_weak_samples")
        )
