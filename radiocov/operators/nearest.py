"""Exact nearest-neighbour search between sites, with no distance limit and no cross join.

Each city is indexed by a hierarchy of grids whose tile size halves at every level. At the finest
level where a site still shares its tile, its nearest neighbour is at most one tile diagonal away,
so it lies in the surrounding 5 x 5 tiles. At most four sites per tile search at any given level, so
the number of distance computations is linear in the number of sites, regardless of site density.
"""

from pyspark.sql import DataFrame

from radiocov.functions.sql import named_exprs
from radiocov.operators.geo import explode_offsets
from radiocov.partitioning import join_dimension
from radiocov.sources.scratch import materialize

# Number of times the city's extent is halved: the finest tile is 6 cm for a 1,000 km extent.
_LEVELS = 24
_TILE_KEY = ["city", "level", "tile_x", "tile_y"]
_NEIGHBOUR_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


def filter_located_sites(sites: DataFrame) -> DataFrame:
    """Return the sites whose coordinates are neither null nor NaN."""
    return sites.filter("x + y IS NOT NULL AND NOT isnan(x + y)").select(
        "enbid", "city", "x", "y"
    )


def get_two_lowest_ids(df: DataFrame, id_column: str, *keys: str) -> DataFrame:
    """Return the rows with the two lowest IDs in each group.

    Among co-located candidates, only these two can be the nearest, because ties go to the lowest ID
    and only the query site itself is excluded. Spark applies this limit both before and after the
    shuffle.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {id_column})"
    return df.select("*", *named_exprs(rank=rank)).filter("rank <= 2").drop("rank")


def _explode_tiles(locations: DataFrame) -> DataFrame:
    """Return each location's tile at every level. Level 0 is one tile covering the whole city."""
    extents = locations.groupBy("city").agg(
        *named_exprs(
            west="min(x)",
            south="min(y)",
            side="greatest(max(x) - min(x), max(y) - min(y)) + 1",
        )
    )
    return (
        join_dimension(locations, extents, ["city"], spread_by=["lowest"])
        .selectExpr("*", f"explode(sequence(0, {_LEVELS})) AS level")
        .select(
            *locations.columns,
            "level",
            *named_exprs(
                tile_x="floor((x - west) / side * shiftleft(1, level))",
                tile_y="floor((y - south) / side * shiftleft(1, level))",
            ),
        )
    )


def find_nearest_sites(sites: DataFrame) -> DataFrame:
    """Find each site's ``nearest_enbid`` and ``nearest_m`` in its city; the lowest ID wins ties."""
    sites = filter_located_sites(sites)
    locations = materialize(
        get_two_lowest_ids(sites, "enbid", "city", "x", "y")
        .groupBy("city", "x", "y")
        .agg(*named_exprs(lowest="min(enbid)", second="nullif(max(enbid), min(enbid))"))
    )
    tiles = _explode_tiles(locations)
    # Search one level above the coarsest tile that contains only this location.
    search_levels = (
        tiles.groupBy(*_TILE_KEY)
        .agg(*named_exprs(spots="count(*)", lowest="min(lowest)"))
        .filter("spots = 1")
        .groupBy("lowest")
        .agg(*named_exprs(seek_level="min(level) - 1"))
    )
    query_sites = (
        tiles.join(search_levels, "lowest", "left")
        .filter(f"second IS NULL AND level = coalesce(seek_level, {_LEVELS})")
        .selectExpr(*_TILE_KEY, "lowest AS enbid", "x AS from_x", "y AS from_y")
    )
    grid_matches = (
        explode_offsets(query_sites, _NEIGHBOUR_OFFSETS, "tile_x", "tile_y")
        .join(tiles, _TILE_KEY)
        .filter("lowest != enbid")
        .select("*", *named_exprs(metres=distance("x", "y", "from_x", "from_y")))
        .groupBy("enbid")
        .agg(*named_exprs(nearest="min(struct(metres, lowest))"))
        .selectExpr(
            "enbid", "nearest.lowest AS nearest_enbid", "nearest.metres AS nearest_m"
        )
    )
    shared_locations = locations.filter("second IS NOT NULL")
    colocated_matches = join_dimension(
        sites, shared_locations, ["city", "x", "y"], spread_by=["enbid"]
    ).selectExpr(
        "enbid",
        "IF(enbid = lowest, second, lowest) AS nearest_enbid",
        "0D AS nearest_m",
    )
    return grid_matches.union(colocated_matches)
