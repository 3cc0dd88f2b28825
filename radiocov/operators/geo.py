"""Sample geolocation from site position, timing advance and angle of arrival.

Coordinates are planar metres, x east and y north; bearings run clockwise from north.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from radiocov.config import LEGACY_RULES, GRID_SIZE_M, Rules
from radiocov.functions.radio import (
    IS_WEAK,
    SERVING_DBM,
    cell_number,
    coverage_rate,
    range_m,
)
from radiocov.functions.sql import literal, named_exprs, sum_columns
from radiocov.partitioning import join_dimension

GRID_KEY = ("city", "grid_x", "grid_y")

HAS_SITE = "site_x IS NOT NULL AND site_y IS NOT NULL"
IS_LOCATABLE = f"{HAS_SITE} AND ltesctadv IS NOT NULL AND ltescaoa IS NOT NULL"


def with_site(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the station's city, position and grid origin, and the cell's ``offset_deg`` (default 0)."""
    geometry = sites.select(
        "enbid",
        "city",
        "origin_x",
        "origin_y",
        *named_exprs(
            site_x="x",
            site_y="y",
            sector_cells="sectors.ci",
            offsets="sectors.offset_deg",
        ),
    )
    sector_index = f"int(array_position(sector_cells, {cell_number('eci')})) - 1"
    return (
        join_dimension(samples, geometry, ["enbid"], "left", spread_by=["sample_id"])
        .select(
            "*", *named_exprs(offset_deg=f"coalesce(get(offsets, {sector_index}), 0)")
        )
        .drop("sector_cells", "offsets")
    )


def _position_exprs(range_shift: str = "0", bearing_shift: str = "0") -> dict[str, str]:
    distance = range_m(f"ltesctadv + {range_shift}")
    bearing = f"radians(ltescaoa / 2 + offset_deg + {bearing_shift})"
    return {
        "x": f"IF({HAS_SITE}, site_x + {distance} * sin({bearing}), NULL)",
        "y": f"IF({HAS_SITE}, site_y + {distance} * cos({bearing}), NULL)",
    }


def _grid_index(axis: str, rules: Rules, grid_size_m: float) -> str:
    raw_index = f"({axis} - origin_{axis}) / {literal(grid_size_m)}"
    return f"try_cast({f'floor({raw_index})' if rules.corrected else raw_index} AS int)"


def with_position(
    samples: DataFrame,
    sites: DataFrame,
    rules: Rules = LEGACY_RULES,
    grid_size_m: float = GRID_SIZE_M,
) -> DataFrame:
    """Add each sample's ``x``, ``y``, ``grid_x`` and ``grid_y``, or nulls if it cannot be located.

    The legacy grid truncates toward zero, so square 0 is twice as wide as the others.
    """
    indices = {f"grid_{axis}": _grid_index(axis, rules, grid_size_m) for axis in "xy"}
    return (
        with_site(samples, sites)
        .select("*", *named_exprs(**_position_exprs()))
        .select("*", *named_exprs(**indices))
    )


def get_located_samples(
    samples: DataFrame, sites: DataFrame, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return the samples that can be located, with their positions."""
    return with_position(samples, sites, rules).filter(IS_LOCATABLE)


def with_dithered_position(
    samples: DataFrame, sites: DataFrame, seed: int = 0
) -> DataFrame:
    """Dither positions within their range and angle quantisation steps.

    This removes ring and spoke artefacts from maps. The noise is a hash of the sample ID, so
    positions are deterministic across reruns and task retries.
    """

    def noise_expr(salt: str, width: float) -> str:
        return f"xxhash64(sample_id, '{salt}', {int(seed)}L) / pow(2, 64) * {literal(width)}"

    shifts = {
        "range_shift": noise_expr("range", 1.0),
        "bearing_shift": noise_expr("bearing", 0.5),
    }
    return (
        with_site(samples, sites)
        .filter(IS_LOCATABLE)
        .select("*", *named_exprs(**shifts))
        .select("sample_id", *shifts, *named_exprs(**_position_exprs(*shifts)))
    )


def aggregate_by_square(
    located_samples: DataFrame, *keys: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Compute the sample count, weak count and ``level_sum`` per grid square and ``keys``.

    Samples without a serving level are excluded.
    """
    return (
        located_samples.filter("ltescrsrp IS NOT NULL")
        .groupBy(*GRID_KEY, *keys)
        .agg(
            *named_exprs(
                samples="count(*)",
                weak_samples=f"count_if({IS_WEAK})",
                level_sum=f"sum({SERVING_DBM})",
            ),
            *sum_columns(summed),
        )
    )


def grid_coverage(located_samples: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Build the home network's coverage map, with each square's dominant cell and ``summed`` totals."""
    return (
        aggregate_by_square(located_samples, "eci", summed=summed)
        .groupBy(*GRID_KEY)
        .agg(
            *named_exprs(
                samples="sum(samples)",
                weak_samples="sum(weak_samples)",
                mean_dbm="sum(level_sum) / sum(samples)",
                coverage_rate=coverage_rate("sum(weak_samples)", "sum(samples)"),
                cells="count(*)",
                main_eci="min_by(eci, struct(-samples, eci))",
            ),
            *sum_columns(summed),
        )
    )


def get_offsets_within_radius(radius: float) -> list[tuple[int, int]]:
    """Return all grid offsets within a Euclidean distance of ``radius``, including (0, 0)."""
    deltas = range(-int(radius), int(radius) + 1)
    return [
        (dx, dy)
        for dx in deltas
        for dy in deltas
        if dx * dx + dy * dy <= radius * radius
    ]


def explode_offsets(
    df: DataFrame,
    offsets: list[tuple[int, int]],
    x_column: str = "grid_x",
    y_column: str = "grid_y",
) -> DataFrame:
    """Replicate each row per offset, shifting its indices and adding the offset as ``dx`` and ``dy``.

    Joining or grouping on the shifted indices finds a square's neighbours without a cross join.
    """
    offset_structs = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    return df.selectExpr("*", f"inline(array({offset_structs}))").selectExpr(
        f"* EXCEPT ({x_column}, {y_column})",
        f"{x_column} + dx AS {x_column}",
        f"{y_column} + dy AS {y_column}",
    )
