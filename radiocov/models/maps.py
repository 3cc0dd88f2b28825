"""Coverage map interpolation for unmeasured grid squares, and competitor site estimation."""

from pyspark.sql import DataFrame

from radiocov.config import CARRIER_PLAN, OPERATORS, CarrierPlan
from radiocov.functions.radio import dbm, entries, operator_of
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.geo import GRID_KEY, get_offsets_within_radius, explode_offsets
from radiocov.schemas import NEIGHBOUR_ID
from radiocov.sources.scratch import materialize

# Sample count at which a grid square gets half the maximum weight.
_HALF_WEIGHT_SAMPLES = 3
# Estimated columns and the number of decimal places each is rounded to.
_ESTIMATE_DECIMALS = {"estimated_dbm": 4, "estimated_coverage_rate": 6}


def fill_coverage_map(measured: DataFrame, radius: float = 3) -> DataFrame:
    """Interpolate the signal level of empty grid squares near or enclosed by measured squares.

    ``measured`` is the output of ``aggregate_by_square``. Within ``radius`` squares, the estimate
    is the mean of the surrounding measured squares, weighted by inverse cubed distance and by a
    sample count factor. ``source_squares``, ``nearest_squares`` and ``spread_db`` indicate its
    reliability. The interior of a larger gap is interpolated from its boundary and flagged as
    ``low_evidence``.
    """
    measured = materialize(measured.filter("grid_x IS NOT NULL AND grid_y IS NOT NULL"))
    nearby = materialize(_interpolate_nearby_squares(measured, radius))
    observed = measured.selectExpr(
        *GRID_KEY, "level_sum / samples", "1 - weak_samples / samples"
    )
    enclosed = _interpolate_enclosed_squares(
        nearby.select(*GRID_KEY, *_ESTIMATE_DECIMALS).union(observed)
    )
    filled = nearby.unionByName(enclosed, allowMissingColumns=True)
    return filled.select("*", *named_exprs(low_evidence="source_squares = 0"))


def _interpolate_enclosed_squares(known_squares: DataFrame) -> DataFrame:
    """Interpolate squares that lie between known squares in both their row and their column.

    Each estimate is the inverse-distance-weighted mean of the four bounding squares.
    """

    def explode_gaps(axis: str, cross_axis: str) -> DataFrame:
        boundary = f"struct({axis} AS at, {', '.join(_ESTIMATE_DECIMALS)})"
        next_boundary = (
            f"lead({boundary}) OVER (PARTITION BY city, {cross_axis} ORDER BY {axis})"
        )
        return (
            known_squares.select(
                "city", cross_axis, *named_exprs(before=boundary, after=next_boundary)
            )
            .filter("after.at - before.at > 1")
            .selectExpr(
                "*", f"explode(sequence(before.at + 1, after.at - 1)) AS {axis}"
            )
            .selectExpr(*GRID_KEY, "inline(array(before, after))")
            .select("*", *named_exprs(weight=f"1 / abs(at - {axis})"))
        )

    weighted_means = {
        name: f"round(sum(weight * {name}) / sum(weight), {decimals})"
        for name, decimals in _ESTIMATE_DECIMALS.items()
    }
    return (
        explode_gaps("grid_x", "grid_y")
        .union(explode_gaps("grid_y", "grid_x"))
        .groupBy(*GRID_KEY)
        .agg(*named_exprs(**weighted_means, sides="count(*)"))
        .filter("sides = 4")
        .select(
            *GRID_KEY,
            *_ESTIMATE_DECIMALS,
            *named_exprs(source_squares="0L", source_samples="0L"),
        )
    )


def _interpolate_nearby_squares(measured: DataFrame, radius: float) -> DataFrame:
    weight = f"try_divide(samples / (samples + {_HALF_WEIGHT_SAMPLES}), pow(apart, 3))"

    def weighted_mean(expr: str) -> str:
        return f"sum(weight * {expr}) / sum(weight)"

    variance = f"{weighted_mean('level * level')} - pow({weighted_mean('level')}, 2)"
    return (
        explode_offsets(measured, get_offsets_within_radius(radius))
        .selectExpr("*", "hypot(dx, dy) AS apart", "level_sum / samples AS level")
        .select("*", *named_exprs(weight=weight))
        .groupBy(*GRID_KEY)
        .agg(
            *named_exprs(
                estimated_dbm=f"round({weighted_mean('level')}, 4)",
                estimated_coverage_rate=f"round(1 - {weighted_mean('weak_samples / samples')}, 6)",
                spread_db=f"round(sqrt(greatest({variance}, 0)), 2)",
                source_squares="count(*)",
                source_samples="sum(samples)",
                nearest_squares="min(apart)",
            )
        )
        .filter("nearest_squares > 0")
    )


def estimate_competitor_sites(
    located_samples: DataFrame,
    carriers: CarrierPlan = CARRIER_PLAN,
    tile_size_m: float = 1000.0,
    min_observations: int = 5,
) -> DataFrame:
    """Estimate competitor cell locations from the position and signal level of their observations.

    Competitors reuse carriers and PCIs, so one pair may identify several cells. Observations are
    aggregated into tiles, and each tile whose weight is the maximum of its 3x3 neighbourhood yields
    one cell, located at the amplitude-weighted centroid of the observations in those nine tiles.
    ``spread_m`` is their weighted RMS distance from the centroid, an approximate uncertainty
    radius. The estimate is biased if a cell is observed from only one side. Cells with fewer than
    ``min_observations`` are flagged as ``low_evidence``.
    """
    cell_keys = ["city", "rival", *NEIGHBOUR_ID]
    tile_exprs = {
        f"tile_{axis}": f"floor({axis} / {literal(tile_size_m)})" for axis in "xy"
    }
    operator_names = ", ".join(map(literal, OPERATORS))
    tiles = (
        located_samples.selectExpr(
            "*", f"inline({entries(*NEIGHBOUR_ID, 'ltencrsrp')})"
        )
        .select("*", *named_exprs(operator=operator_of("ltencearfcn", carriers)))
        .filter("operator > 0 AND ltencpci IS NOT NULL AND ltencrsrp IS NOT NULL")
        .selectExpr("*", "pow(10, ltencrsrp / 20) AS amplitude")
        .groupBy(
            "city",
            *NEIGHBOUR_ID,
            *named_exprs(rival=f"array({operator_names})[operator]", **tile_exprs),
        )
        .agg(
            *named_exprs(
                weight="sum(amplitude)",
                sum_x="sum(amplitude * x)",
                sum_y="sum(amplitude * y)",
                sum_squares="sum(amplitude * (x * x + y * y))",
                sightings="count(*)",
                strongest_dbm=dbm("max(ltencrsrp)"),
            )
        )
    )
    centroid_x = "sum(sum_x) / sum(weight)"
    centroid_y = "sum(sum_y) / sum(weight)"
    variance = (
        f"sum(sum_squares) / sum(weight) - pow({centroid_x}, 2) - pow({centroid_y}, 2)"
    )
    return (
        explode_offsets(tiles, get_offsets_within_radius(1.5), *tile_exprs)
        .groupBy(*cell_keys, *tile_exprs)
        .agg(
            *named_exprs(
                x=f"round({centroid_x}, 1)",
                y=f"round({centroid_y}, 1)",
                spread_m=f"round(sqrt(greatest({variance}, 0)))",
                sightings="sum(sightings)",
                strongest_dbm="max(strongest_dbm)",
                is_peak="max_by(dx = 0 AND dy = 0, struct(round(weight, 3), dx, dy))",
            )
        )
        .filter("is_peak")
        .select("*", *named_exprs(low_evidence=f"sightings < {min_observations}"))
        .drop("is_peak", *tile_exprs)
    )


def compute_survey_errors(
    estimates: DataFrame, survey: DataFrame, radius_m: float = 1500.0
) -> DataFrame:
    """Compute each surveyed sector's distance to the nearest estimate with the same EARFCN and PCI.

    ``estimates`` is the output of ``estimate_competitor_sites``. ``error_m`` is null if there is no
    match within the radius, or if the survey row lacks a position, EARFCN or PCI. The join key
    includes a map tile, so each survey row is compared only with nearby estimates.
    """
    tile_columns = named_exprs(
        **{f"tile_{axis}": f"floor({axis} / {literal(radius_m)})" for axis in "xy"}
    )
    estimate_columns = named_exprs(
        earfcn="ltencearfcn", pci="ltencpci", found_x="x", found_y="y"
    )
    candidates = explode_offsets(
        estimates.select(*estimate_columns, "sightings", *tile_columns),
        get_offsets_within_radius(1.5),
        "tile_x",
        "tile_y",
    )
    error = "hypot(found_x - x, found_y - y)"
    match = f"struct({error} AS error_m, found_x, found_y, sightings)"
    return (
        survey.select("*", *tile_columns)
        .join(candidates, ["earfcn", "pci", "tile_x", "tile_y"], "left")
        .groupBy(survey.columns)
        .agg(
            *named_exprs(
                nearest=f"min(IF({error} <= {literal(radius_m)}, {match}, NULL))"
            )
        )
        .select(*survey.columns, "nearest.*")
    )
