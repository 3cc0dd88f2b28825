"""Fingerprint positioning for samples without a timing advance or angle of arrival.

A position is the site location plus a range times a direction vector. The range is predicted from
the serving level, using the cell's typical range and a network-wide slope. The direction is the
mean unit vector of the cell's located samples, adjusted toward the mean direction in which each of
the sample's neighbours is observed. A mean of unit vectors is shorter than 1, which pulls uncertain
estimates toward the site. Each statistic is shrunk toward a prior from the next broader level, so
a cell without training data falls back to the network-wide range along its sector bearing.
"""

from pyspark.sql import DataFrame, Row

from radiocov.functions.radio import entries, range_m
from radiocov.functions.sql import named_exprs
from radiocov.models.learning import IS_HELD_OUT, format_coefficient
from radiocov.operators.detail import prune_neighbour_fields
from radiocov.operators.geo import IS_LOCATABLE, HAS_SITE, with_site
from radiocov.partitioning import join_dimension
from radiocov.schemas import NEIGHBOUR_ID
from radiocov.sources.scratch import materialize

# Weight of the prior in a shrinkage estimate, as a pseudo-count of samples.
_PRIOR_SAMPLES = 5

_BEARING = "radians(ltescaoa / 2 + offset_deg)"
_AXES = {"east": "sin", "north": "cos"}
_DIRECTION_SUMS = {
    axis: f"sum({trig_func}({_BEARING}))" for axis, trig_func in _AXES.items()
}
_EXPLODE_NEIGHBOUR_IDS = f"inline_outer(array_distinct({entries(*NEIGHBOUR_ID)}))"


def _compute_cell_statistics(training: DataFrame) -> DataFrame:
    log_range = f"ln({range_m('greatest(ltesctadv, 0.5)')})"
    return training.groupBy("eci").agg(
        *named_exprs(
            located="count(*)",
            log_range=f"sum({log_range})",
            levels="count(ltescrsrp)",
            level="sum(ltescrsrp)",
            covariation=f"regr_sxy({log_range}, ltescrsrp)",
            variation=f"regr_sxx({log_range}, ltescrsrp)",
            ahead="sum(cos(radians(ltescaoa / 2)))",
            **_DIRECTION_SUMS,
        )
    )


def _compute_network_statistics(cell_stats: DataFrame) -> Row:
    return cell_stats.select(
        *named_exprs(
            log_range="try_divide(sum(log_range), sum(located))",
            level="try_divide(sum(level), sum(levels))",
            slope="try_divide(sum(covariation), sum(variation))",
            ahead="try_divide(sum(ahead), sum(located))",
        )
    ).first()


def _shrink_to_prior(total: str, count: str, prior: str) -> str:
    numerator = f"coalesce({total}, 0) + {_PRIOR_SAMPLES} * {prior}"
    return f"(({numerator}) / (coalesce({count}, 0) + {_PRIOR_SAMPLES}))"


def estimate_fingerprint_positions(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate ``x`` and ``y`` for every sample that has a site and is not in the training set.

    Samples marked ``held_out`` also have a measured position, which can be used for evaluation.
    """
    site_samples = with_site(
        prune_neighbour_fields(samples, *NEIGHBOUR_ID), sites
    ).filter(HAS_SITE)
    is_training = f"{IS_LOCATABLE} AND NOT {IS_HELD_OUT}"
    training = site_samples.filter(is_training)
    cell_stats = materialize(_compute_cell_statistics(training))
    network_stats = {
        name: format_coefficient(v)
        for name, v in _compute_network_statistics(cell_stats).asDict().items()
    }
    fingerprints = materialize(
        training.selectExpr("*", _EXPLODE_NEIGHBOUR_IDS)
        .groupBy("eci", *NEIGHBOUR_ID)
        .agg(
            *named_exprs(
                heard="count(*)",
                **{f"heard_{axis}": sql for axis, sql in _DIRECTION_SUMS.items()},
            )
        )
    )

    centred_level = f"coalesce(ltescrsrp - {_shrink_to_prior('level', 'levels', network_stats['level'])}, 0)"
    mean_log_range = _shrink_to_prior(
        "log_range", "located", network_stats["log_range"]
    )
    distance_m = f"exp({mean_log_range} + {network_stats['slope']} * {centred_level})"

    def estimate_coordinate(site_column: str, axis: str) -> str:
        sector_prior = f"{network_stats['ahead']} * {_AXES[axis]}(radians(offset_deg))"
        direction = _shrink_to_prior(
            f"heard_{axis}", "heard", _shrink_to_prior(axis, "located", sector_prior)
        )
        return f"round(avg({site_column} + {distance_m} * {direction}), 2)"

    inference_rows = site_samples.filter(f"NOT ({is_training})").selectExpr(
        "*", _EXPLODE_NEIGHBOUR_IDS
    )
    return (
        inference_rows.transform(
            join_dimension, cell_stats, ["eci"], "left", spread_by=["sample_id"]
        )
        .transform(
            join_dimension,
            fingerprints,
            ["eci", *NEIGHBOUR_ID],
            "left",
            spread_by=["sample_id"],
        )
        .groupBy("sample_id", *named_exprs(held_out=IS_LOCATABLE))
        .agg(
            *named_exprs(
                x=estimate_coordinate("site_x", "east"),
                y=estimate_coordinate("site_y", "north"),
            )
        )
    )
