"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from radiocov.config import INDOOR, RANGE_STEP_M
from radiocov.models import cell_types, forecast, maps, positioning, voice_loss
from radiocov.operators import geo
from radiocov.queries import coverage, coverage_sql, maps_sql, predictions
from radiocov.queries.maps import fingerprint_positioning, rival_survey_errors
from radiocov.sources.tables import read_table
from tests.builders import (
    CHUN,
    OWN,
    make_counter,
    counters,
    entry,
    frame,
    inventory,
    make_inventory_cell,
    sample,
    samples,
    make_site,
    make_sites_df,
)
from tests.compare import assert_same_rows, database, rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_pairs = is_positive.sum() * (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    ) / num_pairs


def test_voice_loss_model_is_accurate_without_label_leakage(spark, data_dir):
    samples_df = read_table(spark, data_dir, "ue_samples")
    result = predictions.voice_loss_model(spark, data_dir)
    scored = result.toPandas()
    assert len(scored) == samples_df.count() and scored.risk.between(0, 1).all()
    held_out = scored[scored.held_out].dropna()
    assert area_under_roc(held_out.lossy, held_out.risk) >= 0.85
    assert abs(held_out.risk.mean() - held_out.lossy.mean()) <= 0.05

    altered_loss = expr("IF(doc_id % 5 = 0, 9, ltescplrulqci1)")
    relabelled_df = samples_df.withColumn("ltescplrulqci1", altered_loss)
    retrained_result = voice_loss.predict_voice_loss_risk(relabelled_df)
    assert rows(retrained_result, "sample_id", "risk") == rows(
        result, "sample_id", "risk"
    )


@pytest.mark.parametrize(
    ("losses", "risk"), [((None, None), 0.5), ((0, 0), 0), ((0, 3), 0.5)]
)
def test_voice_loss_handles_degenerate_training_data(spark, losses, risk):
    samples_df = samples(*(sample(None, ltescplrulqci1=loss) for loss in losses))
    assert_same_rows(
        voice_loss.predict_voice_loss_risk(samples_df).select("risk"), [(risk,)] * 2
    )


def test_indoor_classifier_is_accurate_and_scores_out_of_fold(spark, data_dir):
    result = predictions.indoor_cell_classifier(spark, data_dir)
    scored = result.toPandas()
    labelled = scored.dropna()
    assert scored.indoor_score.between(0, 1).all()
    assert area_under_roc(labelled.listed_indoor, labelled.indoor_score) >= 0.7

    odd_eci_df = read_table(spark, data_dir, "eutrancell_res").where("eci % 2 = 1")
    retrained_result = cell_types.predict_indoor_scores(
        read_table(spark, data_dir, "ue_samples"), odd_eci_df
    )
    assert_same_rows(
        *(
            df.where("fold = 0").select("eci", "indoor_score")
            for df in (retrained_result, result)
        )
    )


def test_indoor_label_requires_consistent_cover_types(spark):
    cover_types_by_eci = {
        1: [f"{INDOOR} ", None],
        2: [INDOOR, "室外"],
        3: ["室外", "?"],
        4: [None],
        5: [],
    }
    inventory_cells = [
        make_inventory_cell(eci, cover_type=cover_type)
        for eci, cover_types in cover_types_by_eci.items()
        for cover_type in cover_types
    ]
    samples_df = samples(*(sample(None, eci=eci) for eci in cover_types_by_eci))
    result = cell_types.predict_indoor_scores(samples_df, inventory(*inventory_cells))
    assert rows(
        result.where("indoor_score BETWEEN 0 AND 1"), "eci", "listed_indoor"
    ) == [
        (1, True),
        (2, None),
        (3, False),
        (4, None),
        (5, None),
    ]


def test_profile_clusters_have_low_within_cluster_variance(spark, data_dir):
    cells = predictions.cell_profile_clusters(spark, data_dir).toPandas()
    profiles = cells[list(cell_types.PROFILE_BANDS)]
    centroids = profiles.groupby(cells.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(cells)), cells.cluster]
    assert list(centroids.index) == [0, 1, 2, 3, 4] and np.allclose(
        profiles.sum(axis=1), 1
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_distances.sum()
        <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    levels = {1: -111, 2: -130, 3: -80, 4: None}
    samples_df = samples(*(sample(level, eci=eci) for eci, level in levels.items()))
    assert rows(cell_types.cluster_level_profiles(samples_df), "eci", "cluster") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
    assert cell_types.cluster_level_profiles(samples(sample(None))).isEmpty()


def test_forecast_beats_last_value_baseline(spark, data_dir):
    result = predictions.coverage_forecast(spark, data_dir)
    expected_sql = f"""
        SELECT eci, latest, arg_max(coverage_rate, report_day) FILTER (report_day < latest) AS last,
               max(coverage_rate) FILTER (report_day = latest)
        FROM (SELECT *, max(report_day) OVER () AS latest FROM ({coverage_sql.CELL_DAYS}))
        GROUP BY ALL HAVING last IS NOT NULL"""
    assert_same_rows(
        result.drop("forecast_rate"), database(data_dir).sql(expected_sql).fetchall()
    )
    mae_exprs = (
        f"avg(abs({rate} - actual_rate))" for rate in ("forecast_rate", "last_rate")
    )
    [(forecast_mae, baseline_mae)] = rows(result, *mae_exprs)
    assert forecast_mae < baseline_mae


@pytest.mark.parametrize("last_weak", [0, 9])
def test_forecast_does_not_leak_target_day(spark, last_weak):
    counts_by_day = {1: (10, 5), 2: (None, None), 3: (10, last_weak)}
    counter_rows = [
        make_counter(*counts, starttime=datetime(2024, 1, day))
        for day, counts in counts_by_day.items()
    ]
    new_cell_row = make_counter(5, eci=9, starttime=datetime(2024, 1, 3))
    result = forecast.forecast_coverage(counters(*counter_rows, new_cell_row))
    assert_same_rows(result.select("last_rate", "forecast_rate"), [(0.5, 0.5)])


def test_fingerprint_positioning_beats_cell_centroid_baseline(spark, data_dir):
    estimates = fingerprint_positioning(spark, data_dir).toArrow()
    [(invalid_count, model_error, baseline_error)] = (
        database(data_dir, estimates=estimates).sql(f"""
            WITH sited AS (
                SELECT sample_id, doc_id, eci, site.x AS site_x, site.y AS site_y,
                       place.x AS true_x, place.y AS true_y,
                       true_x IS NOT NULL AND doc_id % 5 != 0 AS learned
                FROM ue_samples JOIN enb_sites AS site USING (enbid)
                JOIN ({maps_sql.LOCATE_SAMPLES}) AS place USING (sample_id)
                WHERE site.x + site.y IS NOT NULL),
            centres AS (
                SELECT eci, avg(true_x) AS mean_x, avg(true_y) AS mean_y
                FROM sited WHERE learned GROUP BY eci)
            SELECT count(*) FILTER (x + y IS NULL OR eci IS NULL OR held_out = (true_x IS NULL)),
                   avg(sqrt((x - true_x) ^ 2 + (y - true_y) ^ 2)),
                   avg(sqrt((coalesce(mean_x, site_x) - true_x) ^ 2
                            + (coalesce(mean_y, site_y) - true_y) ^ 2))
            FROM (FROM sited LEFT JOIN centres USING (eci) WHERE NOT learned)
            FULL JOIN estimates USING (sample_id)""").fetchall()
    )
    assert invalid_count == 0 and model_error <= 0.9 * baseline_error


def test_fingerprints_ignore_range_and_angle_and_work_without_training_data(spark):
    sites_df = make_sites_df(make_site(x=10.0, y=20.0))
    held_out = [sample(doc_id=5, ltesctadv=steps, ltescaoa=steps) for steps in (1, 40)]
    untrained_result = positioning.estimate_fingerprint_positions(
        samples(*held_out, sample(None)), sites_df
    )
    assert rows(untrained_result) == [
        (1, True, 10.0, 20.0),
        (2, True, 10.0, 20.0),
        (3, False, 10.0, 20.0),
    ]

    training_samples = [sample(ltesctadv=5, ltescaoa=0)] * 3
    trained_result = positioning.estimate_fingerprint_positions(
        samples(*held_out, sample(eci=9), *training_samples), sites_df
    )
    assert (
        rows(trained_result, "x", "y") == [(10.0, round(20 + 5 * RANGE_STEP_M, 2))] * 3
    )


def test_approximate_handset_counts_are_within_tolerance(spark, data_dir):
    exact = rows(database(data_dir).sql(coverage_sql.EXACT_HANDSETS).fetchall())
    estimated = rows(coverage.distinct_handsets(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert all(
            abs(estimated_row[n] - exact_row[n]) <= 0.05 * exact_row[n] + 2
            for n in (4, 5)
        )


def test_interpolation_beats_mean_baseline_on_held_out_squares(spark, data_dir):
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("ue_samples", "enb_sites")
    )
    squares_df = geo.aggregate_by_square(geo.get_located_samples(*input_dfs))
    is_held_out = "pmod(hash(grid_x, grid_y), 5) = 0"
    train_df = squares_df.where(f"NOT {is_held_out}")
    filled_df = maps.fill_coverage_map(train_df)
    assert filled_df.join(train_df, list(geo.GRID_KEY)).isEmpty()
    held_out = (
        squares_df.where(is_held_out)
        .join(filled_df, list(geo.GRID_KEY), "left")
        .toPandas()
    )
    actual_dbm = held_out.level_sum / held_out.samples
    assert held_out.estimated_dbm.notna().mean() > 0.95
    assert (held_out.estimated_dbm - actual_dbm).abs().mean() < 0.75 * (
        actual_dbm - actual_dbm.mean()
    ).abs().mean()


def test_competitor_cells_sharing_a_pci_are_located_separately(spark):
    true_sites = [(1000.0, 2000.0), (7300.0, -400.0)]
    observations = []
    for site_x, site_y in true_sites:
        for dx in range(-750, 600, 100):
            for dy in range(-650, 700, 100):
                level = round(-20 - 35 * math.log10(math.hypot(dx, dy)))
                neighbours = [
                    entry(CHUN, level, 7),
                    entry(OWN, -80, 7),
                    entry(9999, -80),
                    entry(CHUN),
                ]
                observations.append(("North", site_x + dx, site_y + dy, neighbours))
    schema = """city string, x double, y double,
                neighbours array<struct<ltencearfcn int, ltencpci int, ltencrsrp int>>"""
    estimates = rows(
        maps.estimate_competitor_sites(frame(schema, observations)),
        "x",
        "y",
        "rival",
        "ltencpci",
    )
    assert [row[2:] for row in estimates] == [("chun", 7)] * 2
    assert all(
        math.dist(row[:2], site) < 60
        for row, site in zip(estimates, true_sites, strict=True)
    )


def test_competitor_with_few_observations_is_flagged_low_evidence(spark):
    located_df = samples(sample(-90, entry(CHUN, -95))).selectExpr(
        "*", "'North' city", "5D x", "7D y"
    )
    assert rows(
        maps.estimate_competitor_sites(located_df), "x", "y", "low_evidence"
    ) == [(5, 7, True)]


def test_each_survey_record_is_matched_to_its_nearest_estimate(spark, data_dir):
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("rival_samples", "enb_sites")
    )
    estimates = maps.estimate_competitor_sites(
        geo.get_located_samples(*input_dfs)
    ).collect()
    expected = []
    for survey_row in read_table(spark, data_dir, "rival_survey").collect():
        candidates = [
            e for e in estimates if (e.ltencearfcn, e.ltencpci) == survey_row[1:3]
        ]
        errors = [
            math.dist(survey_row[3:], (e.x, e.y))
            for e in candidates
            if None not in survey_row[1:]
        ]
        expected.append(
            (
                survey_row.survey_id,
                min((error_m for error_m in errors if error_m <= 1500), default=None),
            )
        )
    assert_same_rows(
        rival_survey_errors(spark, data_dir).select("survey_id", "error_m"), expected
    )
    assert sum(error is not None for _, error in expected) > len(expected) / 2


def test_large_enclosed_gap_is_filled_and_flagged_low_evidence(spark):
    grid = [(x, y) for x in range(21) for y in range(21)]
    boundary = [("North", x, y, 1, 0, -100 + x) for x, y in grid if {x, y} & {0, 20}]
    schema = "city string, grid_x int, grid_y int, samples long, weak_samples long, level_sum long"
    estimates = maps.fill_coverage_map(frame(schema, boundary)).collect()
    filled = {(row.grid_x, row.grid_y): row for row in estimates}
    assert len(filled.keys() & set(grid)) == 19 * 19 and (30, 10) not in filled
    assert (filled[10, 10].estimated_dbm, filled[10, 10].low_evidence) == (-90, True)
    assert not filled[1, 1].low_evidence
