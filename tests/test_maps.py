"""Tests for positioning and spatial searches, checked against brute force on edge-case layouts."""

import math
import random

import numpy as np

from radiocov.analysis import weak_areas
from radiocov.analysis.neighbours import resolve_neighbours
from radiocov.config import CORRECTED_RULES, RANGE_STEP_M
from radiocov.operators import geo
from radiocov.operators.nearest import find_nearest_sites
from radiocov.queries import maps, maps_sql
from tests.builders import (
    CELL,
    OWN,
    STATION,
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

GRID_SCHEMA = "city string, grid_x int, grid_y int, weak_samples bigint"


def test_positions_use_the_first_matching_sector(spark):
    sectors = [{"ci": 2, "offset_deg": 180.0}, {"ci": 2, "offset_deg": 9.0}, {"ci": 3}]
    sites_df = make_sites_df(make_site(sectors=sectors), make_site(2, y=None))
    due_east = {"ltesctadv": 2, "ltescaoa": 180}
    samples_df = samples(
        sample(**due_east),
        sample(eci=CELL + 1, ltesctadv=1, ltescaoa=180),
        sample(eci=CELL + 2, **due_east),
        sample(enbid=2, **due_east),
        sample(enbid=3, **due_east),
        sample(ltesctadv=2),
    )
    assert_same_rows(
        geo.with_position(samples_df, sites_df).select(
            "sample_id", "city", "x", "grid_x"
        ),
        [
            (1, "North", 2 * RANGE_STEP_M, 1),
            (2, "North", -RANGE_STEP_M, 0),
            (3, "North", 2 * RANGE_STEP_M, 1),
            (4, "North", None, None),
            (5, None, None, None),
            (6, "North", None, None),
        ],
    )
    assert rows(
        geo.with_position(samples_df, sites_df, CORRECTED_RULES).filter(
            "sample_id = 2"
        ),
        "grid_x",
    ) == [(-1,)]


def test_dither_is_uniform_independent_and_deterministic(spark):
    samples_df = samples(*[sample(ltesctadv=3, ltescaoa=101)] * 6000)
    result = rows(geo.with_dithered_position(samples_df, make_sites_df(make_site())))
    assert result == rows(
        geo.with_dithered_position(
            samples_df.repartition(7), make_sites_df(make_site())
        )
    )
    assert result != rows(
        geo.with_dithered_position(samples_df, make_sites_df(make_site()), seed=1)
    )
    _, range_offsets, angle_offsets, x, y = np.array(result).T
    for offsets, limit in ((range_offsets, 0.5), (angle_offsets, 0.25)):
        bin_counts, _ = np.histogram(offsets, 4, (-limit, limit))
        assert bin_counts.sum() == 6000 and all(abs(bin_counts / 6000 - 0.25) < 0.03)
    assert abs(np.corrcoef(range_offsets, angle_offsets)[0, 1]) < 0.06
    assert np.allclose(np.hypot(x, y), RANGE_STEP_M * (3 + range_offsets))
    assert np.allclose(np.degrees(np.arctan2(x, y)), 50.5 + angle_offsets)


def test_nearest_sites_match_brute_force(spark):
    rng = random.Random(1)
    locations = [
        ("North", rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in (0.001, 5, 900, 2e5) * 60
    ]
    locations += [("North", 7.0, 7.0)] * 40 + [
        ("North", 9e6, -9e6),
        ("Alone", 0.0, 0.0),
    ]
    locations += [
        ("Lattice", 100.0 * x, 100.0 * y) for x in range(-3, 4) for y in range(-3, 4)
    ]
    locations += [("Twins", 1.0, 1.0)] * 2 + [("Pair", -1.0, -1.0), ("Pair", 1.0, 1.0)]
    rng.shuffle(locations)
    expected = []
    for enbid, (city, x, y) in enumerate(locations):
        candidates = [
            (math.sqrt((x - other_x) ** 2 + (y - other_y) ** 2), other_enbid)
            for other_enbid, (other_city, other_x, other_y) in enumerate(locations)
            if other_city == city and other_enbid != enbid
        ]
        expected += [(enbid, *reversed(min(candidates)))] if candidates else []
    sites = [
        make_site(enbid, x, y, city) for enbid, (city, x, y) in enumerate(locations)
    ]
    assert_same_rows(
        find_nearest_sites(
            make_sites_df(*sites, make_site(-1, None), make_site(-2, math.nan))
        ),
        expected,
    )


def test_neighbours_resolve_to_nearest_other_cell_within_max_distance(spark):
    sites_df = make_sites_df(
        make_site(x=-1.0),
        make_site(2, 2999.0),
        make_site(3, 2999.5),
        make_site(4, 500.0),
        make_site(5, None),
    )
    cells_by_pci = {
        1: [(CELL, STATION), (CELL + 2, STATION), (CELL + 3, STATION), (1, 4)],
        2: [(20, 2), (20, 2), (19, 3)],
        3: [(30, 3), (31, 5), (None, 4)],
        4: [(42, 4), (41, 4), (43, 4), (40, 2)],
    }
    inventory_cells = [
        make_inventory_cell(eci, enbid=enbid, earfcn=OWN, pci=pci)
        for pci, cells in cells_by_pci.items()
        for eci, enbid in cells
    ]
    neighbours = [entry(OWN, -95, pci) for pci in cells_by_pci]
    samples_df = samples(sample(-90, *neighbours), sample(-90, neighbours[0], enbid=5))
    result = resolve_neighbours(samples_df, inventory(*inventory_cells), sites_df)
    assert rows(result, "enbid", "ltencpci", "target_eci", "distance_m") == [
        (5, 1, None, None),
        (STATION, 1, CELL + 2, 0.0),
        (STATION, 2, 20, 3000.0),
        (STATION, 3, None, None),
        (STATION, 4, 41, 501.0),
    ]


def test_weak_area_clusters_connect_long_chains_of_diagonal_squares(spark):
    diagonal = [("North", step, -step, 2) for step in range(-150, 150)]
    other_squares = [("North", 2, 2, 5), ("South", 0, 0, 1), ("South", 0, 1, 3)]
    result = weak_areas.weak_area_clusters(frame(GRID_SCHEMA, diagonal + other_squares))
    assert rows(result.drop("grid_x", "grid_y")) == [
        *[("North", -150, 150, 300, 600)] * 300,
        ("North", 2, 2, 1, 5),
        *[("South", 0, 0, 2, 4)] * 2,
    ]


def reference_greedy_sites(squares: list[tuple]) -> list[tuple]:
    def is_within_radius(a, b):
        return a[0] == b[0] and math.dist(a[1:3], b[1:3]) <= 3

    selected = []
    for square in sorted(squares, key=lambda s: (-s[3], s[1], s[2])):
        if not any(is_within_radius(square, other) for other in selected):
            selected.append(square)
    nearby_counts = (
        [other[3] for other in squares if is_within_radius(square, other)]
        for square in selected
    )
    return [
        (*square, len(counts), sum(counts))
        for square, counts in zip(selected, nearby_counts, strict=True)
    ]


def test_site_candidates_match_sequential_greedy_across_tile_boundaries(spark):
    rng = random.Random(2)
    tile_corner = [
        ("North", x, y, rng.randrange(4))
        for x in range(52, 76)
        for y in range(-76, -52)
    ]
    gradient = [("South", x, 0, 1000 + x) for x in range(-300, 300)]
    result = weak_areas.new_site_candidates(frame(GRID_SCHEMA, tile_corner + gradient))
    assert_same_rows(result, reference_greedy_sites(tile_corner + gradient))


def test_site_candidates_match_reference_on_stored_samples(spark, data_dir):
    squares = database(data_dir).sql(maps_sql.WEAK_SQUARES).fetchall()
    assert_same_rows(
        maps.new_site_candidates(spark, data_dir), reference_greedy_sites(squares)
    )


def test_no_weak_squares_yields_empty_results(spark):
    assert weak_areas.weak_area_clusters(frame(GRID_SCHEMA, [])).isEmpty()
    assert weak_areas.new_site_candidates(frame(GRID_SCHEMA, [])).isEmpty()
