"""Tests for the grid-based proximity join against a brute-force reference."""

import itertools
import random
from dataclasses import replace
from datetime import datetime

import pytest

from seatrack.operators.grid import Grid, GridLayout
from seatrack.operators.pairs import find_close_pairs, find_closest_encounters
from seatrack.sources.scratch import materialize
from tests.made_up import (
    CENTRE,
    FIX_SCHEMA,
    METRES_PER_DEGREE,
    at,
    create_df,
    great_circle_metres,
    offset_position,
)

PLACES = [
    CENTRE,
    (0.0, 0.0),
    (0.0, 180.0),
    (-70.0, -179.999),
    (89.98, 10.0),
    (90.0, 0.0),
    (-89.9995, 77.0),
]


def generate_random_fixes(
    spread_m: float, spread_s: int, per_place: int = 45
) -> list[tuple]:
    rng = random.Random(spread_s)
    positions = [
        offset_position(
            rng.uniform(-spread_m, spread_m), rng.uniform(-spread_m, spread_m), place
        )
        for place in PLACES
        for _ in range(per_place)
    ]
    positions += [*PLACES, *PLACES, (0.0, -180.0)]
    return [
        (
            record_id,
            rng.choice([1, 1, 1, 2, 3, 4, 5]),
            at(rng.randint(-spread_s, spread_s)),
            *position,
        )
        for record_id, position in enumerate(positions)
    ]


def brute_force_pairs(fixes: list[tuple], grid: Grid) -> list[tuple[int, int]]:
    return sorted(
        (a[0], b[0])
        for a, b in itertools.permutations(fixes, 2)
        if a[1] < b[1]
        and abs((a[2] - b[2]).total_seconds()) <= grid.max_s
        and grid.min_m <= great_circle_metres(*a[3:], *b[3:]) <= grid.max_m
    )


def found(pairs_df) -> list[tuple[int, int]]:
    return sorted(map(tuple, pairs_df.select("record_id_a", "record_id_b").collect()))


@pytest.mark.parametrize(
    "grid",
    [Grid(500.0, 120, 0.5), Grid(3.0, 0), Grid(40_000.0, 7, 9_000.0), Grid(3e7, 900)],
    ids=str,
)
def test_pairs_are_complete_and_unique_at_any_location(spark, grid):
    fixes = generate_random_fixes(min(1.5 * grid.max_m, 5e6), 2 * grid.max_s + 1)
    fixes_df = create_df(spark, FIX_SCHEMA, fixes)
    expected = brute_force_pairs(fixes, grid)
    for enlargement in (1, 2):
        assert (
            found(replace(grid, layout=GridLayout(enlargement)).pairs(fixes_df))
            == expected
            != []
        )


@pytest.mark.parametrize("cell_deg", [1e-9, 0.002, 500.0])
def test_explicit_cell_size_does_not_change_pairs(spark, cell_deg):
    fixes = generate_random_fixes(750, 241, per_place=25)
    grid = Grid(500.0, 120, 0.5, cell_deg=cell_deg)
    assert found(grid.pairs(create_df(spark, FIX_SCHEMA, fixes))) == brute_force_pairs(
        fixes, grid
    )


@pytest.mark.parametrize(("rows_per_spot", "enlargement"), [(10, 2), (1_000, 1)])
def test_cells_are_enlarged_only_for_sparse_traffic(spark, rows_per_spot, enlargement):
    ts_expr = f"timestamp_seconds(id DIV {rows_per_spot} * 3600)"
    fixes_df = spark.range(100_000).selectExpr(
        "id AS mmsi", f"{ts_expr} AS ts", "55D AS lat", "14D AS lon"
    )
    grid, _ = Grid(500.0, 120).fitted_to(fixes_df)
    assert grid.layout == GridLayout(enlargement)


@pytest.mark.parametrize("shard_rows", [2_000, 5], ids=["quiet", "crowded"])
def test_join_variants_agree_with_and_without_sharding(spark, shard_rows):
    fixes = generate_random_fixes(300, 20, per_place=120)
    grid, fixes_df = Grid(500.0, 120, 0.5, shard_rows=shard_rows).fitted_to(
        create_df(spark, FIX_SCHEMA, fixes)
    )
    expected = brute_force_pairs(fixes, grid)
    assert (grid.layout.crowded is not None) == (shard_rows == 5)
    assert found(grid.pairs(fixes_df)) == expected
    assert found(grid.neighbours(fixes_df, fixes_df)) == sorted(
        expected + [(b, a) for a, b in expected]
    )
    flagged_df = fixes_df.selectExpr("*", "record_id % 3 = 0 AS is_new")
    assert found(grid.pairs(flagged_df, involving="is_new")) == [
        (a, b) for a, b in expected if a % 3 == 0 or b % 3 == 0
    ]


def test_high_volume_transmitter_is_not_joined_with_itself(spark):
    """Self-joining the transmitter's 300,000 positions in one cell would take hours."""
    high_volume_df = spark.range(300_000).selectExpr(
        "id AS record_id",
        "5L AS mmsi",
        "TIMESTAMP '2021-12-05 12:00:00Z' AS ts",
        "55.225D + id * 1e-10 AS lat",
        "14.245D AS lon",
    )
    nearby_df = create_df(
        spark,
        FIX_SCHEMA,
        [
            (-1, 1, at(10), *offset_position(-100)),
            (-2, 9, at(-10), *offset_position(450)),
        ],
    )
    assert found(find_close_pairs(materialize(high_volume_df.union(nearby_df)))) == [
        (-1, 0),
        (299_999, -2),
    ]


def test_fixes_are_deduplicated_before_pairing(spark):
    """Without deduplication, the join would produce ten billion rows."""
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS record_id",
        "id % 2 AS mmsi",
        "TIMESTAMP '2021-12-05 12:00:00Z' AS ts",
        "55.225D + id % 2 * 1e-4 AS lat",
        "14.245D AS lon",
    )
    assert found(find_close_pairs(materialize(duplicates_df))) == [(0, 1)]


@pytest.mark.parametrize("count", [1, 3])
def test_finds_closest_encounters_in_dense_traffic_without_generating_all_pairs(
    spark, count
):
    """A million vessels 0.6 m apart have billions of pairs even within thirty metres."""
    step_deg = 0.6 / METRES_PER_DEGREE
    lattice_df = spark.range(1_000_000).selectExpr(
        "id AS record_id",
        "id AS mmsi",
        "timestamp_seconds(0) AS ts",
        f"id DIV 1000 * {step_deg}D",
        f"id % 1000 * {step_deg}D",
    )
    off_lattice_fixes = [
        (
            -n,
            -n,
            datetime(1970, 1, 1),
            -(0.5 + n / 100) / METRES_PER_DEGREE,
            100 * n * step_deg,
        )
        for n in (1, 2, 3, 4)
    ]
    fixes_df = materialize(
        create_df(spark, FIX_SCHEMA, off_lattice_fixes).union(lattice_df)
    )
    assert (
        found(find_closest_encounters(fixes_df, count=count))
        == [(-3, 300), (-2, 200), (-1, 100)][-count:]
    )


def test_close_pairs_respect_distance_and_time_thresholds(spark):
    offsets = [
        (0, 0.0),
        (0, 0.4),
        (0, 0.6),
        (0, 499.0),
        (0, 501.0),
        (120, 9.0),
        (-120, 9.0),
        (121, 9.0),
    ]
    fixes = [
        (0, 0, at(59), *CENTRE),
        *(
            (n, n, at(59 + gap_s), *offset_position(0, east_m))
            for n, (gap_s, east_m) in enumerate(offsets, 1)
        ),
    ]
    assert found(
        find_close_pairs(create_df(spark, FIX_SCHEMA, fixes)).filter("mmsi_a = 0")
    ) == [(0, 3), (0, 4), (0, 6), (0, 7)]


def test_keeps_closest_qualifying_report_per_second(spark):
    same_second_fixes = [
        (record_id, 2, at(5), *offset_position(north_m))
        for record_id, north_m in [(2, 90), (3, 0.1), (5, 30), (4, 30)]
    ]
    assert found(
        find_close_pairs(
            create_df(spark, FIX_SCHEMA, [(1, 1, at(0), *CENTRE), *same_second_fixes])
        )
    ) == [(1, 4)]


@pytest.mark.parametrize(
    "apart_m", [5, 31.71875, 400], ids=["first look", "on its limit", "whole band"]
)
def test_closest_encounter_breaks_ties_by_time_gap_then_mmsi(spark, apart_m):
    encounters = [(0, 1, 2, 50), (1_000, 7, 8, 10), (2_000, 5, 6, 10)]
    fixes = [
        fix
        for offset_s, mmsi_a, mmsi_b, gap_s in encounters
        for fix in [
            (mmsi_a, mmsi_a, at(offset_s), *CENTRE),
            (mmsi_b, mmsi_b, at(offset_s + gap_s), *offset_position(apart_m)),
        ]
    ]
    assert found(find_closest_encounters(create_df(spark, FIX_SCHEMA, fixes))) == [
        (5, 6)
    ]


def test_finer_cells_reduce_candidate_pairs_with_bounded_replication(spark):
    fixes_df = create_df(
        spark, FIX_SCHEMA, generate_random_fixes(750, 241, per_place=25)
    )
    fine_grid, coarse_grid = (
        Grid(500.0, 120, cell_deg=cell_deg) for cell_deg in (0.002, 0.01)
    )
    assert fine_grid.meetings(fixes_df).count() < coarse_grid.meetings(fixes_df).count()
    assert (
        fine_grid.visits(fixes_df).count()
        < 1.5 * Grid(500.0, 120).visits(fixes_df).count()
    )


def test_deduplication_applies_only_to_hot_cells(spark):
    fixes_df = spark.range(400).selectExpr(
        "1L AS mmsi",
        "timestamp_seconds(greatest(id - 99, 0) * 3600) AS ts",
        "55D AS lat",
        "14D AS lon",
    )
    input_counts = []

    def deduplicate(df):
        input_counts.append(df.count())
        return df.distinct()

    _, deduplicated_df = Grid(
        500.0, 120, merge_copies=deduplicate, shard_rows=20
    ).fitted_to(fixes_df)
    assert (input_counts, deduplicated_df.count()) == ([100], 301)
