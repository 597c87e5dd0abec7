"""Tests for sequential position jump filtering, track simplification and shared-MMSI track splitting."""

import itertools
import math
import random
from collections import defaultdict
from dataclasses import replace
from unittest.mock import Mock

from seatrack.operators import last_good_fix
from seatrack.operators.last_good_fix import LONG_SLICES, validate_against_last_good_fix
from seatrack.operators.shared_identities import find_track_continuations
from seatrack.operators.thinning import simplify_tracks
from seatrack.plans.inputs_sql import VALID_REPORTS, VOYAGE_FIXES
from seatrack.plans.preparation import last_good_fix_filter, shared_identity_track_split
from seatrack.plans.traffic import simplified_tracks
from tests.compare import assert_same_rows, query, records
from tests.made_up import (
    FIX_SCHEMA,
    SHARED_MMSI,
    at,
    create_df,
    great_circle_metres,
    offset_position,
    numbered,
    report,
    write_tables,
)


def classify_fixes_sequentially(fixes: list[dict]) -> list[dict]:
    last_good_by_mmsi, results = {}, []
    for fix in sorted(fixes, key=lambda fix: (fix["ts"], fix["record_id"])):
        last_good = last_good_by_mmsi.get(fix["mmsi"])
        is_kept = True
        if last_good:
            gap_s = (fix["ts"] - last_good["ts"]).total_seconds()
            step_nm = (
                great_circle_metres(
                    last_good["lat"], last_good["lon"], fix["lat"], fix["lon"]
                )
                / 1852
            )
            is_kept = gap_s > 21_600 or step_nm / (max(gap_s, 1) / 3600) <= 80
        if is_kept:
            last_good_by_mmsi[fix["mmsi"]] = fix
        key_fields = {column: fix[column] for column in ("record_id", "mmsi", "ts")}
        results.append(
            {
                **key_fields,
                "compared_record_id": last_good and last_good["record_id"],
                "is_kept": is_kept,
            }
        )
    return results


def test_last_good_fix_filter_matches_sequential_reference(spark, awkward):
    assert_same_rows(
        records(last_good_fix_filter(spark, awkward)),
        classify_fixes_sequentially(query(awkward, VALID_REPORTS)),
    )


def test_last_good_fix_state_carries_across_slices_and_arrow_batches(spark):
    rng = random.Random(2)
    two_vessels = [
        (1, second, rng.choice([0, 900_000])) for second in range(0, 20_000, 50)
    ]
    long_outlier_run = [
        (2, 0, 0),
        *((2, second, 3_000_000) for second in range(100, 26_000, 100)),
    ]
    same_second = [(3, 0, 0), (3, 0, 40), (3, 0, 82), (3, 0, 81)]
    outlier_only_slice = [
        (4, 4_000, 0),
        (4, 6_000, 900_000),
        (4, 11_000, 0),
        (4, 11_100, 0),
    ]
    random_tracks = [
        (mmsi, rng.randrange(30_000), rng.choice([0, 100_000, 400_000]))
        for mmsi in range(5, 200)
        for _ in range(9)
    ]
    tracks = (
        two_vessels
        + long_outlier_run
        + same_second
        + outlier_only_slice
        + random_tracks
    )
    rows = [
        (n, mmsi, at(second), *offset_position(north_m))
        for n, (mmsi, second, north_m) in enumerate(tracks)
    ]
    fixes_df = create_df(spark, FIX_SCHEMA, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        actual_rows = records(
            validate_against_last_good_fix(
                fixes_df, timeline=replace(LONG_SLICES, slice_s=5_000)
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(actual_rows, classify_fixes_sequentially(records(fixes_df)))


def test_pass_count_is_bounded_when_two_vessels_alternate_for_a_month(
    spark, monkeypatch
):
    map_groups_spy = Mock(wraps=last_good_fix.map_sorted_groups)
    monkeypatch.setattr(last_good_fix, "map_sorted_groups", map_groups_spy)
    # One vessel sends the very first fix, but the other sends the first fix of each subsequent day.
    rows = [
        (n, 1, at(300 * n), *offset_position(n % 2 * 900_000))
        for n in range(1, 31 * 288)
    ]
    fixes_df = create_df(spark, FIX_SCHEMA, rows)
    actual_df = validate_against_last_good_fix(
        fixes_df,
        timeline=replace(LONG_SLICES, max_slice_rows=200, small_source_bytes=0),
    )
    assert_same_rows(records(actual_df), classify_fixes_sequentially(records(fixes_df)))
    assert map_groups_spy.call_count == 5


def error_m(fix: dict, start: dict, end: dict) -> float:
    fraction = (fix["ts"] - start["ts"]) / (end["ts"] - start["ts"])
    delta_lon = (end["lon"] - start["lon"] + 180) % 360 - 180
    return great_circle_metres(
        fix["lat"],
        fix["lon"],
        start["lat"] + fraction * (end["lat"] - start["lat"]),
        start["lon"] + fraction * delta_lon,
    )


def count_douglas_peucker_vertices(voyage: list[dict]) -> int:
    """Count the interior fixes retained by the standard recursive Douglas-Peucker algorithm."""
    errors = [error_m(fix, voyage[0], voyage[-1]) for fix in voyage[1:-1]]
    if max(errors, default=0) <= 50:
        return 0
    split_idx = errors.index(max(errors)) + 1
    return (
        1
        + count_douglas_peucker_vertices(voyage[: split_idx + 1])
        + count_douglas_peucker_vertices(voyage[split_idx:])
    )


def test_simplified_tracks_stay_within_tolerance_and_match_reference_vertex_count(
    spark, awkward
):
    vertices_by_key = {
        (row["mmsi"], row["ts"]): row
        for row in records(simplified_tracks(spark, awkward))
    }
    fixes = query(
        awkward,
        f"SELECT mmsi, ts, voyage_no, lat, lon FROM ({VOYAGE_FIXES}) ORDER BY mmsi, ts",
    )
    expected_count = 0
    for _, group in itertools.groupby(
        fixes, lambda fix: (fix["mmsi"], fix["voyage_no"])
    ):
        voyage = list(group)
        vertex_indices = [
            i
            for i, fix in enumerate(voyage)
            if vertices_by_key.get((fix["mmsi"], fix["ts"])) == fix
        ]
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(voyage) - 1)
        for start, end in itertools.pairwise(vertex_indices):
            assert all(
                error_m(fix, voyage[start], voyage[end]) <= 50
                for fix in voyage[start + 1 : end]
            )
        expected_count += min(len(voyage), 2) + count_douglas_peucker_vertices(voyage)
    assert len(vertices_by_key) == expected_count < len(fixes)


def test_long_stationary_track_simplifies_to_endpoints(spark):
    stationary_df = spark.range(200_000).selectExpr(
        "1L AS mmsi", "timestamp_seconds(id) AS ts", "55D AS lat", "14D AS lon"
    )
    simplified_df = simplify_tracks(stationary_df, piece_fixes=50_000).selectExpr(
        "unix_seconds(ts)"
    )
    assert sorted(simplified_df.collect()) == [(0,), (199_999,)]


def test_simplified_track_is_independent_of_chunk_size(spark):
    winding_track = [
        (
            n,
            1,
            at(60 * n),
            *offset_position(100 * n, n * n % 700 / 20 + 900 * math.sin(n / 17)),
        )
        for n in range(250)
    ]
    fixes_df = create_df(
        spark,
        FIX_SCHEMA,
        [
            *winding_track,
            *((n, 2, at(60 * n), *offset_position(100 * n)) for n in range(250)),
        ],
    )
    unchunked_rows = records(simplify_tracks(fixes_df))
    assert [row["ts"] for row in unchunked_rows if row["mmsi"] == 2] in (
        [at(0), at(60 * 249)],
        [at(60 * 249), at(0)],
    )
    assert_same_rows(
        records(simplify_tracks(fixes_df, piece_fixes=100)), unchunked_rows
    )


def test_candidate_count_scales_linearly_with_vessels_sharing_an_mmsi(spark):
    def count_candidates(grid_size: int) -> int:
        rows = [
            (
                2 * vessel + step,
                1,
                at(600 * step),
                *offset_position(
                    3_000 * (vessel // grid_size), 3_000 * (vessel % grid_size + step)
                ),
            )
            for vessel in range(grid_size * grid_size)
            for step in (0, 1)
        ]
        positions_df = create_df(spark, FIX_SCHEMA, rows).selectExpr(
            "*", "10D AS sog", "90D AS cog", "0L AS name"
        )
        return find_track_continuations(positions_df, positions_df).count()

    small_grid_count = count_candidates(8)
    large_grid_count = count_candidates(16)
    assert small_grid_count >= 64 and large_grid_count < 4.5 * small_grid_count


def test_vessels_sharing_an_mmsi_are_split_into_separate_tracks(spark, tmp_path):
    def make_labelled_track(
        mmsi: int, label: str, offset_s: int, position_fn, cog: str | None
    ) -> list[tuple[str, dict]]:
        report_times_s = [
            second
            for second in range(offset_s, 3_600, 30)
            if not 2_000 < second < 2_500
        ]
        return [
            (
                label,
                report(
                    mmsi,
                    at(second),
                    position_fn(5.144 * second),
                    cog=cog,
                    ship_name=None,
                ),
            )
            for second in report_times_s
        ]

    # The first two vessels pass each other head-on, 400 m apart.
    labelled_reports = [
        *make_labelled_track(
            SHARED_MMSI,
            "eastbound",
            0,
            lambda distance_m: offset_position(0, distance_m - 5_000),
            "90",
        ),
        *make_labelled_track(
            SHARED_MMSI,
            "westbound",
            7,
            lambda distance_m: offset_position(400, 5_000 - distance_m),
            "270",
        ),
        *make_labelled_track(
            SHARED_MMSI,
            "without a course",
            14,
            lambda distance_m: offset_position(distance_m, 40_000),
            None,
        ),
        *make_labelled_track(
            5,
            "on its own number",
            0,
            lambda distance_m: offset_position(-9_000, distance_m),
            "90",
        ),
        ("spike", report(SHARED_MMSI, at(1_001), offset_position(-60_000))),
    ]
    labelled_reports += labelled_reports[:5]
    data_dir = write_tables(
        tmp_path, ais_reports=numbered([row for _, row in labelled_reports], first=0)
    )
    actual_rows = shared_identity_track_split(spark, data_dir).collect()

    tracks_by_label = defaultdict(set)
    for row in actual_rows:
        tracks_by_label[labelled_reports[row.record_id][0]].add(
            (row.is_shared, row.track_no, row.is_jump)
        )
    assert tracks_by_label == {
        "eastbound": {(True, 1, False)},
        "westbound": {(True, 2, False)},
        "without a course": {(True, 3, False)},
        "on its own number": {(False, 1, False)},
        "spike": {(True, None, True)},
    }
    assert len(actual_rows) == len(labelled_reports)
    assert sum(row.was_jump for row in actual_rows) > len(actual_rows) / 2
