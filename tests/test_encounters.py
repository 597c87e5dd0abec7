"""Tests on small synthetic encounters whose expected results can be computed by hand."""

import math
from datetime import datetime

import pytest

from seatrack.operators.give_way import evaluate_give_way_actions
from seatrack.plans import encounters, traffic
from tests.compare import records
from tests.made_up import at, create_df, offset_position, numbered, report, write_tables

MIDNIGHT = datetime(2021, 12, 6)
TEN_KNOTS_MPS = 10 * 1852 / 3600


def make_straight_track(
    mmsi: int,
    cog: float,
    seconds: range,
    offset_m: tuple[float, float] = (0, 0),
    **overrides,
) -> list[dict]:
    """Build a straight ten-knot track that is ``offset_m`` metres (north, east) from the centre at midnight."""
    north_mps = TEN_KNOTS_MPS * math.cos(math.radians(cog))
    east_mps = TEN_KNOTS_MPS * math.sin(math.radians(cog))
    return [
        report(
            mmsi,
            at(t, MIDNIGHT),
            offset_position(offset_m[0] + north_mps * t, offset_m[1] + east_mps * t),
            cog=str(cog),
            **overrides,
        )
        for t in seconds
    ]


@pytest.fixture(scope="module")
def collision(tmp_path_factory) -> str:
    """Vessel 1 heads north and vessel 2 west. They collide at midnight, between reports, and vessel 2 stops."""
    stopped_reports = [
        report(2, at(t, MIDNIGHT), offset_position(0, -60), sog="0.1")
        for t in range(70, 700, 60)
    ]
    reports = [
        *make_straight_track(1, 0, range(-585, 700, 60)),
        *make_straight_track(2, 270, range(-590, 11, 60)),
        *stopped_reports,
    ]
    return write_tables(
        tmp_path_factory.mktemp("collision"), ais_reports=numbered(reports)
    )


def test_synchronised_distance_is_smaller_than_reported_distance(spark, collision):
    (episode,) = records(encounters.synchronised_closest_approach(spark, collision))
    assert episode["reported_m"] == pytest.approx(
        TEN_KNOTS_MPS * math.hypot(15, 10), abs=0.1
    )
    assert (episode["synchronised_m"], episode["synchronised_ts"]) == (
        pytest.approx(0, abs=0.1),
        MIDNIGHT,
    )


def test_collision_course_warnings_start_before_midnight_collision(spark, collision):
    (warning,) = records(encounters.collision_course_warnings(spark, collision))
    assert (warning["n_warnings"], warning["first_warning_ts"]) == (
        4,
        at(-225, MIDNIGHT),
    )
    assert warning["min_projected_m"] < 1


def test_collision_suspects_use_low_speed_reports_dropped_by_cleaning(spark, collision):
    (suspect,) = encounters.collision_suspects(spark, collision).collect()
    assert (suspect.outcome_a, suspect.outcome_b, suspect.sog_after_b) == (
        "sailed_on",
        "slowed",
        0.1,
    )


def test_flags_failure_to_give_way_to_starboard_vessel(spark, collision):
    (crossing,) = encounters.give_way_check(spark, collision).collect()
    assert (crossing.give_way_mmsi, crossing.took_action) == (1, False)


def test_give_way_vessel_depends_on_bearing_and_closing_range(spark):
    def make_crossing(
        scenario_id: int,
        start: tuple[float, float],
        cog: float,
        own_cogs: tuple = (0, 0),
    ) -> list[tuple]:
        """Build two tracks: one northbound from the centre, one on course ``cog`` from ``start`` (metres north, east)."""
        own_fixes = [
            (
                10 * scenario_id + 1,
                at(60 * n),
                *offset_position(60 * TEN_KNOTS_MPS * n),
                10.0,
                c,
            )
            for n, c in enumerate(own_cogs)
        ]
        displacement_m = [
            60 * TEN_KNOTS_MPS * trig_fn(math.radians(cog))
            for trig_fn in (math.cos, math.sin)
        ]
        positions = [
            offset_position(*start),
            offset_position(start[0] + displacement_m[0], start[1] + displacement_m[1]),
        ]
        return own_fixes + [
            (10 * scenario_id + 2, at(60 * n), *position, 10.0, cog)
            for n, position in enumerate(positions)
        ]

    scenarios = {
        "to starboard": make_crossing(1, (900, 900), 270, own_cogs=(0, 40)),
        "to port": make_crossing(2, (900, -900), 90),
        "already past": make_crossing(3, (400, -100), 270),
        "diverging": make_crossing(4, (100, 300), 90),
        "heard only once": make_crossing(5, (900, 900), 270, own_cogs=(0,)),
    }
    fixes = [fix for scenario in scenarios.values() for fix in scenario]
    tracks_df = create_df(
        spark,
        "mmsi BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE",
        fixes,
    )
    episodes_df = create_df(
        spark,
        "mmsi_a BIGINT, mmsi_b BIGINT, start_ts TIMESTAMP, closest_ts TIMESTAMP, distance_m DOUBLE",
        [
            (10 * scenario_id + 1, 10 * scenario_id + 2, at(0), at(100), 400.0)
            for scenario_id in range(1, 6)
        ],
    )
    actions_df = evaluate_give_way_actions(episodes_df, tracks_df).select(
        "give_way_mmsi", "turn_deg", "took_action"
    )
    assert sorted(actions_df.collect()) == [
        (11, 40, True),
        (22, 0, False),
        (51, None, None),
    ]


def test_episodes_split_only_on_gaps_over_ten_minutes(spark, tmp_path):
    offsets_s = (-300, 300, 901)
    reports = [
        report(mmsi, at(t, MIDNIGHT), offset_position(100 * mmsi))
        for mmsi in (1, 2)
        for t in offsets_s
    ]
    episodes_df = encounters.encounter_episodes(
        spark, write_tables(tmp_path, ais_reports=numbered(reports))
    )
    assert sorted(
        (row["start_ts"], row["end_ts"], row["n_pairs"]) for row in records(episodes_df)
    ) == [
        (at(-300, MIDNIGHT), at(300, MIDNIGHT), 2),
        (at(901, MIDNIGHT), at(901, MIDNIGHT), 1),
    ]


def test_counts_distinct_other_vessels_strictly_within_reporting_gap(spark, tmp_path):
    times_by_mmsi = {
        2: (0, 5_000),
        3: (1,),
        4: (4_999,),
        5: (-9, 700, 1_400, 4_000, 9_000),
        6: (-1, 5_001),
    }
    other_reports = [
        report(mmsi, at(t), sog="0")
        for mmsi, times in times_by_mmsi.items()
        for t in times
    ]
    reports = [
        report(1, at(0)),
        report(1, at(5_000)),
        report(7, at(50), offset_position(30_000)),
        *other_reports,
    ]
    (gap,) = traffic.reporting_gaps(
        spark, write_tables(tmp_path, ais_reports=numbered(reports))
    ).collect()
    assert (gap.mmsi, gap.gap_s, gap.n_others_heard) == (1, 5_000, 3)
