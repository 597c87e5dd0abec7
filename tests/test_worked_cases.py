"""Query tests on two small synthetic scenarios, with expected results derived by hand from each query's purpose."""

import pytest

from seatrack.plans import encounters, search, traffic
from tests.compare import records
from tests.made_up import at, offset_position, numbered, report, write_tables

WEST_QUAY = (55.005, 14.005)
NOTCH = (55.025, 14.025)
EAST_QUAY = (55.005, 14.105)
UNCHARTED = (55.505, 14.505)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in records(df.selectExpr(*columns)))


def make_zone(
    zone_id: int, name: str | None, kind: str, *vertices: tuple[float, float]
) -> dict:
    points = [{"lat": lat, "lon": lon} for lat, lon in vertices]
    return {"zone_id": zone_id, "zone_name": name, "zone_kind": kind, "corners": points}


@pytest.fixture(scope="module")
def harbours(tmp_path_factory) -> str:
    """Write the harbour scenario and return its data directory.

    The zones are an L-shaped western harbour whose notch is open water, an eastern harbour inside a
    shipping lane, and a degenerate polygon with zero area.
    """
    zones = [
        make_zone(
            1,
            "West",
            "harbour",
            (55, 14),
            (55, 14.03),
            (55.01, 14.03),
            (55.01, 14.01),
            (55.03, 14.01),
            (55.03, 14),
        ),
        make_zone(
            2, None, "harbour", (55, 14.1), (55, 14.11), (55.01, 14.11), (55.01, 14.1)
        ),
        make_zone(3, "Lane", "lane", (54.9, 14.08), (54.9, 14.13), (55.2, 14.105)),
        make_zone(4, "Line", "harbour", (55.5, 14.5), (55.51, 14.51)),
    ]
    moving_tracks = {
        1: [
            (0, WEST_QUAY),
            (100, WEST_QUAY),
            (700, NOTCH),
            (1_100, EAST_QUAY),
            (4_100, WEST_QUAY),
            (8_100, EAST_QUAY),
        ],
        2: [
            (0, WEST_QUAY),
            (21_600, WEST_QUAY),
            (43_201, WEST_QUAY),
            (45_201, EAST_QUAY),
        ],
    }
    # Vessels 5 and 6 stop in diagonally adjacent grid cells; vessel 7 is below the ten-minute minimum dwell time.
    stops = [
        (4, WEST_QUAY, 600),
        (5, UNCHARTED, 600),
        (6, (55.515, 14.515), 900),
        (7, (55.805, 14.805), 599),
    ]
    reports = [
        report(mmsi, at(second), position)
        for mmsi, fixes in moving_tracks.items()
        for second, position in fixes
    ]
    reports += [
        report(mmsi, at(second), position, sog="0.1")
        for mmsi, position, dwell_s in stops
        for second in (0, dwell_s)
    ]
    return write_tables(
        tmp_path_factory.mktemp("harbours"),
        ais_reports=numbered(reports),
        sea_zones=zones,
    )


def test_zone_visit_ends_on_exit_or_gap_over_six_hours(spark, harbours):
    assert collect_sorted_rows(
        traffic.zone_visits(spark, harbours),
        "zone_id",
        "mmsi",
        "entry_ts",
        "exit_ts",
        "n_fixes",
    ) == [
        (1, 1, at(0), at(100), 2),
        (1, 1, at(4_100), at(4_100), 1),
        (1, 2, at(0), at(21_600), 2),
        (1, 2, at(43_201), at(43_201), 1),
        (1, 4, at(0), at(600), 2),
        *(
            (zone_id, mmsi, at(t), at(t), 1)
            for zone_id in (2, 3)
            for mmsi, t in [(1, 1_100), (1, 8_100), (2, 45_201)]
        ),
    ]


def test_harbour_flows_aggregate_trips_by_origin_and_destination(spark, harbours):
    # The eastbound trips take 1,000, 2,000 and 4,000 seconds; the only westbound trip takes 3,000.
    assert collect_sorted_rows(traffic.harbour_flows(spark, harbours), "*") == [
        (1, 2, "West", None, 3, 2, 2_000.0),
        (2, 1, None, "West", 1, 1, 3_000.0),
    ]


def test_adjacent_berthing_cells_merge_into_one_uncharted_area(spark, harbours):
    assert collect_sorted_rows(
        traffic.berthing_area_discovery(spark, harbours), "*"
    ) == [
        (5500, 1400, 1, 1, 1, *WEST_QUAY, True),
        (5550, 1450, 2, 2, 2, pytest.approx(55.51), pytest.approx(14.51), False),
    ]


@pytest.fixture(scope="module")
def meetings(tmp_path_factory) -> str:
    """Write the encounter scenario and return its data directory.

    It contains four encounters an hour apart, two of which involve rescue vessels, and a vessel that
    passes another during a reporting gap.
    """

    def make_encounter(
        hour: int, mmsi_a: int, distance_m: float, cogs: tuple[str, str], **overrides_a
    ) -> list[dict]:
        ts = at(3_600 * hour)
        return [
            report(mmsi_a, ts, cog=cogs[0], **overrides_a),
            report(mmsi_a + 1, ts, offset_position(distance_m), cog=cogs[1]),
        ]

    reports = [
        *make_encounter(0, 1, 100, ("0", "90"), ship_name="Rescue One"),
        *make_encounter(1, 3, 200, ("10", "212.5"), ship_name=None),
        *make_encounter(2, 5, 300, ("350", "12.5")),
        *make_encounter(3, 7, 400, ("360", "90")),
        report(3, at(-900_000), ship_name="SEA RESCUE"),
        report(9, at(7_200), navigational_status="Moored"),
        report(10, at(7_200), offset_position(9_000)),
        *(
            report(20, at(second), offset_position(40_000 + 5 * second))
            for second in (0, 3_600)
        ),
        *(
            report(21, at(second), offset_position(46_000, 700), sog="0")
            for second in (1_200, 1_260, 3_000)
        ),
    ]
    message_rows = [
        (5, 0, " Pilot ", 20),
        (5, 7_201, "Tanker", None),
        (6, 7_200, "CARGO", 50),
        (6, 7_200, "Undefined", 0),
    ]
    message_rows.append((8, 0, None, 80))
    messages = [
        dict(
            message_id=n,
            received_at=at(0),
            mmsi=str(mmsi),
            sent_at=at(second),
            ship_type=ship_type,
            length_m=length_m,
        )
        for n, (mmsi, second, ship_type, length_m) in enumerate(message_rows)
    ]
    notice_rows = [
        ("6", " 005", 7_800),
        ("5", "6", 7_801),
        *(("5", mmsi_2, 7_200) for mmsi_2 in ("9", "10", "5", "?")),
    ]
    notices = [
        dict(notice_id=n, noticed_at=at(t), mmsi_1=mmsi_1, mmsi_2=mmsi_2)
        for n, (mmsi_1, mmsi_2, t) in enumerate(notice_rows)
    ]
    data_dir = tmp_path_factory.mktemp("meetings")
    return write_tables(
        data_dir,
        ais_reports=numbered(reports),
        static_messages=messages,
        watch_notices=notices,
    )


def test_encounter_classification_handles_boundary_angles_and_as_of_ship_types(
    spark, meetings
):
    columns = ("mmsi_a", "angle_deg", "geometry", "type_a", "type_b")
    assert collect_sorted_rows(
        encounters.classified_encounters(spark, meetings), *columns
    ) == [
        (3, 157.5, "head_on", "unknown", "unknown"),
        (5, 22.5, "overtaking", "pilot", "cargo"),
        (7, None, "unknown", "unknown", "unknown"),
    ]


def test_clearance_is_relative_to_longer_known_vessel_length(spark, meetings):
    assert collect_sorted_rows(
        encounters.encounter_clearance(spark, meetings),
        "mmsi_a",
        "round(ship_lengths, 2)",
    ) == [(3, None), (5, 6.0), (7, 5.0)]


def test_notice_detection_check_reports_each_miss_reason(spark, meetings):
    actual_df = encounters.notice_detection_check(spark, meetings)
    outcomes = collect_sorted_rows(
        actual_df, "notice_id", "outcome", "n_pairs", "round(closest_m)"
    )
    miss_reasons = ["not_heard", "filtered_out", "not_close", "unusable", "unusable"]
    assert outcomes == [
        (0, "detected", 1, 300),
        *(
            (notice_id, reason, 0, None)
            for notice_id, reason in enumerate(miss_reasons, 1)
        ),
    ]


def test_unnamed_rescue_report_is_dropped_only_by_vessel_level_exclusion(
    spark, meetings
):
    assert collect_sorted_rows(
        search.rescue_exclusion_effect(spark, meetings),
        "* EXCEPT (distance_m)",
        "round(distance_m)",
    ) == [
        ("by_report", 10, 3, 3, 3, 4, 200),
        ("by_vessel", 9, 2, 2, 5, 6, 300),
        ("off", 11, 4, 4, 1, 2, 100),
    ]


def test_unseen_encounter_is_inferred_by_interpolating_across_reporting_gap(
    spark, meetings
):
    candidates_df = traffic.unseen_encounter_candidates(spark, meetings)
    assert collect_sorted_rows(
        candidates_df, "* EXCEPT (presumed_distance_m)", "round(presumed_distance_m)"
    ) == [(20, at(0), 21, at(1_200), at(1_260), 700)]
