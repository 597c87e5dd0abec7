"""Boundary tests for the time range, area, row-level and position jump filters."""

from datetime import datetime

from seatrack.operators import filters
from seatrack.operators.cleaning import drop_jumps
from seatrack.plans import inputs
from seatrack.settings import DEFAULT_SETTINGS
from tests.made_up import (
    FIX_SCHEMA,
    NOON,
    at,
    create_df,
    offset_position,
    numbered,
    report,
    write_tables,
)


def test_filter_valid_reports_keeps_boundary_values(spark, tmp_path):
    valid_reports = [
        report(1, datetime(2021, 12, 1)),
        report(1, datetime(2021, 12, 31, 23, 59, 59)),
        report(1, NOON, offset_position(92_599)),
        report(1, NOON, offset_position(2_000, -92_577)),
        *(report(1, NOON, sog=sog) for sog in (None, "0.5", "50")),
        *(report(1, NOON, navigational_status=status) for status in (None, "Moored ")),
        report(1, NOON, ship_name=None, type_of_mobile=None),
    ]
    invalid_reports = [
        report(1, datetime(2021, 11, 30, 23, 59, 59)),
        report(1, datetime(2022, 1, 1)),
        report(1, NOON, offset_position(92_601)),
        report(1, NOON, offset_position(80_000, 80_000)),
        *(report(1, NOON, sog=sog) for sog in ("0.4", "50.1", "NaN")),
        report(1, NOON, navigational_status="MOORED"),
        report(1, NOON, type_of_mobile="AtoN"),
        report(1, NOON, ship_name="SeaRESCUEr"),
        report(1, NOON, latitude=None),
        report("x", NOON),
    ]
    data_dir = write_tables(
        tmp_path, ais_reports=numbered(valid_reports + invalid_reports)
    )
    filtered_df = filters.filter_valid_reports(inputs.reports(spark, data_dir))
    assert sorted(row.record_id for row in filtered_df.collect()) == list(
        range(1, len(valid_reports) + 1)
    )


def test_bounding_box_contains_search_circle_at_any_location(spark):
    for centre in [(55.0, 14.0), (-12.0, 180.0), (89.5, 30.0), (-89.1, -179.0)]:
        settings = DEFAULT_SETTINGS.but(center_lat=centre[0], center_lon=centre[1])
        boundary_points = [
            offset_position(92_599 * north / 5, 92_599 * east / 5, centre)
            for north, east in [(5, 0), (-5, 0), (0, 5), (3, -4), (-4, 3)]
        ]
        assert create_df(spark, "lat DOUBLE, lon DOUBLE", boundary_points).filter(
            filters.in_bounding_box(settings)
        ).count() == len(boundary_points)


def test_drop_jumps_edge_cases(spark):
    outlier = offset_position(1_852_000)
    cases = {
        "a spike takes the next good fix with it": (
            [
                (0, offset_position()),
                (40, outlier),
                (80, offset_position()),
                (120, offset_position()),
            ],
            [0, 3],
        ),
        "a bad first fix stays": (
            [(0, outlier), (40, offset_position()), (80, offset_position())],
            [0, 2],
        ),
        "a fix in the same second stays": (
            [(0, offset_position()), (0, outlier)],
            [0, 1],
        ),
        "six hours are checked": ([(0, offset_position()), (21_600, outlier)], [0]),
        "a longer gap is not": ([(0, offset_position()), (21_601, outlier)], [0, 1]),
        "just under the limit": (
            [(0, offset_position()), (3_600, offset_position(80 * 1852 - 1))],
            [0, 1],
        ),
        "just over the limit": (
            [(0, offset_position()), (3_600, offset_position(80 * 1852 + 1))],
            [0],
        ),
    }
    rows = [
        (record_id, mmsi, at(offset_s), *position)
        for mmsi, (track, _) in enumerate(cases.values())
        for record_id, (offset_s, position) in enumerate(track)
    ]
    cleaned_rows = drop_jumps(create_df(spark, FIX_SCHEMA, rows)).collect()
    for mmsi, (case, (_, expected)) in enumerate(cases.items()):
        assert (
            sorted(row.record_id for row in cleaned_rows if row.mmsi == mmsi)
            == expected
        ), case
