"""Tests for scalar functions on hand-picked values. All malformed input is synthetic."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from seatrack.functions import clock, geo, names, parsing
from seatrack.functions.sql import literal
from tests.compare import records
from tests.made_up import create_df, great_circle_metres, offset_position


def evaluate_expression(spark, expression: str, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["value"]
        for row in records(
            create_df(spark, schema, rows).selectExpr(f"{expression} AS value")
        )
    ]


def assert_evaluates_to(spark, expression: str, schema: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, schema, expected)))
        == expected
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    expected_ts = datetime(2021, 12, 1, 3, 6, 40)
    valid = ["01/12/2021 03:06:40", "2021-12-01 03:06:40", "2021/12/01 03:06:40"]
    invalid = [
        None,
        "",
        "31/11/2021 00:00:00",
        "29/02/2021 00:00:00",
        "1/12/2021 03:06:40",
        "01-12-2021 03:06:40",
        "2021-12-01T03:06:40",
        "2021-12-01 03:06",
        "2021-12-01 03:06:40.5",
        "2021-12-01 03:06:40 ",
        "2021-12-01 24:00:00",
        "2021-12-01 03:06:60",
        "0000-01-01 00:00:00",
        "+021-12-01 03:06:40",
    ]
    # The last timestamp falls in a DST gap in the test session's time zone.
    edge_cases = {
        "29/02/2020 00:00:00": datetime(2020, 2, 29),
        "14/03/2021 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    assert_evaluates_to(
        spark,
        parsing.parse_timestamp("x"),
        "x STRING",
        dict.fromkeys(valid, expected_ts) | dict.fromkeys(invalid) | edge_cases,
    )


def test_parse_long(spark):
    valid = {
        " 12\t": 12,
        "007": 7,
        "+5": 5,
        "-5": -5,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        "x",
        "123.7",
        "1.0",
        "1e3",
        "9223372036854775808",
        "1 2",
        "12L",
        "\x0112",
        "\x7f12",
        "١٢",
        "+",
    ]
    assert_evaluates_to(
        spark, parsing.parse_long("x"), "x STRING", valid | dict.fromkeys(invalid)
    )


def test_parse_double(spark):
    valid = {
        " 55.5\n": 55.5,
        "-.5": -0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        "INF": math.inf,
        "-infinity": -math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "55,2",
        "1d",
        "1F",
        "0x1p3",
        "1e",
        "1.2.3",
        "\x001",
        "1\xa0",
        "1_0",
        "infinite",
    ]
    assert_evaluates_to(
        spark, parsing.parse_double("x"), "x STRING", valid | dict.fromkeys(invalid)
    )
    assert all(
        map(
            math.isnan,
            evaluate_expression(
                spark, parsing.parse_double("x"), "x STRING", ["NaN", " nan ", "NAN"]
            ),
        )
    )


POSITION_PAIR_SCHEMA = "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"


def test_great_circle_distance(spark):
    expected = {
        (55.0, 14.0, 55.0, 14.0): 0,
        (55.0, 14.0, 56.0, 14.0): pytest.approx(111_194.927),
        (0.0, 179.999, 0.0, -179.999): pytest.approx(222.39, abs=0.01),
        (89.999, 0.0, 89.999, 180.0): pytest.approx(222.39, abs=0.01),
        (-12.0, -94.0, 12.0, 86.0): pytest.approx(20_015_086.8),
        (55.0, None, 55.0, 14.0): None,
    }
    assert_evaluates_to(
        spark,
        geo.distance_m("lat1", "lon1", "lat2", "lon2"),
        POSITION_PAIR_SCHEMA,
        expected,
    )


def test_destination_inverts_bearing_and_distance(spark):
    position_pairs = [
        (*start, *offset_position(700, east_m, start))
        for start in [(55.0, 14.0), (-3.0, 179.999), (89.999, 20.0)]
        for east_m in (-900, 900)
    ]
    columns = ("lat1", "lon1", "lat2", "lon2")
    lat, lon = geo.destination(
        "lat1", "lon1", geo.bearing(*columns), geo.distance_m(*columns)
    )
    for pair, destination in zip(
        position_pairs,
        evaluate_expression(
            spark, f"array({lat}, {lon})", POSITION_PAIR_SCHEMA, position_pairs
        ),
    ):
        assert great_circle_metres(*pair[2:], *destination) < 0.001
        assert -180 <= destination[1] < 180


def test_midpoint_longitude_handles_antimeridian(spark):
    expected = {
        (10.0, 20.0): 15.0,
        (179.0, -179.0): -180.0,
        (178.0, -179.0): 179.5,
        (-178.0, 179.0): -179.5,
    }
    assert_evaluates_to(
        spark, geo.midpoint_lon("a", "b"), "a DOUBLE, b DOUBLE", expected
    )


def test_cell_indices_and_timestamps_round_down_including_negative_values(spark):
    assert_evaluates_to(
        spark, geo.grid_cell_index("x", 0.01), "x DOUBLE", {0.019: 1, -0.001: -1}
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    assert_evaluates_to(
        spark,
        clock.time_bucket("x", 60),
        "x TIMESTAMP",
        {before_epoch: datetime(1969, 12, 31, 23, 59)},
    )
    assert_evaluates_to(
        spark,
        clock.utc_date("x"),
        "x TIMESTAMP",
        {before_epoch: date(1969, 12, 31), datetime(1970, 1, 1): date(1970, 1, 1)},
    )
    assert_evaluates_to(
        spark,
        clock.format_utc_timestamp("x"),
        "x TIMESTAMP",
        {before_epoch: "1969-12-31 23:59:59"},
    )
    assert_evaluates_to(
        spark,
        clock.midpoint_time("a", "b"),
        "a TIMESTAMP, b TIMESTAMP",
        {(before_epoch, datetime(1970, 1, 1)): before_epoch},
    )


def test_minute_labels_preserve_sign_and_round_half_to_even(spark):
    expected = {
        2.5: "+2 min",
        3.5: "+4 min",
        0.0: "+0 min",
        -0.2: "-0 min",
        -9.6: "-10 min",
    }
    assert_evaluates_to(spark, clock.format_minutes_label("x"), "x DOUBLE", expected)


def test_display_names(spark):
    invalid = dict.fromkeys([None, "", " \t", "Unknown", "\xa0NaN ", "none"], "MMSI 7")
    valid = {
        "\t Ægir  II\u3000": "Ægir  II",
        "NONE SUCH": "NONE SUCH",
        "a" + " " * 50_000 + "b": "a" + " " * 50_000 + "b",
    }
    assert_evaluates_to(
        spark, names.display_name("x", "7"), "x STRING", invalid | valid
    )


def test_column_names(spark):
    expected = {
        "\ufeff# Timestamp": "Timestamp",
        "a / b-c": "a_b_c",
        "\t_Next port/ETA_ ": "Next_port_ETA",
        "#": "",
    }
    assert_evaluates_to(spark, names.column_name("x"), "x STRING", expected)


def test_matches_glob(spark):
    expected = {
        "a-1x.csv": True,
        "bb-2.csv": True,
        "a-0.csv": False,
        "a-1.csv.tmp": False,
        "A-1.csv": False,
        "a-1xcsv": False,
    }
    assert_evaluates_to(
        spark, names.matches_glob("x", "{a,b?}-[!0]*.csv"), "x STRING", expected
    )


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's a \\n",
        "${env:HOME}",
        True,
        -3,
        -0.1,
        1e-9,
        math.inf,
        date(2021, 12, 1),
        datetime(2021, 12, 1, 0, 0, 0, 5),
    ]
    row = records(
        spark.range(1).selectExpr(
            *(f"{literal(value)} AS c{i}" for i, value in enumerate(values))
        )
    )[0]
    assert list(row.values()) == values
    tz_aware_ts = datetime(2021, 12, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_expression(spark, literal(tz_aware_ts), "x INT", [0]) == [
        datetime(2021, 12, 1)
    ]
