"""Synthetic test data. All vessels, names, incidents and malformed values are fictional."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CENTRE = (55.225, 14.245)
NOON = datetime(2021, 12, 5, 12)
SHARED_MMSI = 888
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

FIX_SCHEMA = "record_id BIGINT, mmsi BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE"

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_RAW_TEXT_COLUMNS = "timestamp_text mmsi latitude longitude sog cog ship_name navigational_status type_of_mobile"
_LIMIT_COLUMNS = "center_lat center_lon radius_nm min_sog_kn max_sog_kn max_implied_kn max_gap_h min_distance_m max_distance_m"
TABLE_SCHEMAS = {
    "ais_reports": {
        "record_id": _LONG,
        "received_at": _TIME,
        **dict.fromkeys(_RAW_TEXT_COLUMNS.split(), _TEXT),
    },
    "csv_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "static_messages": {
        "message_id": _LONG,
        "received_at": _TIME,
        "mmsi": _TEXT,
        "sent_at": _TIME,
        "ship_name": _TEXT,
        "call_sign": _TEXT,
        "ship_type": _TEXT,
        "length_m": _INT,
        "width_m": _INT,
    },
    "watch_notices": {
        "notice_id": _LONG,
        "noticed_at": _TIME,
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
        "mmsi_1": _TEXT,
        "mmsi_2": _TEXT,
        "verdict": _TEXT,
    },
    "sea_zones": {
        "zone_id": _LONG,
        "zone_name": _TEXT,
        "zone_kind": _TEXT,
        "corners": pa.list_(pa.struct({"lat": _DOUBLE, "lon": _DOUBLE})),
    },
    "run_settings": {
        "run_id": _LONG,
        "run_name": _TEXT,
        "start_ts": _TIME,
        "end_ts": _TIME,
        "exclude_rescue": pa.bool_(),
        "time_tolerance_s": _INT,
        **dict.fromkeys(_LIMIT_COLUMNS.split(), _DOUBLE),
    },
}


def at(seconds: float, origin: datetime = NOON) -> datetime:
    return origin + timedelta(seconds=seconds)


def offset_position(
    north_m: float = 0.0, east_m: float = 0.0, origin: tuple[float, float] = CENTRE
) -> tuple[float, float]:
    """Offset ``origin`` along a great circle, handling pole and antimeridian crossings."""
    lat = math.radians(origin[0])
    bearing = math.atan2(east_m, north_m)
    arc = math.hypot(north_m, east_m) / 6_371_000
    z = math.sin(lat) * math.cos(arc) + math.cos(lat) * math.sin(arc) * math.cos(
        bearing
    )
    x = math.cos(lat) * math.cos(arc) - math.sin(lat) * math.sin(arc) * math.cos(
        bearing
    )
    y = math.sin(arc) * math.sin(bearing)
    lon = origin[1] + math.degrees(math.atan2(y, x))
    return math.degrees(math.atan2(z, math.hypot(x, y))), (lon + 180) % 360 - 180


def great_circle_metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute great-circle distance from the chord length, independently of the library's formula."""

    def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1.0, math.dist(unit_vector(lat1, lon1), unit_vector(lat2, lon2)) / 2)
        )
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, interpreting datetimes as UTC."""
    struct = StructType.fromDDL(schema)
    utc_rows = [
        {
            name: (
                value.replace(tzinfo=timezone.utc)
                if isinstance(value, datetime)
                else value
            )
            for name, value in zip(struct.names, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(utc_rows, to_arrow_schema(struct)), struct
    )


def report(
    mmsi: int,
    ts: datetime,
    position: tuple[float, float] = CENTRE,
    delay_s: float = 0,
    **text,
) -> dict:
    """Build a raw AIS report for a vessel under way; ``text`` overrides any of its fields."""
    return {
        "received_at": at(delay_s, ts),
        "timestamp_text": f"{ts:%d/%m/%Y %H:%M:%S}",
        "mmsi": str(mmsi),
        "latitude": f"{position[0]:.7f}",
        "longitude": f"{position[1]:.7f}",
        "sog": "10.0",
        "cog": "90.0",
        "ship_name": f"SHIP {mmsi}",
        "navigational_status": "Under way using engine",
        "type_of_mobile": "Class A",
        **text,
    }


def numbered(reports: list[dict], first: int = 1) -> list[dict]:
    return [
        {**row, "record_id": record_id} for record_id, row in enumerate(reports, first)
    ]


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name]))


def write_tables(
    output_dir: Path, base_dir: Path | None = None, **rows_by_table: list[dict]
) -> str:
    """Write all input tables as Parquet, appending the given rows to those from ``base_dir`` if set."""
    for name in TABLE_SCHEMAS:
        table = create_arrow_table(name, rows_by_table.get(name, []))
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dense, dirty data around midnights, batch cutoffs, the antimeridian, both poles and the epoch."""
    rng = random.Random(seed)
    scenarios = [
        (CENTRE, datetime(2021, 11, 30, 23, 50), 4),
        (CENTRE, datetime(2021, 12, 10, 23, 35), 14),
        (CENTRE, datetime(2021, 12, 11, 5, 50), 6),
        (CENTRE, datetime(2021, 12, 20, 23, 40), 10),
        (offset_position(92_600), datetime(2021, 12, 31, 23, 45), 4),
        ((-12.4, 180.0), NOON, 5),
        ((90.0, 0.0), NOON, 5),
        ((-89.999, 40.0), NOON, 3),
        ((0.0, 0.0), datetime(1969, 12, 31, 23, 45), 4),
    ]
    reports = []
    for origin, start, n_vessels in scenarios:
        for vessel_index in range(n_vessels):
            mmsi = SHARED_MMSI if vessel_index % 3 == 0 else 100 + vessel_index
            voyage = _generate_voyage(rng, mmsi, origin, start)
            reports += voyage
            if vessel_index == 1:
                reports += [{**row, "mmsi": "99"} for row in voyage]
    reports += [report(107, datetime(2021, 12, 10, 23, 59, 59))] * 40
    record_ids = rng.sample(range(-(10**12), 0), len(reports))
    return {
        "ais_reports": [
            {**row, "record_id": record_id}
            for row, record_id in zip(reports, record_ids)
        ],
        "csv_lines": _generate_csv_lines(rng, reports[:900]),
        "static_messages": _generate_messages(
            rng, [start for _, start, _ in scenarios]
        ),
        "watch_notices": _generate_notices(rng, scenarios),
        "sea_zones": _generate_zones(rng),
        "run_settings": _runs(),
    }


_MALFORMED_VALUES = {
    "timestamp_text": [
        None,
        "",
        "n/a",
        "31/11/2021 00:00:00",
        "1/12/2021 00:00:00",
        "2021-12-10T23:50:00",
        "10/12/2021 24:00:00",
        " 10/12/2021 23:50:00",
        "10/12/2021 23:50:00.0",
        "2021-12/10 23:50:00",
        "10-12-2021 23:50:00",
        "10/12/2021 23:59:60",
        "10/12/2041 23:50:00",
        "１0/12/2021 23:50:00",
    ],
    "mmsi": [
        None,
        "",
        "x",
        "101.7",
        "101.0",
        "\t0101 ",
        "+101",
        "-5",
        "1e2",
        "9" * 19,
        "١٠١",
        "101\xa0",
        "\x01101",
    ],
    "latitude": [
        None,
        "91",
        "-91",
        "55,2",
        "NaN",
        "-Infinity",
        "55.225d",
        "0x1p3",
        " 55.225\n",
        "5.5225e1",
        "5.5.2",
    ],
    "longitude": [
        None,
        "181",
        "0",
        "-0",
        "0.0",
        "inf",
        "14.245f",
        "+14.245",
        "1_4",
        ".",
    ],
    "sog": [
        None,
        "102.3",
        "-1",
        "nan",
        "50",
        "50.1",
        "0.5",
        ".49",
        "1e400",
        "fast",
        "3.",
    ],
    "cog": [None, "360", "360.1", "-0.1", "0", "NAN", "?"],
    "ship_name": [
        None,
        "",
        " ",
        "Unknown",
        "\tNONE\xa0",
        "nan",
        "\u3000Ægir  II ",
        "SeaRescuer",
        "x" * 1500,
    ],
    "navigational_status": [
        None,
        "MOORED",
        "Moored ",
        "At anchor",
        "aground",
        "Not under command",
    ],
    "type_of_mobile": [None, "Base Station", "ATON", " AtoN", "SAR Airborne"],
}


def _generate_voyage(
    rng: random.Random, mmsi: int, origin: tuple[float, float], start: datetime
) -> list[dict]:
    """Generate a random track near ``origin`` with stops, outliers, duplicates and boundary-value gaps and delays."""
    north = rng.uniform(-700, 700)
    east = rng.uniform(-700, 700)
    course = rng.uniform(0, 360)
    ts = at(rng.randrange(0, 120, 10), start)
    sog = 6.0
    reports = []
    for _ in range(80):
        step_s = rng.choice([10, 30, 30, 60])
        gaps_s = [120, 300, 301, 600, 601, 900, 1800, 1801, 21_600, 21_601]
        ts = at(rng.choice(gaps_s) if rng.random() < 0.035 else step_s, ts)
        if rng.random() < 0.07:
            sog = rng.choice([0.1, 0.1, 1.0, 6.0, 14.0])
        bearing_to_origin = math.degrees(math.atan2(-east, -north))
        course = (
            bearing_to_origin if math.hypot(north, east) > 900 else course
        ) + rng.uniform(-20, 20)
        north += sog * 0.5144 * step_s * math.cos(math.radians(course))
        east += sog * 0.5144 * step_s * math.sin(math.radians(course))
        offsets = rng.choices(
            [[0], [0, 0], [0, 37], [9_000], [9_000, 9_000], [9_000, 0]],
            [80, 8, 6, 3, 1, 2],
        )[0]
        for offset in offsets:
            delay_s = rng.choices(
                [0, 2.5, 200, 600, 600.000001, -0.5, 86_400, 11 * 86_400],
                [40, 30, 12, 6, 2, 2, 4, 4],
            )
            date_format = rng.choice(["%d/%m/%Y", "%Y-%m-%d", "%Y/%m/%d"])
            row = report(
                mmsi,
                ts,
                offset_position(north + offset, east, origin),
                delay_s[0],
                sog=str(sog),
                cog=f"{course % 360:.1f}",
            )
            row["timestamp_text"] = ts.strftime(f"{date_format} %H:%M:%S")
            if mmsi == 104 and rng.random() < 0.6:
                row["ship_name"] = "Rescue 4"
            if rng.random() < 0.12:
                field = rng.choice(list(_MALFORMED_VALUES))
                row[field] = rng.choice(_MALFORMED_VALUES[field])
            reports.append(row)
    return reports


def _generate_csv_lines(rng: random.Random, reports: list[dict]) -> list[dict]:
    default_columns = "timestamp_text type_of_mobile mmsi latitude longitude navigational_status sog cog ship_name"
    layouts = {
        "aisdk-2021-12-10_a.csv": (
            "\ufeff# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,SOG,COG,Name",
            default_columns,
        ),
        "aisdk-2021-12-10_b.csv": (
            "NAME,sog, longitude ,_Latitude_,mmsi,#timestamp,",
            "ship_name sog longitude latitude mmsi timestamp_text",
        ),
        "aisdk-2021-12-.csv": (
            "Timestamp,MMSI,Latitude,Longitude",
            "timestamp_text mmsi latitude longitude",
        ),
        "aisdk-2021-12-11_c.csv": (
            "Timestamp,MMSI,Latitude,Longitude,a b,A-B",
            "timestamp_text mmsi latitude longitude",
        ),
        "aisdk-2021-12-11_d.csv": ("Timestamp;MMSI;Latitude;Longitude", "mmsi"),
        "aisdk-2021-12-11_e.csv": ("", "mmsi"),
        "AISDK-2021-12-11_f.csv": (
            "Timestamp,MMSI,Latitude,Longitude",
            "timestamp_text mmsi latitude longitude",
        ),
    }
    lines_by_file = {name: [header] for name, (header, _) in layouts.items()}
    for row in reports:
        name = rng.choices(list(layouts), [8, 6, 3, 1, 1, 1, 1])[0]
        values = [
            (row[column] or "").replace("\n", " ")
            for column in layouts[name][1].split()
        ]
        line = ",".join(
            f'"{value}, THE\\"' if value.startswith("SHIP 10") else value
            for value in values
        )
        line_variants = [
            line,
            "",
            line[:15].replace('"', ""),
            line + ",surplus,fields",
            layouts[name][0],
            ",,,",
            "# junk",
        ]
        lines_by_file[name].append(
            rng.choices(line_variants, [88, 2, 2, 2, 2, 2, 2])[0]
        )
    lines_by_file["aisdk-2021-12-12_g.csv"] = ["Timestamp,MMSI,Latitude,Longitude"]
    return [
        {"file_name": name, "line_no": 3 + 2 * index, "line_text": line}
        for name, lines in lines_by_file.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _generate_messages(rng: random.Random, start_times: list[datetime]) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(-(10**6), 0), 300):
        sent_at = at(rng.randrange(-3, 4) * 900, rng.choice(start_times))
        messages.append(
            {
                "message_id": message_id,
                "received_at": at(rng.choice([0, 5, 12 * 86_400]), sent_at),
                "mmsi": rng.choice(
                    [str(SHARED_MMSI)] * 4
                    + ["101", " 0102", "104", "105", "107", "x", None]
                ),
                "sent_at": rng.choices([sent_at, at(0.25, sent_at), None], [16, 3, 1])[
                    0
                ],
                "ship_name": rng.choice(
                    [
                        None,
                        "ALBA",
                        " ALBA ",
                        "Alba",
                        "BORA",
                        "unknown",
                        "",
                        "undefined",
                        "\tBORA",
                    ]
                ),
                "call_sign": rng.choice([None, "XQ1", " XQ2", "NaN"]),
                "ship_type": rng.choice(
                    [None, "Cargo", " TANKER ", "Undefined", "", "none", "Ålfiske"]
                ),
                "length_m": rng.choice([None, 0, -3, 40, 90]),
                "width_m": rng.choice([None, 0, 12]),
            }
        )
    return messages + messages[::7]


def _generate_notices(rng: random.Random, scenarios: list[tuple]) -> list[dict]:
    mmsi_values = [
        str(SHARED_MMSI),
        "99",
        "101",
        " 102",
        "104",
        "105",
        "107",
        "555",
        "x",
        None,
    ]
    notices = []
    for notice_id in range(-90, 0):
        origin, start, _ = rng.choice(scenarios)
        lat, lon = offset_position(
            rng.uniform(-1500, 1500), rng.uniform(-1500, 1500), origin
        )
        notices.append(
            {
                "notice_id": notice_id,
                "noticed_at": (
                    None
                    if notice_id == -7
                    else at(rng.randrange(0, 3000, 10) + rng.choice([0, 0, 0.5]), start)
                ),
                "latitude": rng.choices([lat, None, math.nan, 95.0], [20, 1, 1, 1])[0],
                "longitude": lon,
                "mmsi_1": rng.choice(mmsi_values),
                "mmsi_2": rng.choice(mmsi_values[:6]),
                "verdict": rng.choice(
                    [None, "routine", "routine", "towing", "collision"]
                ),
            }
        )
    return notices


def _generate_zones(rng: random.Random) -> list[dict]:
    def make_star_polygon(north_m: float, east_m: float, n_corners: int) -> list[dict]:
        centre = offset_position(north_m, east_m)
        corners = []
        for index in range(n_corners):
            angle = 2 * math.pi * index / n_corners
            radius_m = rng.uniform(150, 600)
            corners.append(
                dict(
                    zip(
                        ("lat", "lon"),
                        offset_position(
                            radius_m * math.cos(angle),
                            radius_m * math.sin(angle),
                            centre,
                        ),
                    )
                )
            )
        return corners

    def make_box(south: float, west: float, north: float, east: float) -> list[dict]:
        return [
            {"lat": lat, "lon": lon}
            for lat, lon in [(south, west), (south, east), (north, east), (north, west)]
        ]

    zones = [
        ("harbour", make_star_polygon(400, 0, 9)),
        ("harbour", make_star_polygon(-400, 200, 60)[::-1]),
        ("harbour", make_star_polygon(0, -500, 3)),
        ("anchorage", make_star_polygon(300, 400, 12)),
        ("lane", rng.sample(make_star_polygon(0, 0, 8), 8)),
        ("Harbour", make_box(-1.5, -2.5, 1.5, 0.001)),
        (None, make_box(89.998, -190.0, 95.0, 20.0)),
        ("harbour", make_star_polygon(0, 0, 2)),
        ("harbour", [*make_star_polygon(0, 0, 5), None]),
        ("harbour", [*make_star_polygon(0, 0, 5), {"lat": None, "lon": 14.0}]),
        ("harbour", None),
    ]
    return [
        {
            "zone_id": -index,
            "zone_name": f"Zone {index}" if index % 2 else None,
            "zone_kind": kind,
            "corners": corners,
        }
        for index, (kind, corners) in enumerate(zones, 1)
    ]


def _runs() -> list[dict]:
    edge_case_settings = [
        {
            "radius_nm": 20_000.0,
            "start_ts": datetime(1900, 1, 1),
            "end_ts": datetime(2000, 1, 1),
        },
        {"center_lat": -90.0, "center_lon": 0.0, "min_distance_m": 100.0},
        {
            "center_lat": 124.775,
            "center_lon": 194.245,
            "radius_nm": 1.0,
            "time_tolerance_s": 0,
        },
        {"radius_nm": 1.0, "min_distance_m": 0.0, "max_distance_m": 0.0},
        {"radius_nm": 1.0, "time_tolerance_s": -1},
        {"radius_nm": -1.0},
        {"min_sog_kn": 20.0, "max_sog_kn": 5.0},
        {"start_ts": datetime(2021, 12, 31), "end_ts": datetime(2021, 10, 1)},
    ]
    return [
        {"run_id": -index, **settings}
        for index, settings in enumerate(edge_case_settings, 1)
    ]
