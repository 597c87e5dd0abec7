"""DuckDB SQL equivalents of the queries in ``steps``."""

from seatrack.plans.inputs_sql import (
    CENTRE,
    CLOSEST,
    CLOSEST_TRACKS,
    FIXES,
    IN_PERIOD,
    HAS_VALID_COORDINATES,
    PAIR_COLUMNS,
    PAIRS,
    REPORTS,
    REJECTION_RULES,
    STEPS,
    WORLDWIDE_FIXES,
    cell,
    distance_km_from,
    proximity_join,
    name_or_mmsi,
)
from seatrack.plans.preparation_sql import CSV_HEADER_CHECK_SQL, HEADERS

_PAIR_KEY = "mmsi_a, mmsi_b, ts_a, ts_b"
_ALL_PAIRS = proximity_join(FIXES, 0.5, 500, 120)


def _filter_by_rule(rule: str, columns: str) -> str:
    return f"SELECT record_id, {columns} FROM ({REPORTS}) WHERE ({REJECTION_RULES[rule]}) IS NOT TRUE"


NORMALIZE_HEADERS_SQL = f"""
    SELECT file_name, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS cell,
        unnest(names) AS column_name
    FROM ({HEADERS})"""

REQUIRE_COLUMNS_SQL = f"""
    SELECT file_name,
        printf('%s: missing_columns; missing [%s], found [%s]', file_name, missing_required, columns_found) AS message
    FROM ({CSV_HEADER_CHECK_SQL}) WHERE missing_required != ''"""

LENIENT_CAST_SQL = f"SELECT record_id, mmsi, lat, lon, sog, cog FROM ({REPORTS})"
PARSE_TIMESTAMP_SQL = f"SELECT record_id, timestamp_text, ts FROM ({REPORTS}) JOIN ais_reports USING (record_id)"
PERIOD_FILTER_SQL = f"SELECT record_id, ts FROM ({REPORTS}) WHERE {IN_PERIOD}"

BBOX_FILTER_SQL = f"""
    SELECT record_id, lat, lon FROM (SELECT *, degrees(92600 / 6371000) * 1.000001 + 1e-9 AS arc FROM ({REPORTS}))
    WHERE abs(lat - 55.225) <= arc AND abs(lon - 14.245) <= degrees(asin(sin(radians(arc)) / cos(radians(55.225))))"""

HAVERSINE_DISTANCE_SQL = f"""
    SELECT record_id, lat, lon, {distance_km_from(*CENTRE)} AS distance_from_centre_km FROM ({REPORTS}) WHERE {HAS_VALID_COORDINATES}"""
RADIUS_FILTER_SQL = f"{HAVERSINE_DISTANCE_SQL} AND distance_from_centre_km <= 92.6"

DROP_INCOMPLETE_SQL = _filter_by_rule("incomplete", "mmsi, lat, lon")
VALID_COORDINATES_SQL = _filter_by_rule("bad_coordinates", "lat, lon")
DROP_SENTINELS_SQL = _filter_by_rule("sentinel", "lat, lon")
MAX_SPEED_FILTER_SQL = _filter_by_rule("too_fast", "sog")
MOVING_FILTER_SQL = _filter_by_rule("not_moving", "sog")
STATUS_FILTER_SQL = _filter_by_rule("idle_status", "nav_status")
TRANSMITTER_FILTER_SQL = _filter_by_rule("not_vessel", "mobile_type")
NAME_KEYWORD_FILTER_SQL = _filter_by_rule("rescue", "name")

PREVIOUS_FIX_SQL = (
    f"SELECT record_id, mmsi, ts, prev_ts, prev_lat, prev_lon FROM ({STEPS})"
)
STEP_DISTANCE_SQL = f"SELECT record_id, mmsi, ts, step_m FROM ({STEPS})"
IMPLIED_SPEED_SQL = f"SELECT record_id, mmsi, ts, gap_s, implied_kn FROM ({STEPS})"
GPS_JUMP_FILTER_SQL = f"SELECT record_id, mmsi, ts, lat, lon FROM ({WORLDWIDE_FIXES})"

TIME_BUCKET_SQL = (
    f"SELECT record_id, ts, date_trunc('minute', ts) AS bucket_ts FROM ({FIXES})"
)
GRID_CELL_SQL = f"SELECT record_id, lat, lon, {cell(0.01)} FROM ({FIXES})"

PAIR_DISTANCE_BAND_SQL = (
    f"SELECT record_id_a, record_id_b, {_PAIR_KEY}, distance_m FROM ({_ALL_PAIRS})"
)
PAIR_TIME_TOLERANCE_SQL = f"""
    SELECT time_diff_s, count(*) AS n_pairs, min(distance_m) AS closest_m FROM ({_ALL_PAIRS}) GROUP BY ALL"""
PAIR_DEDUP_SQL = f"SELECT record_id_a, record_id_b, {_PAIR_KEY} FROM ({PAIRS})"
MIDPOINT_TIME_SQL = f"SELECT {_PAIR_KEY}, event_ts FROM ({PAIRS})"
MIDPOINT_POSITION_SQL = f"SELECT {_PAIR_KEY}, (lat_a + lat_b) / 2 AS lat, (lon_a + lon_b) / 2 AS lon FROM ({PAIRS})"
CLOSEST_ENCOUNTER_SQL = f"SELECT {PAIR_COLUMNS} FROM ({CLOSEST})"

DISPLAY_NAME_SQL = f"""
    SELECT record_id, mmsi, {name_or_mmsi('name', 'mmsi')} AS display_name FROM ({REPORTS}) WHERE mmsi IS NOT NULL"""

TRAJECTORY_EXTRACT_SQL = f"SELECT role, record_id, mmsi, name, ts, lat, lon, sog, cog FROM ({CLOSEST_TRACKS})"
TRAJECTORY_ORDER_SQL = (
    f"SELECT mmsi, seq, record_id, ts FROM ({CLOSEST_TRACKS}) ORDER BY mmsi, seq"
)
MINUTES_FROM_EVENT_SQL = f"""
    SELECT role, seq, minutes_from_event, printf('%+.0f min', minutes_from_event) AS label FROM ({CLOSEST_TRACKS})"""
TRACK_ENDPOINTS_SQL = f"SELECT role, seq, record_id, mmsi, ts, lat, lon FROM ({CLOSEST_TRACKS}) WHERE seq IN (1, n)"
TRACK_SAMPLE_SQL = f"""
    SELECT role, seq, record_id, mmsi, ts, lat, lon FROM ({CLOSEST_TRACKS}) WHERE (seq - 1) % greatest(1, n // 4) = 0"""
