"""DuckDB SQL for the derived tables used by the reference queries. Shares no code with the operators."""

CENTRE = ("55.225::DOUBLE", "14.245::DOUBLE")
IN_PERIOD = (
    "ts BETWEEN TIMESTAMP '2021-12-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59'"
)
HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
CLOSEST_FIRST_ORDER = "round(distance_m, 6), time_diff_s, mmsi_a, mmsi_b, ts_a, ts_b"
PAIR_COLUMNS = """mmsi_a, mmsi_b, name_a, name_b, ts_a, ts_b, lat_a, lon_a, lat_b, lon_b, sog_a, sog_b,
    time_diff_s, event_ts, distance_m"""

REJECTION_RULES = {
    "incomplete": "mmsi IS NULL OR lat IS NULL OR lon IS NULL",
    "bad_coordinates": "lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180",
    "sentinel": "lat = 91 OR lon = 0",
    "too_fast": "sog > 50 OR isnan(sog)",
    "not_moving": "sog < 0.5",
    "idle_status": "lower(nav_status) IN ('at anchor', 'moored', 'aground', 'not under command')",
    "not_vessel": "lower(mobile_type) IN ('base station', 'aton')",
    "rescue": "contains(lower(name), 'rescue')",
}

_ASCII_SPACE = r"[\t-\r ]*"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def passes_rules(**overrides: str) -> str:
    return " AND ".join(
        f"({predicate}) IS NOT TRUE"
        for predicate in (REJECTION_RULES | overrides).values()
    )


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def distance_km_from(centre_lat: str, centre_lon: str) -> str:
    return f"CASE WHEN {HAS_VALID_COORDINATES} THEN {haversine_m(centre_lat, centre_lon, 'lat', 'lon')} / 1000 END"


def cell(size: float, lat: str = "lat", lon: str = "lon") -> str:
    return f"floor({lat} / {size}::DOUBLE)::BIGINT AS lat_cell, floor({lon} / {size}::DOUBLE)::BIGINT AS lon_cell"


def parse_bigint(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^{_ASCII_SPACE}([+-]?\d+){_ASCII_SPACE}$', 1) AS BIGINT)"


def parse_double(text: str) -> str:
    number_pattern = r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)"
    return f"TRY_CAST(regexp_extract(lower({text}), '^{_ASCII_SPACE}({number_pattern}){_ASCII_SPACE}$', 1) AS DOUBLE)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_UNICODE_SPACE}|{_UNICODE_SPACE}$', '', 'g')"


def usable_name(name: str) -> str:
    return f"CASE WHEN lower({strip_whitespace(name)}) NOT IN ('', 'unknown', 'nan', 'none') THEN {strip_whitespace(name)} END"


def name_or_mmsi(name: str, mmsi: str) -> str:
    return f"coalesce({usable_name(name)}, 'MMSI ' || {mmsi})"


def parse_reports(source_sql: str, leading_columns: str) -> str:
    timestamp_pattern = r"(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""
        SELECT {leading_columns},
            CASE WHEN regexp_full_match(timestamp_text, '{timestamp_pattern}') THEN
                try_strptime(timestamp_text, ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S'])
            END AS ts,
            {parse_bigint('mmsi')} AS mmsi,
            {parse_double('latitude')} AS lat, {parse_double('longitude')} AS lon,
            {parse_double('sog')} AS sog, {parse_double('cog')} AS cog,
            ship_name AS name, navigational_status AS nav_status, type_of_mobile AS mobile_type
        FROM ({source_sql})"""


def with_steps(
    fixes_sql: str,
    partition_by: str = "mmsi",
    tiebreaker: str = "record_id",
    limits: tuple[str, str] = ("6", "80"),
) -> str:
    max_gap_h, max_implied_kn = limits
    return f"""
        SELECT *,
            CASE WHEN prev_ts IS NULL THEN 0 ELSE {haversine_m('prev_lat', 'prev_lon', 'lat', 'lon')} END AS step_m,
            date_diff('second', prev_ts, ts) AS gap_s,
            CASE WHEN gap_s > 0 THEN step_m / 1852 / (gap_s / 3600) ELSE 0 END AS implied_kn,
            (gap_s > 0 AND gap_s / 3600 <= {max_gap_h} AND implied_kn > {max_implied_kn}) IS TRUE AS is_jump
        FROM (
            SELECT *, lag(ts) OVER track AS prev_ts, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
            FROM ({fixes_sql}) WINDOW track AS (PARTITION BY {partition_by} ORDER BY ts, {tiebreaker})
        )"""


def drop_jumps(steps_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (prev_ts, prev_lat, prev_lon, step_m, gap_s, implied_kn, is_jump)
        FROM ({steps_sql}) WHERE NOT is_jump"""


def proximity_join(
    fixes_sql: str,
    min_m: float | str,
    max_m: float | str,
    max_s: int | str,
    by: str = "",
    sides: str = "<",
) -> str:
    """Pair fixes of different vessels within the distance and time limits, bucketing by hour but not by location."""
    columns = ("record_id", "mmsi", "name", "ts", "lat", "lon", "sog", "cog")
    pair_columns = ", ".join(
        f"{side}.{column} AS {column}_{side}" for column in columns for side in "ab"
    )
    first_hour, last_hour = (
        f"date_trunc('hour', ts {sign} to_seconds({max_s}))" for sign in "-+"
    )
    group_condition, group_column = (
        (f"a.{by} = b.{by}", f"a.{by},") if by else ("true", "")
    )
    return f"""
        WITH fixes AS MATERIALIZED ({fixes_sql})
        SELECT {group_column} {pair_columns},
            abs(date_diff('second', a.ts, b.ts)) AS time_diff_s,
            least(a.ts, b.ts) + to_seconds(time_diff_s // 2) AS event_ts,
            {haversine_m('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_m
        FROM (SELECT *, unnest(generate_series({first_hour}, {last_hour}, INTERVAL 1 HOUR)) AS hour FROM fixes a) a
        JOIN fixes b ON {group_condition} AND a.hour = date_trunc('hour', b.ts)
        WHERE CASE WHEN a.mmsi {sides} b.mmsi AND time_diff_s <= {max_s}
                   THEN distance_m BETWEEN {min_m} AND {max_m} END"""


def find_close_pairs(fixes_sql: str, max_m: float = 500, by: str = "") -> str:
    return f"""
        FROM ({proximity_join(fixes_sql, 0.5, max_m, 120, by)})
        QUALIFY row_number() OVER (
            PARTITION BY {by and by + ','} mmsi_a, mmsi_b, ts_a, ts_b
            ORDER BY round(distance_m, 6), record_id_a, record_id_b
        ) = 1"""


def to_encounter_report(pairs_sql: str, leading_columns: str = "") -> str:
    return f"""
        SELECT {leading_columns and leading_columns + ','}
            mmsi_a, {name_or_mmsi('name_a', 'mmsi_a')} AS name_a, mmsi_b, {name_or_mmsi('name_b', 'mmsi_b')} AS name_b,
            ts_a, ts_b, time_diff_s, (lat_a + lat_b) / 2 AS lat,
            CASE WHEN abs(lon_a - lon_b) > 180 THEN ((lon_a + lon_b) / 2 + 360) % 360 - 180
                 ELSE (lon_a + lon_b) / 2 END AS lon,
            distance_m, sog_a, sog_b
        FROM ({pairs_sql})"""


def with_episode_no(pairs_sql: str) -> str:
    """Sessionize close pairs into episodes, adding an ``episode_no`` column."""
    return f"""
        SELECT *, count(*) FILTER (pause_s > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts) AS episode_no
        FROM (
            SELECT *,
                date_diff('second', lag(event_ts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts), event_ts)
                    AS pause_s
            FROM ({pairs_sql})
        )"""


def join_zones(points_sql: str) -> str:
    """Join points to the zones containing them by ray casting against all edges. Input rows must be distinct."""
    return f"""
        SELECT point.*, zone_id, zone_kind
        FROM ({points_sql}) point
        JOIN (
            SELECT zone_id, zone_kind, unnest(corners) AS one, unnest(corners[2:] || corners[:1]) AS other
            FROM sea_zones
            WHERE len(corners) >= 3 AND list_count([corner.lat + corner.lon FOR corner IN corners]) = len(corners)
        ) ON point.lat >= least(one.lat, other.lat) AND point.lat < greatest(one.lat, other.lat)
        GROUP BY ALL
        HAVING count(*) FILTER (
            point.lon < one.lon + (point.lat - one.lat) * (other.lon - one.lon) / (other.lat - one.lat)
        ) % 2 = 1"""


REPORTS = parse_reports("FROM ais_reports", "record_id, received_at")
IN_STUDY_SCOPE = f"{IN_PERIOD} AND {distance_km_from(*CENTRE)} <= 92.6"
STUDY_REPORTS = f"FROM ({REPORTS}) WHERE {IN_STUDY_SCOPE}"
VALID_REPORTS = f"{STUDY_REPORTS} AND {passes_rules()}"
STEPS = with_steps(VALID_REPORTS)
FIXES = drop_jumps(STEPS)
WORLDWIDE_FIXES = drop_jumps(
    with_steps(f"FROM ({REPORTS}) WHERE ts IS NOT NULL AND {passes_rules()}")
)
PAIRS = find_close_pairs(FIXES)
CLOSEST = f"FROM ({PAIRS}) ORDER BY {CLOSEST_FIRST_ORDER} LIMIT 1"

CLOSEST_TRACKS = f"""
    SELECT CASE WHEN mmsi = mmsi_a THEN 'a' ELSE 'b' END AS role,
        row_number() OVER (PARTITION BY mmsi ORDER BY ts, record_id)::INT AS seq,
        record_id, mmsi, name, ts, lat, lon, sog, cog, date_diff('second', ts_a, ts) / 60 AS minutes_from_event,
        count(*) OVER (PARTITION BY mmsi) AS n,
        CASE WHEN mmsi = mmsi_a THEN name_a ELSE name_b END AS name_at_event
    FROM ({CLOSEST}) JOIN ({FIXES}) ON mmsi IN (mmsi_a, mmsi_b) AND abs(date_diff('second', ts_a, ts)) <= 600"""

EPISODES = f"""
    SELECT mmsi_a, mmsi_b, min(event_ts) OVER episode AS start_ts, max(event_ts) OVER episode AS end_ts,
        count(*) OVER episode AS n_pairs, ts_a, ts_b, event_ts AS closest_ts, distance_m,
        (lat_a + lat_b) / 2 AS lat, (lon_a + lon_b) / 2 AS lon, cog_a, cog_b
    FROM ({with_episode_no(PAIRS)})
    WINDOW episode AS (PARTITION BY mmsi_a, mmsi_b, episode_no)
    QUALIFY row_number() OVER (episode ORDER BY {CLOSEST_FIRST_ORDER}) = 1"""

TRACKS = drop_jumps(with_steps(f"""
    SELECT mmsi, ts, record_id, lat, lon,
        CASE WHEN sog BETWEEN 0 AND 50 THEN sog END AS sog, CASE WHEN cog >= 0 AND cog < 360 THEN cog END AS cog
    FROM ({REPORTS})
    WHERE ts IS NOT NULL AND mmsi IS NOT NULL AND {HAS_VALID_COORDINATES} AND lon != 0 AND ({REJECTION_RULES['not_vessel']}) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY record_id) = 1"""))

VOYAGE_FIXES = f"""
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mmsi ORDER BY ts)::INT AS voyage_no
    FROM (SELECT *, gap_s IS NULL OR gap_s > 21600 OR implied_kn > 80 AS starts FROM ({with_steps(TRACKS)}))"""

MESSAGES = f"""
    FROM (SELECT DISTINCT * REPLACE ({parse_bigint('mmsi')} AS mmsi) FROM static_messages)
    WHERE mmsi IS NOT NULL AND sent_at IS NOT NULL"""

NOTICES = f"SELECT *, {parse_bigint('mmsi_1')} AS one, {parse_bigint('mmsi_2')} AS other FROM watch_notices"
