"""DuckDB SQL equivalents of the queries in ``traffic``."""

from seatrack.plans.inputs_sql import (
    FIXES,
    HAS_VALID_COORDINATES,
    REPORTS,
    TRACKS,
    VOYAGE_FIXES,
    cell,
    join_zones,
    haversine_m,
    with_steps,
)

VESSEL_TRACKS_SQL = TRACKS

VOYAGE_SEGMENTS_SQL = f"""
    SELECT mmsi, voyage_no, min(ts) AS start_ts, max(ts) AS end_ts,
        arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon, arg_max(lat, ts) AS end_lat,
        arg_max(lon, ts) AS end_lon,
        count(*) AS n_fixes, coalesce(sum(step_m) FILTER (NOT starts), 0) / 1852 AS distance_nm, max(sog) AS max_sog
    FROM ({VOYAGE_FIXES}) GROUP BY ALL"""

REPORTING_GAPS_SQL = f"""
    WITH tracks AS MATERIALIZED ({TRACKS})
    SELECT gap.mmsi, prev_ts AS silent_from, gap.ts AS silent_until, gap_s, step_m AS moved_m,
        count(DISTINCT other.mmsi) AS n_others_heard
    FROM (
        SELECT *, {cell(0.1, 'prev_lat', 'prev_lon')} FROM ({with_steps('FROM tracks')})
        QUALIFY lag(sog) OVER (PARTITION BY mmsi ORDER BY ts) >= 0.5 AND gap_s BETWEEN 601 AND 21600
    ) gap
    LEFT JOIN (SELECT *, {cell(0.1)} FROM tracks) other
        ON other.lat_cell = gap.lat_cell AND other.lon_cell = gap.lon_cell AND other.mmsi != gap.mmsi
        AND other.ts > prev_ts AND other.ts < gap.ts
    GROUP BY ALL"""

_INTERPOLATED_LAT = "prev_lat + (lat - prev_lat) * share"
_INTERPOLATED_LON = """CASE WHEN abs(lon - prev_lon) <= 180 THEN prev_lon + (lon - prev_lon) * share
    ELSE (prev_lon + ((lon - prev_lon + 540) % 360 - 180) * share + 540) % 360 - 180 END"""

UNSEEN_ENCOUNTER_CANDIDATES_SQL = f"""
    WITH tracks AS MATERIALIZED ({TRACKS}), gaps AS (
        FROM ({with_steps('FROM tracks')})
        QUALIFY lag(sog) OVER (PARTITION BY mmsi ORDER BY ts) >= 0.5 AND gap_s BETWEEN 601 AND 21600
    ), presumed AS (
        SELECT mmsi AS silent, prev_ts, prev_ts + to_seconds(elapsed_s) AS moment, elapsed_s / gap_s AS share,
            {_INTERPOLATED_LAT} AS y, {_INTERPOLATED_LON} AS x
        FROM (SELECT *, unnest(range(60, gap_s, 60)) AS elapsed_s FROM gaps)
    )
    SELECT silent AS mmsi, prev_ts AS silent_from, tracks.mmsi AS other_mmsi, min(ts) AS first_ts, max(ts) AS last_ts,
        min({haversine_m('y', 'x', 'lat', 'lon')}) AS presumed_distance_m
    FROM presumed JOIN tracks ON ts BETWEEN moment - INTERVAL 30 SECOND AND moment + INTERVAL 30 SECOND
    WHERE tracks.mmsi != silent AND {haversine_m('y', 'x', 'lat', 'lon')} <= 1852
    GROUP BY 1, 2, 3"""

STATIONARY_PERIODS_SQL = f"""
    SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, date_diff('second', start_ts, end_ts) AS duration_s,
        count(*) AS n_fixes, arg_min(lat, ts) AS lat, arg_min(lon, ts) AS lon
    FROM (
        SELECT *,
            count(*) FILTER (sog >= 0.5 OR gap_s > 21600 OR step_m > 500) OVER (PARTITION BY mmsi ORDER BY ts)
                AS period_no
        FROM ({with_steps(f'FROM ({TRACKS}) WHERE sog IS NOT NULL')})
    )
    WHERE sog < 0.5 GROUP BY mmsi, period_no HAVING duration_s >= 600"""

MINUTE_RESAMPLED_TRACKS_SQL = f"""
    WITH steps AS MATERIALIZED ({with_steps(TRACKS)}), between_fixes AS (
        SELECT *, epoch(minute_ts - prev_ts) / gap_s AS share
        FROM (
            SELECT *,
                unnest(range(date_trunc('minute', prev_ts) + INTERVAL 1 MINUTE, ts, INTERVAL 1 MINUTE)) AS minute_ts
            FROM steps WHERE gap_s <= 600
        )
    )
    SELECT mmsi, ts AS minute_ts, lat, lon, false AS is_interpolated FROM steps WHERE second(ts) = 0
    UNION ALL
    SELECT mmsi, minute_ts, {_INTERPOLATED_LAT}, {_INTERPOLATED_LON}, true FROM between_fixes"""

_NUMBERED_TRACKS = f"""
    SELECT mmsi, ts, lat, lon,
        sum(CASE WHEN gap_s > 21600 THEN 2 ELSE 1 END) OVER (PARTITION BY mmsi ORDER BY ts) AS fix_no
    FROM ({with_steps(TRACKS)})"""

ZONE_VISITS_SQL = f"""
    SELECT zone_id, mmsi, min(ts) AS entry_ts, max(ts) AS exit_ts, count(*) AS n_fixes, zone_kind
    FROM (
        SELECT *, fix_no - row_number() OVER (PARTITION BY zone_id, mmsi ORDER BY ts) AS stay
        FROM ({join_zones(_NUMBERED_TRACKS)})
    )
    GROUP BY zone_id, mmsi, stay, zone_kind"""

HARBOUR_FLOWS_SQL = f"""
    SELECT from_zone_id, to_zone_id, origin.zone_name AS from_name, goal.zone_name AS to_name,
        count(*) AS n_trips, count(DISTINCT mmsi) AS n_vessels, median(trip_s) AS median_trip_s
    FROM (
        SELECT mmsi, lag(zone_id) OVER w AS from_zone_id, zone_id AS to_zone_id,
            epoch(entry_ts - lag(exit_ts) OVER w) AS trip_s
        FROM ({ZONE_VISITS_SQL}) WHERE zone_kind = 'harbour' WINDOW w AS (PARTITION BY mmsi ORDER BY entry_ts, zone_id)
    )
    JOIN sea_zones origin ON origin.zone_id = from_zone_id JOIN sea_zones goal ON goal.zone_id = to_zone_id
    WHERE from_zone_id != to_zone_id AND trip_s > 0 GROUP BY ALL"""

BERTHING_AREA_DISCOVERY_SQL = f"""
    WITH RECURSIVE periods AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY lat_cell, lon_cell) AS cell_no
        FROM (SELECT *, {cell(0.01)} FROM ({STATIONARY_PERIODS_SQL}))
    ), links AS MATERIALIZED (
        SELECT DISTINCT a.cell_no, b.cell_no AS other FROM periods a
        JOIN periods b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
    ), reached AS (
        SELECT cell_no, cell_no AS origin FROM periods UNION SELECT other, origin FROM reached JOIN links
        USING (cell_no)
    ), charted AS (
        SELECT cell_no FROM ({join_zones('FROM periods')}) WHERE zone_kind IN ('harbour', 'anchorage')
    )
    SELECT arg_min(lat_cell, cell_no) AS lat_cell, arg_min(lon_cell, cell_no) AS lon_cell,
        count(DISTINCT cell_no) AS n_cells, count(*) AS n_periods, count(DISTINCT mmsi) AS n_vessels,
        avg(lat) AS lat, avg(lon) AS lon, bool_or(cell_no IN (FROM charted)) AS is_charted
    FROM periods JOIN (SELECT cell_no, min(origin) AS area FROM reached GROUP BY cell_no) USING (cell_no)
    GROUP BY area"""

SPACE_TIME_CELLS_SQL = f"""
    WITH placed AS MATERIALIZED (SELECT mmsi, date_trunc('minute', ts) AS bucket_ts, {cell(0.01)} FROM ({FIXES}))
    SELECT here.*, count(DISTINCT mmsi) AS n_vessels_around
    FROM (
        SELECT bucket_ts, lat_cell, lon_cell, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
        FROM placed GROUP BY ALL
    ) here
    JOIN placed ON placed.bucket_ts BETWEEN here.bucket_ts - INTERVAL 1 MINUTE AND here.bucket_ts + INTERVAL 1 MINUTE
    WHERE abs(placed.lat_cell - here.lat_cell) <= 1 AND abs(placed.lon_cell - here.lon_cell) <= 1
    GROUP BY ALL"""

TRAFFIC_DENSITY_PYRAMID_SQL = f"""
    SELECT factor, floor(lat_cell / factor)::BIGINT AS lat_cell, floor(lon_cell / factor)::BIGINT AS lon_cell,
        count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels, avg(sog) AS mean_sog
    FROM (SELECT *, {cell(0.01)}, unnest([1, 10, 100]) AS factor FROM ({TRACKS})) GROUP BY 1, 2, 3"""

# Exact counts for comparison with the approx_distinct_vessels estimates.
DISTINCT_VESSELS_SQL = f"""
    SELECT lat_cell, lon_cell, report_date, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels
    FROM (
        SELECT mmsi, {cell(0.1)}, ts::DATE AS report_date FROM ({REPORTS})
        WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND {HAS_VALID_COORDINATES} AND lon != 0
    )
    GROUP BY GROUPING SETS ((lat_cell, lon_cell, report_date), (lat_cell, lon_cell), (report_date), ())
    HAVING n_reports > 0"""

# Exact set of companion pairs; travel_companions is approximate and may miss a few.
ALL_COMPANIONS_SQL = f"""
    WITH cells AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY mmsi, fix_date) AS size
        FROM (SELECT DISTINCT mmsi, ts::DATE AS fix_date, floor(epoch(ts) / 600) AS slot, {cell(0.01)} FROM ({TRACKS}))
        QUALIFY size >= 5
    )
    SELECT fix_date, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS n_shared,
        n_shared / (a.size + b.size - n_shared) AS similarity
    FROM cells a JOIN cells b USING (fix_date, slot, lat_cell, lon_cell) WHERE a.mmsi < b.mmsi
    GROUP BY fix_date, a.mmsi, b.mmsi, a.size, b.size HAVING similarity >= 0.5"""
