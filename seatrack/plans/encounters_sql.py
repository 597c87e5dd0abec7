"""DuckDB reference SQL for the queries in ``encounters``."""

from seatrack.plans.inputs_sql import (
    EPISODES,
    FIXES,
    STUDY_REPORTS,
    MESSAGES,
    NOTICES,
    PAIRS,
    REPORTS,
    TRACKS,
    cell,
    with_episode_no,
    join_zones,
    haversine_m,
    proximity_join,
    find_close_pairs,
    passes_rules,
    with_steps,
    drop_jumps,
)
from seatrack.plans.records_sql import VESSEL_REGISTER_UPSERT_SQL

_EPISODES_BY_VESSEL = f"SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner FROM ({EPISODES})"

ENCOUNTER_EPISODES_SQL = f"SELECT * EXCLUDE (cog_a, cog_b) FROM ({EPISODES})"

EPISODE_TRAJECTORIES_SQL = f"""
    SELECT * EXCLUDE (n), seq IN (1, n) AS is_endpoint, (seq - 1) % greatest(1, n // 4) = 0 AS is_labelled
    FROM (
        SELECT mmsi_a, mmsi_b, start_ts, CASE WHEN mmsi = mmsi_a THEN 'a' ELSE 'b' END AS role,
            row_number() OVER (track ORDER BY ts, record_id)::INT AS seq, record_id, ts, fix.lat, fix.lon,
            date_diff('second', ts_a, ts) AS offset_s, count(*) OVER track AS n
        FROM ({_EPISODES_BY_VESSEL}) JOIN ({FIXES}) fix USING (mmsi)
        WHERE abs(offset_s) <= 600
        WINDOW track AS (PARTITION BY mmsi_a, mmsi_b, start_ts, mmsi)
    )"""

_FIXES_WITH_RESCUE = drop_jumps(
    with_steps(f"{STUDY_REPORTS} AND {passes_rules(rescue='false')}")
)

SUSTAINED_INTERACTIONS_SQL = f"""
    SELECT mmsi_a, mmsi_b, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
        date_diff('second', start_ts, end_ts) AS duration_s, count(*) AS n_pairs,
        min(distance_m) AS min_distance_m, avg(distance_m) AS mean_distance_m,
        (bool_or(name_a ILIKE '%rescue%') IS TRUE)::INT + (bool_or(name_b ILIKE '%rescue%') IS TRUE)::INT
            AS n_rescue_vessels
    FROM ({with_episode_no(find_close_pairs(_FIXES_WITH_RESCUE))})
    GROUP BY mmsi_a, mmsi_b, episode_no HAVING duration_s >= 1200"""

SYNCHRONISED_CLOSEST_APPROACH_SQL = f"""
    WITH track AS (
        SELECT mmsi, epoch(ts)::BIGINT AS t, lat, lon FROM ({FIXES})
        QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY record_id) = 1
    ), legs AS (
        SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
        FROM track WINDOW w AS (PARTITION BY mmsi ORDER BY t)
    ), positions AS (
        SELECT mmsi, t AS tick, lat, lon FROM track
        UNION ALL
        SELECT mmsi, tick, lat + (lat2 - lat) * (tick - t) / (t2 - t), lon + (lon2 - lon) * (tick - t) / (t2 - t)
        FROM (SELECT *, unnest(range(t + 1, t2)) AS tick FROM legs WHERE t2 - t <= 300)
    ), distances AS (
        SELECT mmsi_a, mmsi_b, start_ts, distance_m AS reported_m, e.tick,
            CASE WHEN a.tick = b.tick THEN {haversine_m('a.lat', 'a.lon', 'b.lat', 'b.lon')} END AS apart_m
        FROM (
            SELECT *, unnest(range(epoch(start_ts)::BIGINT - 120, epoch(end_ts)::BIGINT + 121)) AS tick
            FROM ({EPISODES})
        ) e
        LEFT JOIN positions a ON a.mmsi = mmsi_a AND a.tick = e.tick
        LEFT JOIN positions b ON b.mmsi = mmsi_b AND b.tick = e.tick
    )
    SELECT mmsi_a, mmsi_b, start_ts, reported_m, count(apart_m) AS n_seconds, min(apart_m) AS synchronised_m,
        make_timestamp(min(tick) FILTER (apart_m <= least_m + 0.001) * 1000000) AS synchronised_ts
    FROM (SELECT *, min(apart_m) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts) AS least_m FROM distances)
    GROUP BY ALL"""

_FIXES_WITH_VALID_MOTION = (
    f"FROM ({FIXES}) WHERE sog IS NOT NULL AND cog >= 0 AND cog < 360"
)

COLLISION_COURSE_WARNINGS_SQL = f"""
    SELECT mmsi_a, mmsi_b, later::DATE AS warning_date, count(DISTINCT (ts_a, ts_b)) AS n_warnings,
        min(later) AS first_warning_ts, min(projected_m) AS min_projected_m
    FROM (
        SELECT *, -(x * vx + y * vy) / (vx * vx + vy * vy) AS ahead_s,
            abs(x * vy - y * vx) / sqrt(vx * vx + vy * vy) AS projected_m
        FROM (
            SELECT *, greatest(ts_a, ts_b) AS later,
                sog_a * 1852 / 3600 * sin(radians(cog_a)) AS vx_a, sog_a * 1852 / 3600 * cos(radians(cog_a)) AS vy_a,
                sog_b * 1852 / 3600 * sin(radians(cog_b)) AS vx_b, sog_b * 1852 / 3600 * cos(radians(cog_b)) AS vy_b,
                vx_b - vx_a AS vx, vy_b - vy_a AS vy,
                6371000 * radians(lon_b - lon_a) * cos(radians((lat_a + lat_b) / 2))
                    + vx_b * epoch(later - ts_b) - vx_a * epoch(later - ts_a) AS x,
                6371000 * radians(lat_b - lat_a) + vy_b * epoch(later - ts_b) - vy_a * epoch(later - ts_a) AS y
            FROM ({proximity_join(_FIXES_WITH_VALID_MOTION, 0.5, 1852, 30)}) WHERE sog_a != sog_b OR cog_a != cog_b
        )
    )
    WHERE projected_m <= 100 AND ahead_s BETWEEN 0 AND 600
    GROUP BY ALL"""

COLLISION_SUSPECTS_SQL = f"""
    WITH behaviour AS (
        SELECT mmsi_a, mmsi_b, start_ts, closest_ts, distance_m, side.mmsi,
            quantile_disc(sog, 0.5) FILTER (ts <= closest_ts) AS sog_before,
            quantile_disc(sog, 0.5) FILTER (epoch(ts - closest_ts) > 120) AS sog_after,
            CASE WHEN count(*) FILTER (epoch(ts - closest_ts) > 120) = 0 THEN 'silent'
                 WHEN sog_after < sog_before / 2 THEN 'slowed' ELSE 'sailed_on' END AS outcome
        FROM ({_EPISODES_BY_VESSEL}) side LEFT JOIN ({TRACKS}) fix ON fix.mmsi = side.mmsi AND abs(epoch(ts - closest_ts)) <= 600
        WHERE distance_m <= 100
        GROUP BY 1, 2, 3, 4, 5, 6
    )
    SELECT mmsi_a, mmsi_b, start_ts, a.closest_ts, a.distance_m,
        a.sog_before AS sog_before_a, a.sog_after AS sog_after_a, b.sog_before AS sog_before_b,
        b.sog_after AS sog_after_b,
        a.outcome AS outcome_a, b.outcome AS outcome_b
    FROM behaviour a JOIN behaviour b USING (mmsi_a, mmsi_b, start_ts)
    WHERE a.mmsi < b.mmsi AND (a.outcome != 'sailed_on' OR b.outcome != 'sailed_on')"""

GIVE_WAY_CHECK_SQL = f"""
    WITH heard AS (
        SELECT mmsi_a, mmsi_b, start_ts, distance_m, mmsi, ts, fix.lat, fix.lon, sog, cog,
            min(ts) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts, mmsi) AS since
        FROM ({_EPISODES_BY_VESSEL}) JOIN ({TRACKS}) fix USING (mmsi)
        WHERE epoch(closest_ts - ts) BETWEEN 0 AND 600 AND sog >= 0.5 AND cog IS NOT NULL
    ), conduct AS (
        SELECT *, epoch(instant - ts) AS age_s,
            sog * 1852 / 3600 * sin(radians(cog)) AS eastward, sog * 1852 / 3600 * cos(radians(cog)) AS northward,
            round((last(cog) OVER later - cog + 540) % 360 - 180, 6) AS turn_deg,
            1 - last(sog) OVER later / sog AS slowing
        FROM (SELECT *, max(since) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts) AS instant FROM heard)
        WINDOW later AS (
            PARTITION BY mmsi_a, mmsi_b, start_ts, mmsi ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        QUALIFY ts <= instant AND coalesce(min(ts) OVER later > instant, true)
    )
    SELECT mmsi_a, mmsi_b, start_ts, distance_m, mmsi AS give_way_mmsi, turn_deg, slowing,
        abs(turn_deg) >= 20 OR slowing >= 0.25 AS took_action
    FROM (
        SELECT own.*, other.cog AS other_cog,
            6371000 * radians((other.lon - own.lon + 540) % 360 - 180) * cos(radians((own.lat + other.lat) / 2))
                + other.eastward * other.age_s - own.eastward * own.age_s AS x,
            6371000 * radians(other.lat - own.lat) + other.northward * other.age_s - own.northward * own.age_s AS y,
            x * (other.eastward - own.eastward) + y * (other.northward - own.northward) AS opening
        FROM conduct own JOIN conduct other USING (mmsi_a, mmsi_b, start_ts)
    )
    WHERE opening < 0 AND abs(round(abs(cog - other_cog), 6) % 180 - 90) < 67.5
        AND round((degrees(atan2(x, y)) - cog + 720) % 360, 6) BETWEEN 1e-7 AND 112.5
        AND round((degrees(atan2(-x, -y)) - other_cog + 720) % 360, 6) BETWEEN 180 AND 359.9999999"""

ENCOUNTER_CLEARANCE_SQL = f"""
    WITH register AS ({VESSEL_REGISTER_UPSERT_SQL})
    SELECT mmsi_a, mmsi_b, start_ts, distance_m, a.length_m AS length_a, b.length_m AS length_b,
        distance_m / greatest(a.length_m, b.length_m) AS ship_lengths
    FROM ({EPISODES}) LEFT JOIN register a ON a.mmsi = mmsi_a LEFT JOIN register b ON b.mmsi = mmsi_b"""


def _declared_type(mmsi: str) -> str:
    return f"""coalesce((
        SELECT lower(trim(ship_type, ' ')) AS declared FROM ({MESSAGES})
        WHERE mmsi = {mmsi} AND sent_at <= closest_ts AND declared NOT IN ('', 'undefined')
        ORDER BY sent_at DESC, message_id DESC LIMIT 1
    ), 'unknown')"""


CLASSIFIED_ENCOUNTERS_SQL = f"""
    SELECT mmsi_a, mmsi_b, start_ts, distance_m,
        CASE WHEN cog_a >= 0 AND cog_a < 360 AND cog_b >= 0 AND cog_b < 360
             THEN round(180 - abs(180 - abs(cog_a - cog_b)), 6) END AS angle_deg,
        CASE WHEN angle_deg <= 22.5 THEN 'overtaking' WHEN angle_deg < 157.5 THEN 'crossing'
             WHEN angle_deg <= 180 THEN 'head_on' ELSE 'unknown' END AS geometry,
        {_declared_type('mmsi_a')} AS type_a, {_declared_type('mmsi_b')} AS type_b
    FROM ({EPISODES})"""

ENCOUNTER_TYPE_SUMMARY_SQL = f"""
    SELECT type_pair, geometry, count(*) AS n_episodes, count(*) FILTER (distance_m <= 100) AS n_within_100m,
        list_unique(list(mmsi_a) || list(mmsi_b))::BIGINT AS n_vessels, median(distance_m) AS median_distance_m
    FROM (
        SELECT *, least(type_a, type_b) || '|' || greatest(type_a, type_b) AS type_pair
        FROM ({CLASSIFIED_ENCOUNTERS_SQL})
    )
    GROUP BY CUBE (type_pair, geometry) HAVING n_episodes > 0"""

ENCOUNTER_HOTSPOTS_SQL = f"""
    SELECT met.*, coalesce(n, 0) AS vessel_minutes, 60 * n_episodes / n AS episodes_per_vessel_hour
    FROM (
        SELECT {cell(0.01)}, count(*) // 2 AS n_episodes, count(DISTINCT mmsi) AS n_vessels,
            min(distance_m) AS min_distance_m
        FROM ({_EPISODES_BY_VESSEL}) GROUP BY ALL
    ) met
    LEFT JOIN (SELECT {cell(0.01)}, count(DISTINCT (mmsi, date_trunc('minute', ts))) AS n FROM ({FIXES}) GROUP BY ALL)
    USING (lat_cell, lon_cell)"""

VESSEL_ENCOUNTER_EXPOSURE_SQL = f"""
    SELECT mmsi, sailed_s, sailed_nm, count(partner) AS n_episodes, count(DISTINCT partner) AS n_partners,
        min(distance_m) AS closest_m, 100 * n_episodes / nullif(sailed_nm, 0) AS episodes_per_100nm
    FROM (
        SELECT mmsi, coalesce(sum(gap_s) FILTER (counts), 0)::BIGINT AS sailed_s,
            coalesce(sum(step_m) FILTER (counts), 0) / 1852 AS sailed_nm
        FROM (SELECT *, gap_s BETWEEN 1 AND 600 AND implied_kn <= 80 AS counts FROM ({with_steps(FIXES)}))
        GROUP BY mmsi
    )
    LEFT JOIN ({_EPISODES_BY_VESSEL}) USING (mmsi)
    GROUP BY 1, 2, 3"""

OPEN_WATER_DAILY_CLOSEST_SQL = f"""
    WITH episodes AS MATERIALIZED ({EPISODES})
    SELECT closest_ts::DATE AS encounter_date,
        row_number() OVER (PARTITION BY closest_ts::DATE ORDER BY round(distance_m, 6), mmsi_a, mmsi_b, start_ts)::INT
            AS place,
        mmsi_a, mmsi_b, closest_ts, distance_m, lat, lon
    FROM episodes
    ANTI JOIN (FROM ({join_zones('FROM episodes')}) WHERE zone_kind IN ('harbour', 'anchorage'))
    USING (mmsi_a, mmsi_b, start_ts)
    QUALIFY place <= 3"""

ENCOUNTER_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT mmsi, partner FROM ({_EPISODES_BY_VESSEL})),
    reached AS (
        SELECT mmsi, mmsi AS origin FROM links UNION SELECT partner, origin FROM reached JOIN links USING (mmsi)
    )
    SELECT mmsi, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_partners
    FROM (SELECT mmsi, min(origin) AS group_id FROM reached GROUP BY mmsi)
    JOIN (SELECT mmsi, count(*) AS n_partners FROM links GROUP BY mmsi) USING (mmsi)"""

MULTI_VESSEL_SITUATIONS_SQL = f"""
    WITH RECURSIVE sides AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY start_ts, mmsi_a, mmsi_b) AS episode FROM ({_EPISODES_BY_VESSEL})
    ), links AS MATERIALIZED (
        SELECT a.episode, b.episode AS other FROM sides a JOIN sides b USING (mmsi)
        WHERE a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
    ), reached AS (
        SELECT episode, episode AS origin FROM sides UNION SELECT other, origin FROM reached JOIN links USING (episode)
    )
    SELECT min(start_ts) AS start_ts, arg_min(mmsi_a, episode) AS first_mmsi_a,
        arg_min(mmsi_b, episode) AS first_mmsi_b,
        max(end_ts) AS end_ts, count(DISTINCT episode) AS n_episodes, count(DISTINCT mmsi) AS n_vessels,
        min(distance_m) AS min_distance_m
    FROM sides JOIN (SELECT episode, min(origin) AS situation FROM reached GROUP BY episode) USING (episode)
    GROUP BY situation HAVING n_vessels >= 3"""

_IN_NOTICE_WINDOW = (
    "BETWEEN noticed_at - INTERVAL 600 SECOND AND noticed_at + INTERVAL 600 SECOND"
)

NOTICE_WITNESSES_SQL = f"""
    SELECT notice_id, mmsi, count(*) AS n_fixes, min(ts) AS first_ts, max(ts) AS last_ts,
        min(distance_m) AS min_distance_m, bool_or(mmsi IN (one, other)) IS TRUE AS is_named
    FROM (
        SELECT *, {haversine_m('latitude', 'longitude', 'lat', 'lon')} AS distance_m
        FROM (FROM ({NOTICES}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
        JOIN ({TRACKS}) ON ts {_IN_NOTICE_WINDOW}
    )
    WHERE distance_m <= 1852 GROUP BY ALL"""


def _count_vessels_in_window(source_sql: str) -> str:
    return f"(SELECT count(DISTINCT mmsi) FROM ({source_sql}) WHERE mmsi IN (one, other) AND ts {_IN_NOTICE_WINDOW})"


NOTICE_DETECTION_CHECK_SQL = f"""
    SELECT notice_id,
        CASE WHEN noticed_at IS NULL OR (one != other) IS NOT TRUE THEN 'unusable'
             WHEN n_pairs > 0 THEN 'detected'
             WHEN {_count_vessels_in_window(REPORTS)} < 2 THEN 'not_heard'
             WHEN {_count_vessels_in_window(FIXES)} < 2 THEN 'filtered_out'
             ELSE 'not_close' END AS outcome,
        n_pairs, closest_m
    FROM (
        SELECT notice_id, noticed_at, one, other, count(distance_m) AS n_pairs, min(distance_m) AS closest_m
        FROM ({NOTICES})
        LEFT JOIN ({PAIRS}) ON mmsi_a = least(one, other) AND mmsi_b = greatest(one, other) AND event_ts {_IN_NOTICE_WINDOW}
        GROUP BY ALL
    )"""
