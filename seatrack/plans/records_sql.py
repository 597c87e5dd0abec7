"""DuckDB reference SQL for the queries in ``records``."""

from seatrack.plans.inputs_sql import (
    FIXES,
    MESSAGES,
    HAS_VALID_COORDINATES,
    PAIRS,
    REPORTS,
    VALID_REPORTS,
    find_close_pairs,
    with_steps,
    usable_name,
    drop_jumps,
)

DAILY_FEED_QUALITY_SQL = f"""
    SELECT received_at::DATE AS arrival_date, count(*) AS n_reports, count(*) - count(ts) AS n_bad_time,
        count(*) - count(mmsi) AS n_bad_mmsi, count(*) - count(sog) AS n_no_speed,
        count(*) - count(*) FILTER ({HAS_VALID_COORDINATES} AND lon != 0) AS n_bad_position,
        count(*) FILTER (received_at > ts + INTERVAL 600 SECOND) AS n_late,
        count(*) FILTER (received_at < ts) AS n_future,
        count(*) FILTER (copy_no > 1 AND mmsi IS NOT NULL AND ts IS NOT NULL) AS n_repeats,
        count(DISTINCT mmsi) AS n_transmitters
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY received_at, record_id) AS copy_no FROM ({REPORTS})
    )
    GROUP BY ALL"""

HEAVY_TRANSMITTERS_SQL = f"""
    SELECT *, sum(approx_reports) OVER (PARTITION BY arrival_date)::BIGINT AS n_day
    FROM (SELECT received_at::DATE AS arrival_date, mmsi, count(*) AS approx_reports FROM ({REPORTS}) GROUP BY ALL)
    WHERE mmsi IS NOT NULL QUALIFY approx_reports * 100 >= n_day"""

VESSEL_DISPLAY_NAMES_SQL = f"""
    SELECT mmsi,
        coalesce(first(usable ORDER BY ts DESC NULLS LAST, record_id DESC) FILTER (usable IS NOT NULL), 'MMSI ' || mmsi)
            AS display_name,
        count(DISTINCT usable) AS n_names, count(*) - count(usable) AS n_unnamed
    FROM (SELECT *, {usable_name('name')} AS usable FROM ({REPORTS})) WHERE mmsi IS NOT NULL GROUP BY mmsi"""

VESSEL_NAME_HISTORY_SQL = f"""
    SELECT mmsi, row_number() OVER w::INT AS version_no, name AS ship_name, sent_at AS valid_from,
        lead(sent_at) OVER w AS valid_to
    FROM (
        FROM (
            SELECT mmsi, sent_at, trim(ship_name, ' ') AS name FROM ({MESSAGES})
            WHERE lower(name) NOT IN ('', 'unknown', 'nan', 'none')
            QUALIFY row_number() OVER (PARTITION BY mmsi, sent_at ORDER BY message_id DESC) = 1
        )
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY mmsi ORDER BY sent_at)
    )
    WINDOW w AS (PARTITION BY mmsi ORDER BY sent_at)"""

DEDUPLICATED_REPORT_ARCHIVE_SQL = f"""
    SELECT first(record_id ORDER BY received_at, record_id) AS record_id, ts::DATE AS report_date, mmsi, ts, lat, lon,
        count(*) AS n_copies, max(received_at) AS last_received_at
    FROM ({REPORTS}) WHERE ts IS NOT NULL AND mmsi IS NOT NULL
    GROUP BY mmsi, ts, lat, lon, sog, cog, name, nav_status, mobile_type"""

_CUMULATIVE_BATCHES = f"""
    SELECT *, unnest(range(1 + (received_at >= '2021-12-11')::INT + (received_at >= '2021-12-21')::INT, 4)) AS delivery
    FROM ({VALID_REPORTS})"""

INCREMENTAL_PAIR_STORE_SQL = f"""
    SELECT mmsi_a, mmsi_b, ts_a, ts_b, time_diff_s, event_ts, distance_m,
        CASE WHEN count(*) OVER pair = 3 THEN 1 WHEN bool_or(delivery = 2) OVER pair THEN 2 ELSE 3 END AS since_delivery
    FROM ({find_close_pairs(drop_jumps(with_steps(_CUMULATIVE_BATCHES, 'delivery, mmsi')), by='delivery')})
    WINDOW pair AS (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b)
    QUALIFY delivery = 3 AND count(*) OVER pair > 0"""


def _latest(value: str, condition: str) -> str:
    return f"first({value} ORDER BY sent_at DESC, message_id DESC) FILTER ({condition})"


def _latest_text(text: str) -> str:
    return _latest(
        f"trim({text}, ' ')",
        f"lower(trim({text}, ' ')) NOT IN ('', 'unknown', 'undefined', 'nan', 'none')",
    )


VESSEL_REGISTER_UPSERT_SQL = f"""
    SELECT mmsi, {_latest_text('ship_name')} AS ship_name, {_latest_text('call_sign')} AS call_sign,
        {_latest_text('lower(ship_type)')} AS ship_type,
        {_latest('length_m', 'length_m > 0')} AS length_m, {_latest('width_m', 'width_m > 0')} AS width_m,
        max(sent_at) AS last_sent_at, count(DISTINCT message_id) AS n_messages
    FROM ({MESSAGES}) GROUP BY mmsi"""

NON_SHIP_TRANSMITTERS_SQL = f"""
    WITH reports AS MATERIALIZED (SELECT mmsi, lower(trim(mobile_type, ' ')) AS kind FROM ({REPORTS})),
    fixes AS MATERIALIZED ({FIXES}),
    listed AS (
        SELECT mmsi,
            CASE WHEN mmsi BETWEEN 2000000 AND 7999999 THEN 'base station'
                 WHEN mmsi BETWEEN 111000000 AND 111999999 THEN 'sar airborne'
                 WHEN mmsi BETWEEN 990000000 AND 999999999 THEN 'aton' END AS number_kind,
            (SELECT kind FROM reports own
             WHERE own.mmsi = sender.mmsi AND kind IN ('base station', 'sar airborne', 'aton')
             GROUP BY kind ORDER BY count(*) DESC, kind LIMIT 1) AS declared_kind,
            n_reports, (SELECT count(*) FROM fixes WHERE fixes.mmsi = sender.mmsi) AS n_clean
        FROM (SELECT mmsi, count(*) AS n_reports FROM reports GROUP BY mmsi) sender)
    SELECT listed.*, count(distance_m) AS n_pairs, count(DISTINCT IF(mmsi = mmsi_a, mmsi_b, mmsi_a)) AS n_partners,
        min(distance_m) AS closest_m
    FROM listed LEFT JOIN ({PAIRS}) ON mmsi IN (mmsi_a, mmsi_b)
    WHERE number_kind IS NOT NULL OR declared_kind IS NOT NULL
    GROUP BY ALL"""
