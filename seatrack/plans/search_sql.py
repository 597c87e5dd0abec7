"""DuckDB SQL equivalents of the queries in ``search``."""

from seatrack.plans.inputs_sql import (
    CLOSEST,
    CLOSEST_FIRST_ORDER,
    CLOSEST_TRACKS,
    FIXES,
    STUDY_REPORTS,
    PAIR_COLUMNS,
    PAIRS,
    REPORTS,
    REJECTION_RULES,
    WORLDWIDE_FIXES,
    distance_km_from,
    proximity_join,
    find_close_pairs,
    passes_rules,
    to_encounter_report,
    name_or_mmsi,
    with_steps,
    drop_jumps,
)

PROXIMITY_PAIRS_SQL = f"SELECT {PAIR_COLUMNS} FROM ({PAIRS})"

WORLDWIDE_PROXIMITY_PAIRS_SQL = (
    f"SELECT {PAIR_COLUMNS} FROM ({find_close_pairs(WORLDWIDE_FIXES)})"
)

CLOSEST_ENCOUNTER_REPORT_SQL = to_encounter_report(CLOSEST)

ENCOUNTER_TRAJECTORIES_SQL = (
    f"SELECT * EXCLUDE (n, name_at_event) FROM ({CLOSEST_TRACKS})"
)

TRAJECTORY_PLOT_MARKS_SQL = f"""
    SELECT mark, role, seq, lat, lon,
        CASE WHEN mark = 'time' THEN printf('%+.0f min', minutes_from_event)
             ELSE {name_or_mmsi('name_at_event', 'mmsi')} || ' (' || mmsi || ') ' || mark END AS caption
    FROM (SELECT *, unnest(['start', 'end', 'time']) AS mark FROM ({CLOSEST_TRACKS}))
    WHERE CASE mark WHEN 'start' THEN seq = 1 WHEN 'end' THEN seq = n ELSE (seq - 1) % greatest(1, n // 4) = 0 END
    UNION ALL SELECT 'closest', 'both', 0, lat, lon, 'closest approach' FROM ({CLOSEST_ENCOUNTER_REPORT_SQL})"""

TOP_ENCOUNTER_REPORTS_SQL = to_encounter_report(
    f"""SELECT *, row_number() OVER (ORDER BY {CLOSEST_FIRST_ORDER})::INT AS place
        FROM (FROM ({PAIRS}) QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY {CLOSEST_FIRST_ORDER}) = 1)
        QUALIFY place <= 100""",
    "place",
)

_RUNS = """
    SELECT run_id, coalesce(center_lat, 55.225) AS center_lat, coalesce(center_lon, 14.245) AS center_lon,
        coalesce(radius_nm, 50) AS radius_nm, coalesce(start_ts, TIMESTAMP '2021-12-01') AS start_ts,
        coalesce(end_ts, TIMESTAMP '2021-12-31 23:59:59') AS end_ts, coalesce(exclude_rescue, true) AS exclude_rescue,
        coalesce(min_sog_kn, 0.5) AS min_sog_kn, coalesce(max_sog_kn, 50) AS max_sog_kn,
        coalesce(max_implied_kn, 80) AS max_implied_kn, coalesce(max_gap_h, 6) AS max_gap_h,
        coalesce(min_distance_m, 0.5) AS min_distance_m, coalesce(max_distance_m, 500) AS max_distance_m,
        coalesce(time_tolerance_s, 120) AS time_tolerance_s
    FROM run_settings"""
_RUN_PERIODS = f"FROM ({_RUNS}) JOIN ({REPORTS}) ON ts BETWEEN start_ts AND end_ts"
_RUN_AREAS = f"{_RUN_PERIODS} WHERE {distance_km_from('center_lat', 'center_lon')} <= radius_nm * 1.852"
_RUN_RULES = passes_rules(
    too_fast="sog > max_sog_kn OR isnan(sog)",
    not_moving="sog < min_sog_kn",
    rescue=f"exclude_rescue AND {REJECTION_RULES['rescue']}",
)
_RUN_FIXES = drop_jumps(
    with_steps(
        f"{_RUN_AREAS} AND {_RUN_RULES}",
        "run_id, mmsi",
        limits=("max_gap_h", "max_implied_kn"),
    )
)
_RUN_PAIRS = proximity_join(
    _RUN_FIXES,
    "a.min_distance_m",
    "a.max_distance_m",
    "a.time_tolerance_s",
    by="run_id",
)

CLOSEST_ENCOUNTER_PER_RUN_SQL = to_encounter_report(
    f"""FROM ({_RUN_PAIRS})
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {CLOSEST_FIRST_ORDER}, record_id_a, record_id_b) = 1""",
    "run_id",
)

# Equivalent to no_result_diagnosis without the free-text reason column.
RUN_OUTCOMES_SQL = f"""
    SELECT *,
        CASE WHEN n_raw = 0 THEN 'empty_input' WHEN n_period = 0 THEN 'empty_period'
             WHEN n_area = 0 THEN 'empty_area' WHEN n_clean = 0 THEN 'empty_after_cleaning'
             WHEN run_id IN (SELECT run_id FROM ({_RUN_PAIRS})) THEN 'found' ELSE 'no_pair' END AS outcome
    FROM (
        SELECT run_id, (SELECT count(*) FROM ais_reports) AS n_raw, count(*) FILTER (stage = 2) AS n_period,
            count(*) FILTER (stage = 3) AS n_area, count(*) FILTER (stage = 4) AS n_clean
        FROM (
            SELECT run_id, 1 AS stage FROM run_settings UNION ALL SELECT run_id, 2 FROM ({_RUN_PERIODS})
            UNION ALL SELECT run_id, 3 FROM ({_RUN_AREAS}) UNION ALL SELECT run_id, 4 FROM ({_RUN_FIXES})
        )
        GROUP BY run_id
    )"""

DUPLICATE_POSITION_OVERLAPS_SQL = f"""
    SELECT mmsi_a, mmsi_b, count(*) AS n_overlaps, count(*) FILTER (ts_a = ts_b) AS n_same_second,
        min(ts_a) AS first_ts, max(ts_a) AS last_ts
    FROM (SELECT DISTINCT mmsi_a, mmsi_b, ts_a, ts_b FROM ({proximity_join(FIXES, 0, 0.5, 120)}) WHERE distance_m < 0.5)
    GROUP BY ALL"""

NEAREST_VESSEL_PER_FIX_SQL = f"""
    SELECT record_id, mmsi, record_id_b AS nearest_record_id, mmsi_b AS nearest_mmsi, distance_m, time_diff_s,
        count(DISTINCT mmsi_b) OVER (PARTITION BY record_id) AS n_vessels_near
    FROM ({FIXES}) LEFT JOIN ({proximity_join(FIXES, 0.5, 1852, 120, sides='!=')}) ON record_id = record_id_a
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY round(distance_m, 6), time_diff_s, record_id_b) = 1"""

THRESHOLD_SENSITIVITY_SQL = f"""
    SELECT max_distance_m, tolerance_s, count(mmsi_a) AS n_pairs,
        count(DISTINCT mmsi_a || ' ' || mmsi_b) AS n_vessel_pairs, min(distance_m) AS closest_m
    FROM (
        SELECT *, unnest([0, 10, 30, 60, 120]) AS tolerance_s
        FROM (SELECT unnest([25, 50, 100, 250, 500, 1000]) AS max_distance_m)
    )
    LEFT JOIN ({find_close_pairs(FIXES, 1000)}) ON distance_m <= max_distance_m AND time_diff_s <= tolerance_s
    GROUP BY ALL"""

_POLICIES = "unnest(['off', 'by_report', 'by_vessel']) AS policy"
_POLICY_RULES = passes_rules(
    rescue=f"""CASE policy
    WHEN 'by_report' THEN {REJECTION_RULES['rescue']}
    WHEN 'by_vessel' THEN mmsi IN (SELECT mmsi FROM ({REPORTS}) WHERE {REJECTION_RULES['rescue']}) END"""
)
_POLICY_FIXES = drop_jumps(
    with_steps(
        f"FROM (SELECT *, {_POLICIES} {STUDY_REPORTS}) WHERE {_POLICY_RULES}",
        "policy, mmsi",
    )
)

RESCUE_EXCLUSION_EFFECT_SQL = f"""
    SELECT policy, coalesce(n_clean, 0) AS n_clean, count(mmsi_a) OVER by_policy AS n_pairs,
        count(DISTINCT mmsi_a || ' ' || mmsi_b) OVER by_policy AS n_vessel_pairs, mmsi_a, mmsi_b, distance_m
    FROM (SELECT {_POLICIES})
    LEFT JOIN (SELECT policy, count(*) AS n_clean FROM ({_POLICY_FIXES}) GROUP BY policy) USING (policy)
    LEFT JOIN ({find_close_pairs(_POLICY_FIXES, by='policy')}) USING (policy)
    WINDOW by_policy AS (PARTITION BY policy)
    QUALIFY row_number() OVER (by_policy ORDER BY {CLOSEST_FIRST_ORDER}) = 1"""

# Exact counts for comparison with the approx_pair_volume estimates.
PAIR_VOLUME_SQL = f"""
    SELECT fix_date, n_fixes, coalesce(n_pairs, 0) AS n_pairs
    FROM (SELECT ts::DATE AS fix_date, count(*) AS n_fixes FROM ({FIXES}) GROUP BY ALL)
    LEFT JOIN (SELECT ts_a::DATE AS fix_date, count(*) AS n_pairs FROM ({proximity_join(FIXES, 0.5, 3704, 600)}) GROUP BY ALL)
    USING (fix_date)"""


def _cells_are_adjacent(template_a: str, template_b: str) -> str:
    """Build a predicate for two fixes in the same or adjacent cells, given each side's column name template."""
    axes = [
        ("epoch({})", "ts", "60"),
        ("{}", "lat", "cell_deg"),
        ("{}", "lon", "cell_deg"),
    ]
    cell_indices = (
        [
            f"floor({expr.format(template.format(column))} / {size})"
            for template in (template_a, template_b)
        ]
        for expr, column, size in axes
    )
    return " AND ".join(
        f"abs({index_a} - {index_b}) <= 1" for index_a, index_b in cell_indices
    )


SEARCH_GRID_TUNING_SQL = f"""
    WITH fixes AS MATERIALIZED (SELECT *, floor(epoch(ts) / 60) AS minute FROM ({FIXES})),
    pairs AS MATERIALIZED ({PAIRS}),
    sizes AS (SELECT unnest([0.01, 0.002])::DOUBLE AS cell_deg),
    cells AS (
        SELECT cell_deg AS size, count(*) AS n FROM fixes, sizes
        GROUP BY cell_deg, minute, floor(lat / cell_deg), floor(lon / cell_deg)),
    neighbours AS (
        SELECT cell_deg AS size
        FROM (SELECT *, minute + unnest([-1, 0, 1]) AS other FROM fixes, sizes) a JOIN fixes b ON a.other = b.minute
        WHERE a.mmsi < b.mmsi AND {_cells_are_adjacent('a.{}', 'b.{}')})
    SELECT cell_deg, (SELECT count(*) FROM cells WHERE size = cell_deg) AS n_cells,
        (SELECT coalesce(max(n), 0) FROM cells WHERE size = cell_deg) AS max_cell_fixes,
        (SELECT count(*) FROM neighbours WHERE size = cell_deg) AS n_neighbour_pairs, count(distance_m) AS n_pairs,
        count(*) FILTER (NOT ({_cells_are_adjacent('{}_a', '{}_b')})) AS n_pairs_beyond, min(distance_m) AS closest_m
    FROM sizes LEFT JOIN pairs ON true
    GROUP BY cell_deg"""
