"""DuckDB reference SQL for the queries in ``preparation``."""

from seatrack.plans.inputs_sql import (
    CENTRE,
    FIXES,
    STUDY_REPORTS,
    IN_PERIOD,
    REPORTS,
    REJECTION_RULES,
    STEPS,
    distance_km_from,
    passes_rules,
    strip_whitespace,
)

_CLEANED_HEADER_CELL = strip_whitespace(
    "replace(replace(cell, chr(65279), ''), '#', '')"
)

HEADERS = f"""
    SELECT file_name, string_split(arg_min(line_text, line_no), ',') AS cells,
        [trim(regexp_replace(translate({_CLEANED_HEADER_CELL}, ' /-', '___'), '_+', '_', 'g'), '_') FOR cell IN cells] AS names,
        [lower(name) FOR name IN names] AS folded
    FROM csv_lines GROUP BY file_name"""


def _missing_columns(*expected: str) -> str:
    return f"coalesce(array_to_string([n FOR n IN {list(expected)} IF NOT list_contains(folded, lower(n))], ','), '')"


CSV_HEADER_CHECK_SQL = f"""
    SELECT file_name,
        CASE WHEN NOT file_name GLOB 'aisdk-2021-12-*.csv' THEN 'not_selected'
             WHEN missing_required != '' THEN 'missing_columns'
             WHEN list_unique(folded) < len(folded) THEN 'name_collision'
             ELSE 'ok' END AS status,
        array_to_string(names, ',') AS columns_found, missing_required, backfilled
    FROM (
        SELECT *, {_missing_columns('Latitude', 'Longitude', 'MMSI', 'Timestamp')} AS missing_required,
            {_missing_columns('Name', 'SOG', 'COG', 'Navigational_status', 'Type_of_mobile')} AS backfilled
        FROM ({HEADERS})
    )"""

TYPED_REPORTS_SQL = REPORTS

STUDY_AREA_REPORTS_SQL = f"""
    SELECT record_id, mmsi, ts, lat, lon, {distance_km_from(*CENTRE)} AS distance_from_centre_km FROM ({STUDY_REPORTS})"""

REJECTED_REPORTS_SQL = f"""
    SELECT record_id, {', '.join(f'({predicate}) IS TRUE AS {rule}' for rule, predicate in REJECTION_RULES.items())}
    FROM ({REPORTS}) WHERE NOT ({passes_rules()})"""

TRACK_STEPS_SQL = f"""
    SELECT record_id, mmsi, ts, prev_ts, prev_lat, prev_lon, step_m, gap_s, implied_kn, is_jump FROM ({STEPS})"""

CLEAN_POSITIONS_SQL = (
    f"SELECT record_id, mmsi, name, ts, lat, lon, sog, cog FROM ({FIXES})"
)

STAGE_COUNTS_SQL = f"""
    SELECT 1 AS stage_no, 'raw input' AS stage, count(*) AS n_rows FROM ais_reports
    UNION ALL SELECT 2, 'after time filter', count(*) FROM ({REPORTS}) WHERE {IN_PERIOD}
    UNION ALL SELECT 3, 'after geographic filter', count(*) FROM ({STUDY_REPORTS})
    UNION ALL SELECT 4, 'after cleaning', count(*) FROM ({FIXES})"""

SHARED_IDENTITY_CONFLICTS_SQL = f"""
    SELECT mmsi, ts::DATE AS fix_date, count(*) AS n_fixes, count(*) FILTER (is_jump) AS n_jumps,
        n_jumps / n_fixes AS jump_share, median(step_m) FILTER (is_jump) AS median_jump_m
    FROM ({STEPS}) GROUP BY 1, 2 HAVING n_jumps >= 10"""
