"""Standalone queries for inspecting the output of each step of the closest-encounter job.

Row filters run on the full typed archive, so each filter's effect is shown independently of
upstream filters. Later steps start from the cleaned fixes, as they do in the job.
"""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions import clock, geo, names
from seatrack.functions.sql import exprs
from seatrack.jobs.report_text import REPORT_TEXT
from seatrack.operators import cleaning, filters, pairs, stages
from seatrack.operators.grid import Grid
from seatrack.plans import inputs
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources import csv_files
from seatrack.sources.scratch import materialize

# The join steps expose their grid cells, so the cell size is fixed rather than tuned to traffic density.
_CELL_DEG = 0.02
_GRID = Grid.of(DEFAULT_SETTINGS)
_PAIR = ("record_id_a", "record_id_b", *pairs.PAIR_KEY)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized column names from each input file's header."""
    header_fields = inputs.csv_headers(spark, data_dir).selectExpr(
        "file_name", "posexplode(split(header, ',')) AS (i, cell)"
    )
    return header_fields.selectExpr(
        "file_name",
        "i + 1 AS position",
        "cell",
        f"{names.column_name('cell')} AS column_name",
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input files that are missing a required column, with their validation error messages."""
    validation_results = csv_files.validate_headers(
        inputs.csv_headers(spark, data_dir), pattern="*"
    )
    return validation_results.filter("status = 'missing_columns'").selectExpr(
        "file_name", f"{csv_files.REFUSAL} AS message"
    )


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's numeric columns, with malformed values cast to null."""
    return inputs.reports(
        spark, data_dir, "record_id", "mmsi", "lat", "lon", "sog", "cog"
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw and parsed timestamps."""
    return inputs.reports(spark, data_dir, "record_id", "timestamp_text", "ts")


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reports to the study period."""
    return inputs.reports(spark, data_dir, "record_id", "ts").filter(
        filters.in_period()
    )


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reports to the study area's bounding box."""
    return inputs.reports(spark, data_dir, "record_id", "lat", "lon").filter(
        filters.in_bounding_box()
    )


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports within the study radius, with their distance from the centre."""
    reports_in_area = bbox_filter(spark, data_dir).filter(filters.in_study_area())
    return reports_in_area.selectExpr(
        "*", f"{filters.km_from_centre()} AS distance_from_centre_km"
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from the study centre for each report with valid coordinates, without an area filter."""
    valid_positions = inputs.reports(spark, data_dir, "record_id", "lat", "lon").filter(
        geo.on_globe()
    )
    return valid_positions.selectExpr(
        "*", f"{filters.km_from_centre()} AS distance_from_centre_km"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a missing MMSI, latitude or longitude."""
    return _filter_by_rule(spark, data_dir, "incomplete", "mmsi", "lat", "lon")


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with an out-of-range coordinate."""
    return _filter_by_rule(spark, data_dir, "bad_coordinates", "lat", "lon")


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a 'not available' sentinel value in either coordinate."""
    return _filter_by_rule(spark, data_dir, "sentinel", "lat", "lon")


def max_speed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with an implausibly high speed; null speeds are kept."""
    return _filter_by_rule(spark, data_dir, "too_fast", "sog")


def moving_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports whose speed indicates a stationary vessel."""
    return _filter_by_rule(spark, data_dir, "not_moving", "sog")


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports whose navigational status indicates an idle vessel."""
    return _filter_by_rule(spark, data_dir, "idle_status", "nav_status")


def transmitter_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports from base stations and aids to navigation."""
    return _filter_by_rule(spark, data_dir, "not_vessel", "mobile_type")


def name_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports whose vessel name indicates a rescue boat."""
    return _filter_by_rule(spark, data_dir, "rescue", "name")


def previous_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filtered report with the timestamp and position of the vessel's previous report."""
    return inputs.steps(spark, data_dir).selectExpr(
        "record_id", "mmsi", "ts", "prev_ts", "prev_lat", "prev_lon"
    )


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filtered report's distance in metres from the vessel's previous report."""
    return inputs.steps(spark, data_dir).selectExpr("record_id", "mmsi", "ts", "step_m")


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filtered report's elapsed time and implied speed since the vessel's previous report."""
    return inputs.steps(spark, data_dir).selectExpr(
        "record_id", "mmsi", "ts", "gap_s", "implied_kn"
    )


def gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop GPS jumps from reports that pass the row-level rules, without period or area filters."""
    return inputs.worldwide_fixes(spark, data_dir).selectExpr(
        *cleaning.RECORD_POSITION_COLUMNS
    )


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned fix to a one-minute time bucket."""
    bucket_expr = clock.time_bucket("ts", clock.MINUTE_S)
    return inputs.fixes(spark, data_dir).selectExpr(
        "record_id", "ts", f"{bucket_expr} AS bucket_ts"
    )


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned fix to a 0.01-degree grid cell."""
    return inputs.fixes(spark, data_dir).selectExpr(
        "record_id", "lat", "lon", *geo.grid_cell_columns(0.01)
    )


def neighbour_expand(
    spark: SparkSession, data_dir: str, cell_deg: float = _CELL_DEG
) -> DataFrame:
    """Explode each cleaned fix into the grid cells it probes; the row count is the join's shuffle volume.

    A cell is keyed by a 240 s time ``slot``, a latitude ``band`` of height ``cell_deg``, and a ``sector`` of that
    band. Sectors are indexed eastward from the antimeridian and are at least as wide as the band is high.
    """
    return Grid.of(DEFAULT_SETTINGS.but(cell_deg=cell_deg), fixed_cells=True).visits(
        inputs.materialized_fixes(spark, data_dir)
    )


def cell_self_join(
    spark: SparkSession, data_dir: str, cell_deg: float = _CELL_DEG
) -> DataFrame:
    """Self-join fixes on grid cell to get candidate pairs from different vessels, before distance and time filters."""
    grid = Grid.of(DEFAULT_SETTINGS.but(cell_deg=cell_deg), fixed_cells=True)
    return grid.meetings(inputs.materialized_fixes(spark, data_dir)).selectExpr(*_PAIR)


def pair_box_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs that pass the cheap time and bounding-box prefilter."""
    return _GRID.within_box(
        _GRID.meetings(inputs.materialized_fixes(spark, data_dir))
    ).selectExpr(*_PAIR)


def pair_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fix pairs within the thresholds and their distances, before deduplication."""
    return _GRID.pairs(inputs.materialized_fixes(spark, data_dir)).selectExpr(
        *_PAIR, "distance_m"
    )


def pair_time_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and minimum distance for each time difference, in seconds, within the tolerance."""
    position_counts = materialize(
        inputs.fixes(spark, data_dir).groupBy(*cleaning.POSITION_COLUMNS).count()
    )
    pairs_by_time_diff = _GRID.pairs(position_counts).groupBy("time_diff_s")
    return pairs_by_time_diff.agg(
        *exprs("sum(count_a * count_b) AS n_pairs", "min(distance_m) AS closest_m")
    )


def pair_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record IDs of close pairs, deduplicated by both MMSIs and timestamps."""
    return _close_pairs(spark, data_dir).selectExpr(*_PAIR)


def midpoint_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint timestamp of each close pair."""
    return _close_pairs(spark, data_dir).selectExpr(*pairs.PAIR_KEY, "event_ts")


def midpoint_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint position of each close pair."""
    return _close_pairs(spark, data_dir).selectExpr(*pairs.PAIR_KEY, *pairs.MIDPOINT)


def closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest pair, with the reported values of both fixes."""
    closest = pairs.find_closest_encounters(
        inputs.materialized_fixes(spark, data_dir, "name", "sog")
    )
    return closest.selectExpr("*", f"{pairs.EVENT_TS} AS event_ts").selectExpr(
        *pairs.PAIR_COLUMNS
    )


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel display name for each report with a non-null MMSI."""
    reports_with_mmsi = inputs.reports(
        spark, data_dir, "record_id", "mmsi", "name"
    ).filter("mmsi IS NOT NULL")
    return reports_with_mmsi.selectExpr(
        "record_id", "mmsi", f"{names.display_name('name', 'mmsi')} AS display_name"
    )


def encounter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the closest-encounter report as text."""
    closest = pairs.find_closest_encounters(
        inputs.materialized_fixes(spark, data_dir, "name", "sog")
    )
    return pairs.to_encounter_report(closest).selectExpr(
        *pairs.VESSEL_PAIR, f"{REPORT_TEXT} AS report"
    )


def empty_stage_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage counts and outcome of the default search, with the reason if it has no result."""
    filtered_reports, stage_counts = stages.filter_and_count(
        inputs.reports_for_cleaning(spark, data_dir)
    )
    fixes = materialize(cleaning.drop_jumps(filtered_reports))
    has_encounter = not pairs.find_closest_encounters(fixes).isEmpty()
    return stages.diagnose_outcome(
        stages.with_clean_count(stage_counts, fixes), str(has_encounter), "ais_reports"
    )


def trajectory_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' fixes within the trajectory window around the closest encounter."""
    return _tracks(spark, data_dir).selectExpr("role", *cleaning.FIX_COLUMNS)


def trajectory_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trajectory fixes sorted by vessel and time, with per-vessel sequence numbers."""
    return (
        _tracks(spark, data_dir)
        .selectExpr("mmsi", "seq", "record_id", "ts")
        .orderBy("mmsi", "seq")
    )


def minutes_from_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trajectory fix's offset from the encounter in minutes, as a number and a label."""
    label_expr = clock.format_minutes_label("minutes_from_event")
    return _tracks(spark, data_dir).selectExpr(
        "role", "seq", "minutes_from_event", f"{label_expr} AS label"
    )


def track_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last fix of both encounter tracks."""
    return (
        _tracks(spark, data_dir)
        .filter("is_endpoint")
        .selectExpr("role", "seq", *cleaning.RECORD_POSITION_COLUMNS)
    )


def track_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evenly spaced fixes sampled from both encounter tracks for time labels."""
    return (
        _tracks(spark, data_dir)
        .filter("is_labelled")
        .selectExpr("role", "seq", *cleaning.RECORD_POSITION_COLUMNS)
    )


def _filter_by_rule(
    spark: SparkSession, data_dir: str, rule: str, *columns: str
) -> DataFrame:
    return inputs.reports(spark, data_dir, "record_id", *columns).filter(
        f"NOT {filters.rejection_rules()[rule]}"
    )


def _close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.find_close_pairs(inputs.materialized_fixes(spark, data_dir))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tracks = inputs.closest_with_tracks(spark, data_dir)
    return tracks
