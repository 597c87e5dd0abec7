"""Queries that parse raw reports into clean fixes and audit the dropped records."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import cleaning, filters, shared_identities, stages
from seatrack.operators.last_good_fix import validate_against_last_good_fix
from seatrack.plans import inputs
from seatrack.sources import csv_files


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input file is loadable, listing normalized, missing required and missing optional columns."""
    return csv_files.validate_headers(inputs.csv_headers(spark, data_dir)).selectExpr(
        *csv_files.CHECK_COLUMNS
    )


def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and numeric fields of every report; malformed values become null."""
    return inputs.reports(spark, data_dir)


def study_area_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports within the study period and area, with their distance from the centre."""
    reports_df = inputs.reports(
        spark, data_dir, "record_id", *cleaning.POSITION_COLUMNS
    )
    return reports_df.filter(filters.in_study_scope()).selectExpr(
        "*", f"{filters.km_from_centre()} AS distance_from_centre_km"
    )


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that fail row-level validation, with a flag per rule, regardless of study period or area."""
    return filters.get_rejected_reports(
        inputs.reports(spark, data_dir, "record_id", *filters.RULE_COLUMNS)
    )


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's distance, time gap, speed and jump flag relative to the vessel's previous report."""
    return inputs.steps(spark, data_dir).selectExpr(
        "record_id", "mmsi", "ts", *cleaning.STEP_COLUMNS
    )


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes of moving vessels within the study period and area."""
    return inputs.fixes(spark, data_dir, "name", "sog", "cog").selectExpr(
        *cleaning.FIX_COLUMNS
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports remaining after loading, time filtering, geographic filtering and cleaning."""
    valid_df, counts = stages.filter_and_count(
        inputs.reports_for_cleaning(spark, data_dir)
    )
    return stages.unpivot_stage_counts(
        stages.with_clean_count(counts, cleaning.drop_jumps(valid_df))
    )


def last_good_fix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stricter jump check against the last accepted fix, so valid fixes after an outlier are kept."""
    return validate_against_last_good_fix(
        filters.filter_valid_reports(inputs.reports_for_cleaning(spark, data_dir))
    )


def shared_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs and dates with enough position jumps to indicate that several vessels share the MMSI."""
    return shared_identities.find_identity_conflicts(inputs.steps(spark, data_dir))


def shared_identity_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid report to a physical vessel's track and flag jumps within that track."""
    return shared_identities.split_tracks(
        filters.filter_valid_reports(
            inputs.reports_for_cleaning(spark, data_dir, "cog")
        )
    )
