"""Derived tables used as inputs by most queries."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.sql import exprs
from seatrack.jobs.closest_encounter import build_report_trajectories
from seatrack.operators.cleaning import (
    RECORD_POSITION_COLUMNS,
    clean,
    drop_jumps,
    add_step_columns,
)
from seatrack.operators.episodes import build_episodes
from seatrack.operators.filters import (
    RULE_ONLY_COLUMNS,
    FILTER_COLUMNS,
    violates_any_rule,
    filter_valid_reports,
)
from seatrack.operators.pairs import (
    to_encounter_report,
    find_close_pairs,
    find_closest_encounters,
)
from seatrack.operators.tracks import build_tracks
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.reports import REPORT_COLUMNS, parse_reports
from seatrack.sources.scratch import materialize
from seatrack.sources.tables import read_table


def reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and parse the AIS reports, selecting ``columns`` (all by default)."""
    return parse_reports(
        read_table(spark, data_dir, "ais_reports"), columns or REPORT_COLUMNS
    )


def reports_for_cleaning(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return parsed reports with the columns required for cleaning, plus ``extra_columns``."""
    return reports(spark, data_dir, "record_id", *FILTER_COLUMNS, *extra_columns)


def fixes(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the record ID, MMSI, timestamp, position and ``extra_columns`` of the cleaned fixes."""
    cleaned_df = clean(reports_for_cleaning(spark, data_dir, *extra_columns), settings)
    return cleaned_df.selectExpr(*RECORD_POSITION_COLUMNS, *extra_columns)


def materialized_fixes(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Materialize and return the result of ``fixes``."""
    return materialize(fixes(spark, data_dir, *extra_columns, settings=settings))


def worldwide_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned fixes without filtering by study period or area."""
    valid_df = reports_for_cleaning(spark, data_dir).filter(
        f"ts IS NOT NULL AND NOT {violates_any_rule()}"
    )
    return drop_jumps(valid_df.drop(*RULE_ONLY_COLUMNS))


def closest_with_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the closest encounter report and both vessels' tracks around the encounter."""
    cleaned_df = materialized_fixes(spark, data_dir, "name", "sog", "cog")
    report_df = to_encounter_report(find_closest_encounters(cleaned_df))
    return report_df, build_report_trajectories(report_df, cleaned_df)


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounter episodes using the default search settings."""
    return build_episodes(find_close_pairs(materialized_fixes(spark, data_dir)))


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with step metrics relative to each vessel's previous report."""
    return add_step_columns(filter_valid_reports(reports_for_cleaning(spark, data_dir)))


def tracks(spark: SparkSession, data_dir: str, *motion_columns: str) -> DataFrame:
    """Build complete vessel tracks with the requested ``motion_columns`` (``sog``, ``cog``)."""
    return build_tracks(
        reports(
            spark, data_dir, *RECORD_POSITION_COLUMNS, "mobile_type", *motion_columns
        )
    )


def materialized_tracks(
    spark: SparkSession, data_dir: str, *motion_columns: str
) -> DataFrame:
    """Materialize and return the result of ``tracks`` without ``record_id``."""
    return materialize(tracks(spark, data_dir, *motion_columns).drop("record_id"))


def csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``file_name`` and first line (``header``) of each input file."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return lines_df.groupBy("file_name").agg(
        *exprs("min_by(line_text, line_no) AS header")
    )
