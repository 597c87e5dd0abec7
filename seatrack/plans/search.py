"""Queries for the closest-encounter search, its reports and its variants.

Queries that also write files take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.geo import NAUTICAL_MILE_M
from seatrack.jobs import closest_encounter, saved_runs
from seatrack.operators import cleaning, nearness, pairs, stages, tuning
from seatrack.operators.trajectories import build_plot_marks
from seatrack.plans import inputs
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources.scratch import materialize, make_unique_path
from seatrack.sources.tables import read_table


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of cleaned fixes from different vessels within the distance and time thresholds."""
    return pairs.find_close_pairs(
        inputs.materialized_fixes(spark, data_dir, "name", "sog")
    ).selectExpr(*pairs.PAIR_COLUMNS)


def worldwide_proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close pairs from the full archive, without period or area filters."""
    return pairs.find_close_pairs(
        materialize(inputs.worldwide_fixes(spark, data_dir))
    ).selectExpr(*pairs.PAIR_COLUMNS)


def closest_encounter_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the closest encounter between moving vessels, and write the report, stage counts and both tracks."""
    return closest_encounter.search_archive(
        spark, data_dir, output_dir or make_unique_path(spark, "report")
    ).report


def encounter_trajectories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both vessels' cleaned tracks around the closest encounter, and write them as CSV."""
    _, tracks = inputs.closest_with_tracks(spark, data_dir)
    tracks = materialize(
        tracks.selectExpr("role", "seq", *cleaning.FIX_COLUMNS, "minutes_from_event")
    )
    output = closest_encounter.RunOutput(
        spark, output_dir or make_unique_path(spark, "trajectories")
    )
    output.write_trajectories(tracks)
    output.publish()
    return tracks


def trajectory_plot_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers and captions for the closest-encounter plot."""
    return build_plot_marks(*inputs.closest_with_tracks(spark, data_dir))


def top_encounter_reports(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return one ranked report for each of the ``count`` closest vessel pairs, for manual review."""
    top_encounters = pairs.find_closest_encounters(
        inputs.materialized_fixes(spark, data_dir, "name", "sog"), count=count
    )
    return pairs.to_encounter_report(
        top_encounters,
        f"row_number() OVER (ORDER BY {', '.join(pairs.closest_first_order())}) AS place",
    )


def closest_encounter_per_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved run's closest encounter, if any, and write every run's report or no-result reason."""
    results = _execute_saved_runs(spark, data_dir)
    saved_runs.write_reports(
        results, output_dir or make_unique_path(spark, "run-reports")
    )
    return results.filter("outcome = 'found'").drop(
        *stages.COUNT_COLUMNS, "outcome", "reason"
    )


def no_result_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved run's stage counts and outcome, and write the reason for every run with no result."""
    results = _execute_saved_runs(spark, data_dir)
    saved_runs.write_reports(
        results.filter("outcome != 'found'"),
        output_dir or make_unique_path(spark, "diagnostics"),
    )
    return results.select("run_id", *stages.COUNT_COLUMNS, "outcome", "reason")


def duplicate_position_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MMSI pairs that report the same position, which the minimum distance threshold excludes."""
    return nearness.find_shared_positions(inputs.materialized_fixes(spark, data_dir))


def nearest_vessel_per_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned fix with the nearest other vessel within one nautical mile."""
    return nearness.find_nearest_vessels(
        inputs.materialized_fixes(spark, data_dir),
        DEFAULT_SETTINGS.but(max_distance_m=NAUTICAL_MILE_M),
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair counts and the minimum distance for each combination of distance threshold and time tolerance."""
    fixes = inputs.materialized_fixes(spark, data_dir)
    return tuning.limit_sensitivity(
        fixes,
        distances_m=(25, 50, 100, 250, 500, 1000),
        tolerances_s=(0, 10, 30, 60, 120),
    )


def search_grid_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of the pair search at coarse and fine cell sizes; both produce the same pairs."""
    return tuning.cell_size_costs(
        inputs.materialized_fixes(spark, data_dir), cell_sizes_deg=(0.01, 0.002)
    )


def rescue_exclusion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search results with rescue boats included, excluded by report and excluded by vessel."""
    rescue_boats = tuning.rescue_boats(inputs.reports(spark, data_dir, "mmsi", "name"))
    return tuning.rescue_policy_comparison(
        inputs.reports_for_cleaning(spark, data_dir), rescue_boats
    )


def approx_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily pair count with thresholds of two nautical miles and ten minutes."""
    relaxed_settings = DEFAULT_SETTINGS.but(
        max_distance_m=2 * NAUTICAL_MILE_M, time_tolerance_s=600
    )
    return tuning.estimate_pair_volume(
        inputs.materialized_fixes(spark, data_dir), relaxed_settings
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of reported speed, implied speed and reporting interval to tune cleaning thresholds."""
    return tuning.step_quantiles(
        inputs.steps(spark, data_dir), percentiles=(1, 5, 25, 50, 75, 95, 99)
    )


def _execute_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    run_settings = read_table(spark, data_dir, "run_settings")
    return saved_runs.search_runs(
        inputs.reports_for_cleaning(spark, data_dir), run_settings, "ais_reports"
    )
