"""Vessel encounter queries: classification, spatial distribution and network analysis."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import approach, identity, network, notices, profiles
from seatrack.operators.episodes import (
    EPISODE_KEY,
    build_episodes,
    find_sustained_episodes,
)
from seatrack.operators.give_way import evaluate_give_way_actions
from seatrack.operators.pairs import find_close_pairs, build_search_grid
from seatrack.operators.trajectories import trajectories
from seatrack.operators.zones import ZoneIndex, filter_berthing_zones
from seatrack.plans import inputs
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources.scratch import materialize
from seatrack.sources.tables import read_table
from seatrack.stores.vessel_register import build_register


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each vessel pair's close fixes into encounters, with their time span and closest approach."""
    return inputs.encounters(spark, data_dir)


def episode_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' tracks around each encounter, flagging the fixes to mark on a plot."""
    fixes = inputs.materialized_fixes(spark, data_dir)
    return trajectories(
        build_episodes(find_close_pairs(fixes)), fixes, EPISODE_KEY
    ).selectExpr(
        *EPISODE_KEY,
        "role",
        "seq",
        "record_id",
        "ts",
        "lat",
        "lon",
        "offset_s",
        "is_endpoint",
        "is_labelled"
    )


def sustained_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters of 20 minutes or more, including rescue vessels: likely tows or drills rather than accidents."""
    fixes = inputs.materialized_fixes(
        spark, data_dir, "name", settings=DEFAULT_SETTINGS.but(exclude_rescue=False)
    )
    return find_sustained_episodes(find_close_pairs(fixes))


def synchronised_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time of each encounter's closest approach from time-aligned positions."""
    fixes = inputs.materialized_fixes(spark, data_dir)
    return approach.compute_synchronised_distances(
        materialize(build_episodes(find_close_pairs(fixes))), fixes
    )


def collision_course_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per day, the vessel pairs projected by speed and course to come within 100 m in the next ten minutes."""
    return approach.count_course_warnings(
        inputs.materialized_fixes(spark, data_dir, "sog", "cog")
    )


def collision_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close encounters after which a vessel slowed sharply or stopped reporting."""
    return approach.find_suspected_collisions(
        materialize(inputs.encounters(spark, data_dir)),
        inputs.tracks(spark, data_dir, "sog"),
    )


def give_way_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the give-way vessel in each crossing encounter and check whether it turned or slowed."""
    return evaluate_give_way_actions(
        inputs.encounters(spark, data_dir), inputs.tracks(spark, data_dir, "sog", "cog")
    )


def encounter_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each encounter's distance in ship lengths, since 200 m is ample for two yachts but a near miss for a tanker."""
    register = materialize(
        build_register(read_table(spark, data_dir, "static_messages"))
    )
    return profiles.with_distance_in_ship_lengths(
        inputs.encounters(spark, data_dir), register
    )


def classified_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter as overtaking, crossing or head-on, and add the ship types declared as of that time."""
    episodes = build_episodes(
        find_close_pairs(inputs.materialized_fixes(spark, data_dir, "cog")),
        at_closest=("cog_a", "cog_b"),
    )
    return profiles.classify_episodes(
        episodes,
        identity.get_declared_types(read_table(spark, data_dir, "static_messages")),
    )


def encounter_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters by ship type pair and geometry, with subtotals and a grand total."""
    return profiles.summarize_by_type(classified_encounters(spark, data_dir))


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter hotspots relative to local traffic volume."""
    fixes = inputs.materialized_fixes(spark, data_dir)
    return profiles.find_hotspots(build_episodes(find_close_pairs(fixes)), fixes)


def vessel_encounter_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each moving vessel's time and distance sailed, its encounters and the vessels it encountered."""
    fixes = inputs.materialized_fixes(spark, data_dir)
    return profiles.compute_exposure(build_episodes(find_close_pairs(fixes)), fixes)


def open_water_daily_closest(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each day's closest encounters, excluding harbours and anchorages, where close passes are normal."""
    berthing_index = ZoneIndex(
        filter_berthing_zones(read_table(spark, data_dir, "sea_zones"))
    )
    return profiles.daily_closest(
        berthing_index.outside(inputs.encounters(spark, data_dir)), count
    )


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into the connected components of the encounter graph."""
    return network.find_vessel_groups(
        build_search_grid().pairs(inputs.materialized_fixes(spark, data_dir))
    )


def multi_vessel_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find situations in which three or more vessels were in overlapping encounters."""
    return network.find_multi_vessel_situations(inputs.encounters(spark, data_dir))


def encounter_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's centrality in the encounter graph."""
    return network.compute_centrality(inputs.encounters(spark, data_dir))


def notice_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vessels that were nearby at the time of each incident logged by a watch officer."""
    return notices.find_witnesses(
        read_table(spark, data_dir, "watch_notices"),
        inputs.materialized_tracks(spark, data_dir),
    )


def notice_detection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged incidents the search detects and why it misses the others."""
    reports = inputs.reports(spark, data_dir, "mmsi", "ts")
    fixes = inputs.materialized_fixes(spark, data_dir)
    return notices.evaluate_detection_outcomes(
        read_table(spark, data_dir, "watch_notices"), reports, fixes
    )
