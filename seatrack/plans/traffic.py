"""Track and traffic queries: voyages, stationary periods, zones, density and traffic lanes."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import density, tracks, zones
from seatrack.operators.berths import find_berthing_areas
from seatrack.operators.cleaning import POSITION_COLUMNS
from seatrack.operators.companions import find_companions
from seatrack.operators.lanes import build_lane_network
from seatrack.operators.silences import (
    find_passes_during_silences,
    count_vessels_during_silences,
)
from seatrack.operators.thinning import simplify_tracks
from seatrack.plans import inputs
from seatrack.sources.scratch import materialize
from seatrack.sources.tables import read_table


def vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one plausible fix per vessel per second, without period or area filters."""
    return inputs.tracks(spark, data_dir, "sog", "cog")


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each track into continuous voyages, with their endpoints, distance and maximum speed."""
    return tracks.voyages(inputs.tracks(spark, data_dir, "sog"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps for moving vessels and count the other vessels reporting nearby during each gap."""
    return count_vessels_during_silences(
        inputs.materialized_tracks(spark, data_dir, "sog")
    )


def unseen_encounter_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely encounters within one nautical mile during reporting gaps, which the search may miss."""
    return find_passes_during_silences(
        inputs.materialized_tracks(spark, data_dir, "sog")
    )


def stationary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and position of each stationary period lasting at least ten minutes."""
    return tracks.find_stationary_periods(inputs.tracks(spark, data_dir, "sog"))


def minute_resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to whole-minute timestamps, interpolating across short gaps."""
    return tracks.resample(inputs.tracks(spark, data_dir)).withColumnRenamed(
        "ts", "minute_ts"
    )


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks so that every dropped fix is within 50 m of the simplified track."""
    return simplify_tracks(inputs.tracks(spark, data_dir))


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs whose daily tracks mostly overlap in space and time."""
    return find_companions(inputs.tracks(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's visits to charted zones, with entry and exit times."""
    return zones.visits(
        inputs.tracks(spark, data_dir), read_table(spark, data_dir, "sea_zones")
    )


def harbour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, vessel count and median trip duration per origin-destination harbour pair."""
    harbours = read_table(spark, data_dir, "sea_zones").filter("zone_kind = 'harbour'")
    return zones.flows(
        materialize(zones.visits(inputs.tracks(spark, data_dir), harbours)), harbours
    )


def berthing_area_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stationary periods into berthing areas and flag those matching a charted harbour or anchorage."""
    return find_berthing_areas(
        materialize(stationary_periods(spark, data_dir)),
        read_table(spark, data_dir, "sea_zones"),
    )


def traffic_lane_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return common routes as directed edges between waypoints, with their traffic volume."""
    return build_lane_network(inputs.tracks(spark, data_dir, "sog"))


def space_time_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned fixes and vessels per minute and grid cell, plus the vessels in each cell's neighbourhood."""
    return density.compute_neighbourhood_density(inputs.fixes(spark, data_dir))


def traffic_density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fix counts, vessel counts and mean speed per grid cell at three zoom levels."""
    return density.build_density_pyramid(inputs.tracks(spark, data_dir, "sog"))


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transmitter counts per grid cell and day, with totals per cell, per day and overall."""
    return density.estimate_distinct_transmitters(
        inputs.reports(spark, data_dir, *POSITION_COLUMNS)
    )
