"""Additional queries built on the proximity join: nearest vessels and shared positions."""

from pyspark.sql import DataFrame

from seatrack.functions.sql import exprs, literal
from seatrack.operators.pairs import (
    PAIR_KEY,
    RANKED_DISTANCE,
    VESSEL_PAIR,
    build_search_grid,
)
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings


def find_nearest_vessels(
    fixes: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each fix, find the nearest fix of another vessel and count the other vessels, both within the search limits.

    Reads ``fixes`` several times.
    """
    candidate = f"struct({RANKED_DISTANCE} AS rank, time_diff_s, record_id_b, mmsi_b, distance_m)"
    nearest = (
        build_search_grid(settings)
        .neighbours(fixes, fixes)
        .groupBy(*exprs("record_id_a AS record_id"))
        .agg(
            *exprs(
                f"min({candidate}) AS nearest",
                "count(DISTINCT mmsi_b) AS n_vessels_near",
            )
        )
    )
    return fixes.join(nearest, "record_id", "left").selectExpr(
        "record_id",
        "mmsi",
        "nearest.record_id_b AS nearest_record_id",
        "nearest.mmsi_b AS nearest_mmsi",
        "nearest.distance_m",
        "nearest.time_diff_s",
        "coalesce(n_vessels_near, 0) AS n_vessels_near",
    )


def find_shared_positions(
    fixes: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find vessel pairs with fixes closer than the minimum distance, such as one antenna using two MMSIs.

    Reads ``fixes`` several times.
    """
    overlap_settings = settings.but(
        min_distance_m=0.0, max_distance_m=settings.min_distance_m
    )
    return (
        build_search_grid(overlap_settings)
        .pairs(fixes)
        .filter(f"distance_m < {literal(settings.min_distance_m)}")
        .select(*PAIR_KEY)
        .distinct()
        .groupBy(*VESSEL_PAIR)
        .agg(
            *exprs(
                "count(*) AS n_overlaps",
                "count_if(ts_a = ts_b) AS n_same_second",
                "min(ts_a) AS first_ts",
                "max(ts_a) AS last_ts",
            )
        )
    )
