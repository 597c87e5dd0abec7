"""Classify encounters and aggregate them by geometry, ship type, location, vessel and day."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import DAY_S, MINUTE_S, time_slot, utc_date
from seatrack.functions.sql import exprs, literal
from seatrack.operators.cleaning import add_step_columns
from seatrack.operators.episodes import EPISODE_KEY
from seatrack.operators.medians import aggregate_with_median
from seatrack.operators.pairs import RANKED_DISTANCE, explode_by_vessel
from seatrack.operators.rows import union_by_name, top_n_per_group
from seatrack.operators.timeline import Timeline
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

# Thresholds on the angle between two courses: the maximum for overtaking and the minimum for head-on.
OVERTAKING_DEG, HEAD_ON_DEG = 22.5, 157.5


def classify_episodes(episodes: DataFrame, declared_types: DataFrame) -> DataFrame:
    """Classify each episode's geometry and look up the declared ship types as of its closest approach.

    ``episodes`` must include ``cog_a`` and ``cog_b`` from the closest pair.
    """
    angle_expr = f"IF({geo.is_valid_course('cog_a')} AND {geo.is_valid_course('cog_b')}, {geo.angle_between('cog_a', 'cog_b')}, NULL)"
    vessel_episodes = explode_by_vessel(episodes).selectExpr(
        *EPISODE_KEY,
        "distance_m",
        f"round({angle_expr}, 6) AS angle_deg",
        "role",
        "mmsi",
        "closest_ts AS ts",
    )
    declarations = declared_types.selectExpr(
        "mmsi", "sent_at AS ts", "struct(sent_at, message_id, ship_type) AS said"
    )
    # Declarations have a null role, so they sort before episode rows with the same timestamp.
    with_latest_type = Timeline(("mmsi",), ("ts", "role"), DAY_S).with_running_max(
        union_by_name(vessel_episodes, declarations), latest="said"
    )
    geometry_expr = f"""CASE WHEN angle_deg IS NULL THEN 'unknown'
                        WHEN angle_deg <= {OVERTAKING_DEG} THEN 'overtaking'
                        WHEN angle_deg >= {HEAD_ON_DEG} THEN 'head_on'
                        ELSE 'crossing' END"""
    type_exprs = [
        f"coalesce(max(IF(role = '{role}', latest.ship_type, NULL)), 'unknown') AS type_{role}"
        for role in "ab"
    ]
    return (
        with_latest_type.filter("role IS NOT NULL")
        .groupBy(*EPISODE_KEY, "distance_m", "angle_deg")
        .agg(*exprs(f"{geometry_expr} AS geometry", *type_exprs))
    )


def summarize_by_type(classified_episodes: DataFrame) -> DataFrame:
    """Aggregate classified episodes by ship type pair and geometry. A null grouping column marks a subtotal."""
    type_pair_expr = "concat(least(type_a, type_b), '|', greatest(type_a, type_b))"
    grouping_set_rows = (
        explode_by_vessel(materialize(classified_episodes))
        .selectExpr(
            "mmsi",
            "geometry",
            "IF(role = 'a', distance_m, NULL) AS distance_m",
            f"{type_pair_expr} AS types",
        )
        .selectExpr("*", "explode(array(types, NULL)) AS type_pair")
        .selectExpr(
            "mmsi",
            "distance_m",
            "type_pair",
            "explode(array(geometry, NULL)) AS geometry",
        )
    )
    return aggregate_with_median(
        grouping_set_rows,
        ("type_pair", "geometry"),
        "distance_m",
        "median_distance_m",
        n_episodes="count(distance_m)",
        n_within_100m="count_if(distance_m <= 100)",
        n_vessels="count(DISTINCT mmsi)",
    )


def find_hotspots(
    episodes: DataFrame, fixes: DataFrame, cell_deg: float = 0.01
) -> DataFrame:
    """Return the episode count and rate per vessel-hour for each grid cell that has episodes."""
    cell_columns = exprs(*geo.grid_cell_columns(cell_deg))
    episode_stats = (
        explode_by_vessel(episodes)
        .groupBy(*cell_columns)
        .agg(
            *exprs(
                "count_if(role = 'a') AS n_episodes",
                "count(DISTINCT mmsi) AS n_vessels",
                "min(distance_m) AS min_distance_m",
            )
        )
    )
    traffic = fixes.groupBy(*cell_columns).agg(
        *exprs(f"count(DISTINCT mmsi, {time_slot('ts', MINUTE_S)}) AS minutes")
    )
    return episode_stats.join(traffic, ["lat_cell", "lon_cell"], "left").selectExpr(
        *episode_stats.columns,
        "coalesce(minutes, 0) AS vessel_minutes",
        "60 * n_episodes / minutes AS episodes_per_vessel_hour",
    )


def compute_exposure(
    episodes: DataFrame,
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    max_step_s: int = 600,
) -> DataFrame:
    """Compute each vessel's observed sailing time, distance sailed and encounter statistics."""
    is_valid_step = f"gap_s BETWEEN 1 AND {max_step_s} AND implied_kn <= {literal(settings.max_implied_kn)}"
    sailing_totals = (
        add_step_columns(fixes, settings)
        .groupBy("mmsi")
        .agg(
            *exprs(
                f"sum(IF({is_valid_step}, gap_s, 0)) AS sailed_s",
                f"sum(IF({is_valid_step}, step_m, 0)) / {geo.NAUTICAL_MILE_M} AS sailed_nm",
            )
        )
    )
    episode_stats = (
        explode_by_vessel(episodes)
        .groupBy("mmsi")
        .agg(
            *exprs(
                "count(*) AS n_episodes",
                "count(DISTINCT partner) AS n_partners",
                "min(distance_m) AS closest_m",
            )
        )
    )
    return (
        sailing_totals.join(episode_stats, "mmsi", "left")
        .fillna(0, ["n_episodes", "n_partners"])
        .selectExpr(
            "*", "try_divide(100 * n_episodes, sailed_nm) AS episodes_per_100nm"
        )
    )


def with_distance_in_ship_lengths(
    episodes: DataFrame, register: DataFrame
) -> DataFrame:
    """Divide each episode's distance by the longer vessel's length, ignoring lengths missing from the register."""
    with_lengths = episodes.select(*EPISODE_KEY, "distance_m")
    for role in "ab":
        lengths = register.selectExpr(
            f"mmsi AS mmsi_{role}", f"length_m AS length_{role}"
        )
        with_lengths = with_lengths.join(lengths, f"mmsi_{role}", "left")
    return with_lengths.selectExpr(
        *EPISODE_KEY,
        "distance_m",
        "length_a",
        "length_b",
        "distance_m / greatest(length_a, length_b) AS ship_lengths",
    )


def daily_closest(episodes: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` closest episodes per day, with their rank in ``place``."""
    dated_episodes = episodes.selectExpr(
        "*", f"{utc_date('closest_ts')} AS encounter_date"
    )
    return top_n_per_group(
        dated_episodes, ["encounter_date"], [RANKED_DISTANCE, *EPISODE_KEY], count
    ).selectExpr(
        "encounter_date",
        "place",
        "mmsi_a",
        "mmsi_b",
        "closest_ts",
        "distance_m",
        "lat",
        "lon",
    )
