"""Identify the give-way vessel in crossing situations and check whether it took avoiding action."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import seconds_between
from seatrack.functions.sql import exprs, literal
from seatrack.operators.episodes import EPISODE_KEY
from seatrack.operators.pairs import explode_by_vessel
from seatrack.operators.profiles import HEAD_ON_DEG, OVERTAKING_DEG
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.operators.trajectories import join_fixes_in_window
from seatrack.settings import DEFAULT_SETTINGS

# A sidelight is visible from dead ahead to this many degrees off the bow.
_SIDELIGHT_DEG = 112.5


def evaluate_give_way_actions(
    episodes: DataFrame,
    tracks: DataFrame,
    lookback_s: int = 600,
    min_turn_deg: float = 20.0,
    min_speed_reduction: float = 0.25,
) -> DataFrame:
    """Return one row per crossing episode, with the give-way vessel and whether it took avoiding action.

    An episode is classified at the earliest time by which both vessels have reported within the
    ``lookback_s`` before the closest approach. Their positions at that time are dead-reckoned from
    their latest fixes. They are crossing if their courses are neither overtaking nor head-on, the
    range is closing, and one has the other on its starboard side while being to port of it. That
    vessel must give way.

    ``took_action`` is true if, by the closest approach, it had turned by at least ``min_turn_deg``
    (``turn_deg``, positive to starboard) or slowed by at least the fraction ``min_speed_reduction``
    (``slowing``). All three columns are null if it did not report again. Right-of-way rules based on
    vessel type are not considered.
    """
    episode_vessels = explode_by_vessel(episodes).select(
        *EPISODE_KEY, "closest_ts", "distance_m", "role", "mmsi"
    )
    moving_fixes = tracks.filter(
        f"sog >= {literal(DEFAULT_SETTINGS.min_sog_kn)} AND cog IS NOT NULL"
    )
    # A track has at most one fix per second, so ``lookback_s`` bounds the size of the collected lists.
    fix_struct = "struct(ts, mmsi, lat, lon, sog, cog)"
    fix_list_aggs = (
        f"sort_array(collect_list(IF(role = '{role}', {fix_struct}, NULL))) AS heard_{role}"
        for role in "ab"
    )
    approaches = (
        join_fixes_in_window(episode_vessels, moving_fixes, "closest_ts", lookback_s)
        .filter("ts <= closest_ts")
        .groupBy(*EPISODE_KEY, "distance_m")
        .agg(*exprs(*fix_list_aggs))
        .selectExpr("*", "greatest(get(heard_a, 0).ts, get(heard_b, 0).ts) AS instant")
        .selectExpr(
            "*",
            *(
                f"array_max(filter(heard_{role}, fix -> fix.ts <= instant)) AS {role}"
                for role in "ab"
            ),
        )
    )

    def must_give_way(role: str, other_role: str) -> str:
        return f"(seen_from_{role} > 0 AND seen_from_{role} <= {_SIDELIGHT_DEG} AND seen_from_{other_role} < 0)"

    crossing_deg = f"round({geo.angle_between('a.cog', 'b.cog')}, 6)"
    return (
        _with_relative_bearings(approaches)
        .filter(
            f"is_closing AND {crossing_deg} > {OVERTAKING_DEG} AND {crossing_deg} < {HEAD_ON_DEG}"
        )
        .filter(f"{must_give_way('a', 'b')} OR {must_give_way('b', 'a')}")
        .selectExpr("*", "IF(seen_from_a > 0, a, b) AS first")
        .selectExpr("*", "array_max(IF(seen_from_a > 0, heard_a, heard_b)) AS last")
        .selectExpr(
            *EPISODE_KEY,
            "distance_m",
            "first.mmsi AS give_way_mmsi",
            f"IF(last.ts > first.ts, round({geo.wrap_angle('last.cog - first.cog')}, 6), NULL) AS turn_deg",
            "IF(last.ts > first.ts, 1 - last.sog / first.sog, NULL) AS slowing",
        )
        .selectExpr(
            "*",
            f"abs(turn_deg) >= {min_turn_deg} OR slowing >= {min_speed_reduction} AS took_action",
        )
    )


def _with_relative_bearings(approaches: DataFrame) -> DataFrame:
    """Add ``is_closing`` and the relative bearing from each vessel to the other, in degrees positive to starboard."""

    def relative_position(offset_m: str, speed_fn: Callable[[str, str], str]) -> str:
        displacement_a, displacement_b = (
            f"{speed_fn(f'{role}.sog', f'{role}.cog')} * {seconds_between(f'{role}.ts', 'instant')}"
            for role in "ab"
        )
        return f"{offset_m} + {displacement_b} - {displacement_a}"

    def relative_velocity(speed_fn: Callable[[str, str], str]) -> str:
        return f"({speed_fn('b.sog', 'b.cog')} - {speed_fn('a.sog', 'a.cog')})"

    return with_columns_no_pushdown(
        approaches,
        east_m=relative_position(
            geo.east_m("a.lat", "a.lon", "b.lat", "b.lon"), geo.east_speed
        ),
        north_m=relative_position(geo.north_m("a.lat", "b.lat"), geo.north_speed),
    ).selectExpr(
        "*",
        f"east_m * {relative_velocity(geo.east_speed)} + north_m * {relative_velocity(geo.north_speed)} < 0 AS is_closing",
        f"round({geo.wrap_angle('degrees(atan2(east_m, north_m)) - a.cog')}, 6) AS seen_from_a",
        f"round({geo.wrap_angle('degrees(atan2(-east_m, -north_m)) - b.cog')}, 6) AS seen_from_b",
    )
