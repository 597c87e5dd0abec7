"""Closest approach analysis: interpolated distances, projected approaches and suspected collisions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import seconds_between, utc_date
from seatrack.functions.sql import UNBOUNDED_FRAME, exprs, literal, over
from seatrack.operators.cleaning import VESSEL_TIMELINE
from seatrack.operators.episodes import EPISODE_KEY
from seatrack.operators.pairs import VESSEL_PAIR, explode_by_vessel, build_search_grid
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.operators.trajectories import join_fixes_in_window
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources.scratch import materialize

# Two vessels' legs are matched within time slots of this length, which bounds the number of leg pairs.
_LEG_SLOT_S = 120
# Distances within this tolerance of the minimum are treated as ties.
_DISTANCE_TOLERANCE_M = 0.001


def compute_synchronised_distances(
    episodes: DataFrame, fixes: DataFrame, margin_s: int = 120, max_gap_s: int = 300
) -> DataFrame:
    """Return each episode's minimum same-second distance between the vessels and when it first occurred.

    Positions are interpolated across gaps of at most ``max_gap_s``, from ``margin_s`` before the
    episode to ``margin_s`` after it. Legs between consecutive fixes are shuffled and only exploded
    into per-second rows inside tasks. Reads ``episodes`` twice.
    """
    overlaps = materialize(
        _find_leg_overlaps(episodes, _build_legs(fixes, max_gap_s), margin_s)
    )
    episode_window = over(EPISODE_KEY, ["slot"], UNBOUNDED_FRAME)
    closest_slots = (
        _compute_distance_per_second(overlaps)
        .groupBy(*EPISODE_KEY, "slot")
        .agg(*exprs("min(apart_m) AS slot_m", "count(*) AS slot_seconds"))
        .selectExpr(
            "*",
            f"min(slot_m) {episode_window} AS synchronised_m",
            f"sum(slot_seconds) {episode_window} AS n_seconds",
        )
        .filter(f"slot_m <= synchronised_m + {_DISTANCE_TOLERANCE_M}D")
    )
    closest_approaches = (
        _compute_distance_per_second(
            overlaps.join(closest_slots, [*EPISODE_KEY, "slot"])
        )
        .filter(f"apart_m <= synchronised_m + {_DISTANCE_TOLERANCE_M}D")
        .groupBy(*EPISODE_KEY, "n_seconds", "synchronised_m")
        .agg(*exprs("timestamp_seconds(min(second)) AS synchronised_ts"))
    )
    return episodes.join(closest_approaches, list(EPISODE_KEY), "left").selectExpr(
        *EPISODE_KEY,
        "distance_m AS reported_m",
        "coalesce(n_seconds, 0) AS n_seconds",
        "synchronised_m",
        "synchronised_ts",
    )


def count_course_warnings(
    fixes: DataFrame,
    warning_distance_m: float = 100.0,
    horizon_s: int = 600,
    search_radius_m: float = geo.NAUTICAL_MILE_M,
    tolerance_s: int = 30,
) -> DataFrame:
    """Count closest point of approach (CPA) warnings per vessel pair and day.

    Fixes within ``search_radius_m`` and ``tolerance_s`` of each other are projected in a local plane
    at constant speed and course. A pair triggers a warning if its CPA is within
    ``warning_distance_m`` and at most ``horizon_s`` ahead. Reads ``fixes`` several times.
    """
    fixes_with_velocity = fixes.filter(
        f"sog IS NOT NULL AND {geo.is_valid_course('cog')}"
    )
    search_settings = DEFAULT_SETTINGS.but(
        max_distance_m=search_radius_m, time_tolerance_s=tolerance_s
    )
    nearby_pairs = build_search_grid(
        search_settings, differing_in=("sog", "cog")
    ).pairs(fixes_with_velocity)

    def build_relative_motion(
        axis: str, offset: str, speed_fn: Callable[[str, str], str]
    ) -> dict[str, str]:
        """Return expressions for b's position and velocity relative to a along one axis, at the later fix."""
        speed_a = speed_fn("sog_a", "cog_a")
        speed_b = speed_fn("sog_b", "cog_b")
        age_a = seconds_between("ts_a", "later_ts")
        age_b = seconds_between("ts_b", "later_ts")
        return {
            axis: f"{offset} + {speed_b} * {age_b} - {speed_a} * {age_a}",
            f"v{axis}": f"{speed_b} - {speed_a}",
        }

    relative_motion = with_columns_no_pushdown(
        nearby_pairs.selectExpr("*", "greatest(ts_a, ts_b) AS later_ts"),
        **build_relative_motion(
            "x", geo.east_m("lat_a", "lon_a", "lat_b", "lon_b"), geo.east_speed
        ),
        **build_relative_motion("y", geo.north_m("lat_a", "lat_b"), geo.north_speed),
    )
    return (
        relative_motion.selectExpr(
            "*", "try_divide(-(x * vx + y * vy), vx * vx + vy * vy) AS ahead_s"
        )
        .selectExpr(
            "*",
            "sqrt(pow(x + vx * ahead_s, 2) + pow(y + vy * ahead_s, 2)) AS projected_m",
        )
        .filter(
            f"ahead_s >= 0 AND ahead_s <= {horizon_s} AND projected_m <= {literal(warning_distance_m)}"
        )
        .groupBy(*VESSEL_PAIR, *exprs(f"{utc_date('later_ts')} AS warning_date"))
        .agg(
            *exprs(
                "count(DISTINCT ts_a, ts_b) AS n_warnings",
                "min(later_ts) AS first_warning_ts",
                "min(projected_m) AS min_projected_m",
            )
        )
    )


def find_suspected_collisions(
    episodes: DataFrame,
    tracks: DataFrame,
    max_distance_m: float = 100.0,
    window_s: int = 600,
    reaction_s: int = 120,
) -> DataFrame:
    """Return episodes within ``max_distance_m`` after which a vessel stopped reporting or lost over half its speed.

    Speeds are medians over ``window_s`` before and after the closest approach, excluding the first
    ``reaction_s`` after it. A track has at most one fix per second, which bounds each median's input
    size. Reads ``episodes`` twice.
    """
    close_episodes = episodes.filter(
        f"distance_m <= {literal(max_distance_m)}"
    ).selectExpr(*EPISODE_KEY, "closest_ts", "distance_m")
    period_filters = {
        "before": "ts <= closest_ts",
        "after": f"{seconds_between('closest_ts', 'ts')} > {reaction_s}",
    }
    median_aggs = {
        f"sog_{period}_{role}": _lower_median(
            f"IF(role = '{role}' AND {condition}, sog, NULL)"
        )
        for role in "ab"
        for period, condition in period_filters.items()
    }
    reported_after_aggs = {
        f"heard_{role}": f"bool_or(role = '{role}' AND {period_filters['after']})"
        for role in "ab"
    }
    episode_stats = (
        join_fixes_in_window(
            explode_by_vessel(close_episodes),
            tracks.select("mmsi", "ts", "sog"),
            "closest_ts",
            window_s,
        )
        .groupBy(*EPISODE_KEY)
        .agg(
            *exprs(
                *(
                    f"{aggregate} AS {name}"
                    for name, aggregate in (median_aggs | reported_after_aggs).items()
                )
            )
        )
    )
    outcome_exprs = [f"""CASE WHEN heard_{role} IS NOT TRUE THEN 'silent'
                 WHEN sog_after_{role} < sog_before_{role} / 2 THEN 'slowed'
                 ELSE 'sailed_on' END AS outcome_{role}""" for role in "ab"]
    return (
        close_episodes.join(episode_stats, list(EPISODE_KEY), "left")
        .selectExpr(*close_episodes.columns, *median_aggs, *outcome_exprs)
        .filter("outcome_a != 'sailed_on' OR outcome_b != 'sailed_on'")
    )


def _lower_median(value: str) -> str:
    return f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})"


def _build_legs(fixes: DataFrame, max_gap_s: int) -> DataFrame:
    """Build the legs per vessel and time slot used to interpolate positions linearly from ``since`` to ``until``.

    Each ``leg`` ends at a fix. It covers only that second if no previous fix is within ``max_gap_s``.
    """
    gap_s = seconds_between("prev_ts", "ts")
    can_interpolate = f"{gap_s} <= {max_gap_s}"
    leg_struct = f"""struct(
        IF({can_interpolate}, unix_seconds(prev_ts) + 1, unix_seconds(ts)) AS since, unix_seconds(ts) AS until, lat, lon,
        IF({can_interpolate}, (lat - prev_lat) / {gap_s}, 0) AS lat_per_s,
        IF({can_interpolate}, {geo.lon_delta('prev_lon', 'lon')} / {gap_s}, 0) AS lon_per_s)"""
    return (
        VESSEL_TIMELINE.with_previous(fixes, ("ts", "lat", "lon"), one_per_instant=True)
        .selectExpr("mmsi", f"{leg_struct} AS leg")
        .selectExpr("*", f"{_explode_slots('leg.since', 'leg.until')} AS slot")
    )


def _find_leg_overlaps(
    episodes: DataFrame, legs: DataFrame, margin_s: int
) -> DataFrame:
    """Return the time intervals, per episode and slot, in which a leg of one vessel overlaps a leg of the other."""
    overlap_start = f"greatest(since, slot * {_LEG_SLOT_S}, leg_a.since, leg_b.since)"
    overlap_end = (
        f"least(until, (slot + 1) * {_LEG_SLOT_S} - 1, leg_a.until, leg_b.until)"
    )
    return (
        explode_by_vessel(episodes)
        .selectExpr(
            "*",
            f"unix_seconds(start_ts) - {margin_s} AS since",
            f"unix_seconds(end_ts) + {margin_s} AS until",
        )
        .selectExpr("*", f"{_explode_slots('since', 'until')} AS slot")
        .join(legs, ["mmsi", "slot"])
        .groupBy(*EPISODE_KEY, "slot", "since", "until")
        .agg(
            *exprs(
                *(
                    f"collect_list(IF(role = '{role}', leg, NULL)) AS legs_{role}"
                    for role in "ab"
                )
            )
        )
        .selectExpr("* EXCEPT (legs_a)", "explode(legs_a) AS leg_a")
        .selectExpr("* EXCEPT (legs_b)", "explode(legs_b) AS leg_b")
        .selectExpr(
            *EPISODE_KEY,
            "slot",
            "leg_a",
            "leg_b",
            f"{overlap_start} AS since",
            f"{overlap_end} AS until",
        )
        .filter("since <= until")
    )


def _compute_distance_per_second(overlaps: DataFrame) -> DataFrame:
    interpolated_coords = [
        f"(leg_{role}.{axis} - leg_{role}.{axis}_per_s * (leg_{role}.until - second))"
        for role in "ab"
        for axis in ("lat", "lon")
    ]
    return overlaps.selectExpr(
        "*", "explode(sequence(since, until)) AS second"
    ).selectExpr("*", f"{geo.distance_m(*interpolated_coords)} AS apart_m")


def _explode_slots(start_s: str, end_s: str) -> str:
    return f"explode(sequence(floor({start_s} / {_LEG_SLOT_S}), floor({end_s} / {_LEG_SLOT_S})))"
