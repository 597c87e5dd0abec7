"""Sessionize the close pairs of two vessels into encounter episodes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seatrack.functions.clock import seconds_between
from seatrack.functions.names import is_rescue_name
from seatrack.functions.sql import CUMULATIVE_FRAME, exprs, over
from seatrack.operators.pairs import (
    EVENT_SLOT_S,
    MIDPOINT,
    RANKED_DISTANCE,
    VESSEL_PAIR,
)

EPISODE_KEY = (*VESSEL_PAIR, "start_ts")

# A gap longer than this ends an episode. Gaps within a single event slot never exceed it.
MAX_PAUSE_S = EVENT_SLOT_S


def build_episodes(
    pairs: DataFrame,
    at_closest: Sequence[str] = (),
    measures: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Aggregate the output of ``find_close_pairs`` into one row per episode, with its time range and closest approach.

    ``at_closest`` lists extra columns to take from the closest pair. ``measures`` maps extra output
    columns to an aggregate function (``sum``, ``min`` or ``max``) and the per-pair expression to aggregate.

    Pairs are pre-aggregated by event slot within their existing partitions. The window that detects
    gaps then processes at most six rows per hour per vessel pair, regardless of the reporting rate.
    """
    closest_fields = [
        f"{RANKED_DISTANCE} AS rank",
        "time_diff_s",
        "ts_a",
        "ts_b",
        "event_ts AS closest_ts",
        "distance_m",
    ]
    aggregations = {
        "start_ts": ("min", "event_ts"),
        "end_ts": ("max", "event_ts"),
        "n_pairs": ("sum", "1"),
        "closest": (
            "min",
            f"struct({', '.join([*closest_fields, *MIDPOINT, *at_closest])})",
        ),
        **(measures or {}),
    }
    gap_s = seconds_between(
        f"lag(end_ts) {over(VESSEL_PAIR, ['event_slot'])}", "start_ts"
    )
    return (
        pairs.groupBy(*VESSEL_PAIR, "event_slot")
        .agg(
            *exprs(
                *(
                    f"{aggregate}({value}) AS {name}"
                    for name, (aggregate, value) in aggregations.items()
                )
            )
        )
        .selectExpr("*", f"IF({gap_s} > {MAX_PAUSE_S}, 1, 0) AS starts")
        .selectExpr(
            "*",
            f"sum(starts) {over(VESSEL_PAIR, ['event_slot'], CUMULATIVE_FRAME)} AS episode_no",
        )
        .groupBy(*VESSEL_PAIR, "episode_no")
        .agg(
            *exprs(
                *(
                    f"{aggregate}({name}) AS {name}"
                    for name, (aggregate, _) in aggregations.items()
                )
            )
        )
        .selectExpr("* EXCEPT (episode_no, closest)", "closest.*")
        .drop("rank", "time_diff_s")
    )


def find_sustained_episodes(pairs: DataFrame, min_duration_s: int = 1_200) -> DataFrame:
    """Return episodes long enough to be deliberate, such as tows and drills, with their rescue vessel counts."""
    episodes = build_episodes(
        pairs,
        measures={
            "min_distance_m": ("min", "distance_m"),
            "total_distance_m": ("sum", "distance_m"),
            "rescue_a": ("max", f"int({is_rescue_name('name_a')})"),
            "rescue_b": ("max", f"int({is_rescue_name('name_b')})"),
        },
    )
    return episodes.selectExpr(
        *EPISODE_KEY,
        "end_ts",
        f"{seconds_between('start_ts', 'end_ts')} AS duration_s",
        "n_pairs",
        "min_distance_m",
        "total_distance_m / n_pairs AS mean_distance_m",
        "rescue_a + rescue_b AS n_rescue_vessels",
    ).filter(f"duration_s >= {min_duration_s}")
