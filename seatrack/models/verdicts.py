"""Classifying encounters as collisions, near misses, routine passes, tows, pilot transfers or drills."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions.arrays import distances_m, turns
from seatrack.functions.clock import seconds_between
from seatrack.models.training import classify
from seatrack.operators.notices import IS_VALID_ENCOUNTER_NOTICE, with_vessel_mmsis
from seatrack.operators.pairs import explode_by_vessel
from seatrack.operators.trajectories import join_fixes_in_window

WINDOW_S = 900

_VESSEL_FEATURES = (
    "n_fixes",
    "heard_s",
    "median_sog",
    "least_sog",
    "top_sog",
    "kept_speed",
    "turning_deg",
)
_PAIR_FEATURES = (
    "least_m",
    "median_m",
    "greatest_m",
    "within_60m_s",
    "within_300m_s",
    "closing_m_per_s",
)
_N_FEATURES = 2 * len(_VESSEL_FEATURES) + len(_PAIR_FEATURES)
# All features are non-negative, so a tree split can isolate this sentinel.
_MISSING_VALUE = -1.0


def predict_verdicts(notices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the ``split``, ``verdict`` and ``predicted`` verdict of each notice that names two vessels.

    Features use only the two vessels' movements within ``WINDOW_S`` of the notice. At one fix per
    second, this bounds the number of rows in each notice's group.
    """
    valid_notices = with_vessel_mmsis(notices).filter(IS_VALID_ENCOUNTER_NOTICE)
    vessels = explode_by_vessel(valid_notices).select(
        "notice_id", "noticed_at", "role", "mmsi"
    )
    offset_s = seconds_between("noticed_at", "ts")
    features = (
        join_fixes_in_window(vessels, tracks, "noticed_at", WINDOW_S)
        .selectExpr(
            "notice_id",
            "role = 'a' AS is_a",
            f"{offset_s} AS second",
            "lat",
            "lon",
            "sog",
            "cog",
        )
        .groupBy("notice_id")
        .applyInArrow(
            _compute_notice_features, "notice_id BIGINT, described ARRAY<DOUBLE>"
        )
    )
    examples = valid_notices.join(features, "notice_id", "left").selectExpr(
        "notice_id",
        "verdict",
        f"coalesce(described, array_repeat({_MISSING_VALUE}D, {_N_FEATURES})) AS features",
    )
    return classify(examples, "notice_id", "verdict", "predicted")


def _compute_notice_features(fixes: pa.Table) -> pa.Table:
    """Compute the features of one notice. They are invariant to the order of the two vessels."""
    fixes = fixes.sort_by("second")
    motion = np.stack(
        [fixes[name].to_numpy() for name in ("second", "lat", "lon", "sog", "cog")]
    )
    is_a = fixes["is_a"].to_numpy()
    track_a = motion[:, is_a]
    track_b = motion[:, ~is_a]
    vessel_features = np.sort(
        [_compute_vessel_features(track_a), _compute_vessel_features(track_b)], axis=0
    )
    features = [*vessel_features.ravel(), *_compute_pair_features(track_a, track_b)]
    return pa.table(
        {
            "notice_id": fixes["notice_id"][:1],
            "described": [np.array(features, dtype=float)],
        }
    )


def _compute_vessel_features(track: np.ndarray) -> list[float]:
    offset_s, _, _, sog, cog = track
    sog = sog[~np.isnan(sog)]
    cog = cog[~np.isnan(cog)]
    if not sog.size:
        return [_MISSING_VALUE] * len(_VESSEL_FEATURES)
    speed_ratio = (np.median(sog[-5:]) + 1) / (np.median(sog[:5]) + 1)
    total_turn_deg = np.abs(turns(cog[:-1], cog[1:])).sum()
    return [
        len(offset_s),
        np.ptp(offset_s),
        np.median(sog),
        sog.min(),
        sog.max(),
        speed_ratio,
        total_turn_deg,
    ]


def _compute_pair_features(track_a: np.ndarray, track_b: np.ndarray) -> list[float]:
    """Summarise the distance between the vessels, interpolated per second while their tracks overlap in time."""
    both_present = track_a.size and track_b.size
    times = (
        np.arange(
            max(track_a[0, 0], track_b[0, 0]), min(track_a[0, -1], track_b[0, -1]) + 1
        )
        if both_present
        else []
    )
    if len(times) < 2:
        return [_MISSING_VALUE] * len(_PAIR_FEATURES)
    positions = [
        np.interp(times, offset_s, degrees)
        for offset_s, lat, lon, _, _ in (track_a, track_b)
        for degrees in (lat, np.unwrap(lon, period=360))
    ]
    dist_m = distances_m(*positions)
    closing_speed = np.median(np.abs(np.diff(dist_m)))
    return [
        dist_m.min(),
        np.median(dist_m),
        dist_m.max(),
        (dist_m <= 60).sum(),
        (dist_m <= 300).sum(),
        closing_speed,
    ]
