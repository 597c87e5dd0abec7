"""Forecasting the position of a moving vessel a few minutes ahead."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import (
    HOUR_S,
    seconds_between,
    add_seconds,
    time_slot,
    time_slots,
)
from seatrack.functions.sql import CUMULATIVE_FRAME, literal, over
from seatrack.operators.tracks import continues_voyage
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources.scratch import materialize

# Forecast horizon and lookback window, in seconds. The target is the earliest fix in the horizon range.
_HORIZON_RANGE_S = (300, 360)
_HISTORY_S = 120
# The ridge penalty is equivalent to ten examples with a predictor of 100 m and a zero residual.
_RIDGE_M2 = 10 * 100.0**2

# Candidate displacements in metres, along-track and cross-track (positive to starboard). On each axis
# the model adds their weighted sum to the dead-reckoning baseline.
_PREDICTORS = {
    "along_m": ("reckoned_m", "drift_along_m", "bend_along_m", "surge_m"),
    "across_m": ("drift_across_m", "bend_across_m", "firm_bend_m"),
}
_DEAD_RECKONING = {"along_m": "reckoned_m", "across_m": "0D"}


def forecast_positions(tracks: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the examples that end before ``train_before``, and forecast those that start at or after it.

    The model is a ridge regression on the dead-reckoning residuals, so predictions shrink towards
    dead reckoning when there is little training data.

    Returns ``mmsi``, ``ts``, ``target_ts``, the actual and the predicted position, and ``error_m``.
    """
    cutoff = literal(train_before)
    examples = materialize(_add_predictors(_build_forecast_examples(tracks)))
    train = examples.filter(f"target_ts < {cutoff}")
    along, across = (_fit_ridge_regression(train, axis) for axis in _PREDICTORS)

    bearing = f"cog + degrees(atan2({across}, {along}))"
    lat, lon = geo.destination("lat", "lon", "bearing", "way_m")
    return (
        examples.filter(f"ts >= {cutoff}")
        .selectExpr("*", f"{bearing} AS bearing", f"hypot({along}, {across}) AS way_m")
        .selectExpr(
            "mmsi",
            "ts",
            "target_ts",
            "actual_lat",
            "actual_lon",
            f"{lat} AS predicted_lat",
            f"{lon} AS predicted_lon",
        )
        .selectExpr(
            "*",
            f"{geo.distance_m('predicted_lat', 'predicted_lon', 'actual_lat', 'actual_lon')} AS error_m",
        )
    )


def _build_forecast_examples(tracks: DataFrame) -> DataFrame:
    """Return each moving fix that has a ``target`` in the same voyage, with that voyage's ``past`` fix, if any.

    Tracks are partitioned into time slices that overlap by the horizon and lookback, so each slice is self-contained.
    """
    slice_s = 2 * HOUR_S
    window = (["mmsi", "slice"], ["second"])
    step_m = geo.distance_m("prev_lat", "prev_lon", "lat", "lon")
    starts_voyage = (
        f"IF({continues_voyage(step_m, seconds_between('prev_ts', 'ts'))}, 0, 1)"
    )
    lookahead = "RANGE BETWEEN {} FOLLOWING AND {} FOLLOWING".format(*_HORIZON_RANGE_S)
    lookback = f"RANGE BETWEEN {_HISTORY_S} PRECEDING AND 1 PRECEDING"
    slices = time_slots(
        add_seconds("ts", -max(_HORIZON_RANGE_S)),
        add_seconds("ts", _HISTORY_S),
        slice_s,
    )
    return (
        tracks.selectExpr(
            "*", "unix_seconds(ts) AS second", f"explode({slices}) AS slice"
        )
        .selectExpr(
            "*",
            *(
                f"lag({column}) {over(*window)} AS prev_{column}"
                for column in ("ts", "lat", "lon")
            ),
        )
        .selectExpr(
            "*", f"sum({starts_voyage}) {over(*window, CUMULATIVE_FRAME)} AS voyage"
        )
        .selectExpr("*", "struct(voyage, ts, lat, lon, sog, cog) AS fix")
        .selectExpr(
            "*",
            f"first(fix) {over(*window, lookahead)} AS target",
            f"first(fix) {over(*window, lookback)} AS past",
        )
        .filter(f"slice = {time_slot('ts', slice_s)} AND target.voyage = voyage")
        .filter(f"sog >= {literal(DEFAULT_SETTINGS.min_sog_kn)} AND cog IS NOT NULL")
        .selectExpr(
            "mmsi",
            "ts",
            "lat",
            "lon",
            "sog",
            "cog",
            "target",
            "IF(past.voyage = voyage, past, NULL) AS past",
        )
    )


def _add_predictors(examples: DataFrame) -> DataFrame:
    def build_offset_columns(other: str) -> tuple[str, str, str]:
        """Return expressions for the time gap (s), distance (m) and course-relative bearing to another fix."""
        endpoints = ("lat", "lon", f"{other}.lat", f"{other}.lon")
        return (
            f"abs({seconds_between('ts', f'{other}.ts')}) AS {other}_s",
            f"{geo.distance_m(*endpoints)} AS {other}_m",
            f"radians({geo.bearing(*endpoints)} - cog) AS {other}_angle",
        )

    corrections = {
        # Difference between the motion observed over the lookback window and the reported speed and course.
        "drift_along_m": "-past_m * cos(past_angle) * target_s / past_s - reckoned_m",
        "drift_across_m": "-past_m * sin(past_angle) * target_s / past_s",
        # The arc extrapolated from the recent turn rate. Slight turns are mostly noise.
        "bend_along_m": "reckoned_m * (try_divide(sin(turn), turn) - 1)",
        "bend_across_m": "reckoned_m * try_divide(1 - cos(turn), turn)",
        "firm_bend_m": "IF(abs(turn) > 0.4, reckoned_m * try_divide(1 - cos(turn), turn), 0)",
        "surge_m": f"(sog - past.sog) * {geo.KNOT_M_PER_S}D * target_s",
    }
    return (
        examples.selectExpr(
            "*", *build_offset_columns("target"), *build_offset_columns("past")
        )
        .selectExpr(
            "*",
            f"sog * {geo.KNOT_M_PER_S}D * target_s AS reckoned_m",
            f"radians({geo.wrap_angle('cog - past.cog')}) * target_s / past_s AS turn",
        )
        .selectExpr(
            "mmsi",
            "ts",
            "lat",
            "lon",
            "cog",
            "reckoned_m",
            "target.ts AS target_ts",
            "target.lat AS actual_lat",
            "target.lon AS actual_lon",
            "target_m * cos(target_angle) AS along_m",
            "target_m * sin(target_angle) AS across_m",
            *(
                f"coalesce({expression}, 0) AS {name}"
                for name, expression in corrections.items()
            ),
        )
    )


def _fit_ridge_regression(train: DataFrame, axis: str) -> str:
    """Solve the ridge normal equations for one axis and return the predicted displacement as a SQL expression."""
    predictors = _PREDICTORS[axis]
    baseline = _DEAD_RECKONING[axis]
    products = (
        f"coalesce(sum({a} * ({b})), 0D)"
        for a in predictors
        for b in (*predictors, f"{axis} - {baseline}")
    )
    sums = np.reshape(train.selectExpr(*products).first(), (len(predictors), -1))
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_M2 * np.eye(len(predictors)), sums[:, -1]
    )
    # Round for determinism: the last digits of a weight depend on task completion order.
    terms = (
        f"{literal(round(float(weight), 5))} * {name}"
        for weight, name in zip(weights, predictors)
    )
    return f"({baseline} + {' + '.join(terms)})"
