"""Anomaly scoring of fixes by speed, course and turn rate relative to local traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import MINUTE_S, seconds_between
from seatrack.functions.sql import exprs
from seatrack.operators.tracks import TRACK_TIMELINE
from seatrack.sources.scratch import materialize

_CELL_KEY = ("lat_cell", "lon_cell")
_MEASURES = ("speed", "course", "turn")

# Bins per measure: compass sectors for course, and the ranges between these edges for speed and turn rate.
_N_BINS = 8
_SPEED_LIMITS_KN = (0.5, 3, 6, 10, 15, 21, 30)
_TURN_LIMITS_DEG_PER_MIN = (5, 10, 20, 35, 60, 100, 150)

# Reported course is noise below this speed, as is a turn rate measured over more than the maximum gap.
_STEERAGE_KN = 1.0
_MAX_TURN_GAP_S = 180
# Fraction of a bin's weight given to each adjacent bin, to reduce sensitivity to bin edges.
_SMOOTHING_WEIGHT = 0.25
# Pseudocount, in vessels, of the uniform prior added to every cell.
_PRIOR_VESSELS = 2


def score_movements(
    tracks: DataFrame, cell_deg: float = 0.05, min_score: float = 2.5
) -> DataFrame:
    """Add ``speed_score``, ``course_score``, ``turn_score``, their sum ``score``, and a ``reason``.

    Each grid cell has a histogram per measure, in which vessels are weighted equally regardless of
    reporting rate. A fix is scored against the *other* vessels (leave-one-out), so a vessel cannot make
    its own behaviour look normal by repeating it. A score is the log2 ratio of the uniform probability to
    the bin's probability: 0 is normal, and cells with few vessels (``n_other_vessels``) cannot produce
    high scores. If any single score reaches ``min_score``, the highest determines the reason: 'wrong_way',
    'evading', 'drifting' or 'unusual_speed'.
    """
    binned = _bin_tracks(tracks, cell_deg)
    scores = [f"{measure}_score" for measure in _MEASURES]
    max_score = f"greatest({', '.join(scores)})"
    reason = f"""CASE WHEN {max_score} < {min_score} THEN NULL
                      WHEN turn_score = {max_score} THEN 'evading'
                      WHEN course_score = {max_score} THEN 'wrong_way'
                      WHEN speed_bin <= 1 THEN 'drifting'
                      ELSE 'unusual_speed' END"""
    return (
        binned.join(_build_leave_one_out_histograms(binned), [*_CELL_KEY, "mmsi"])
        .selectExpr(
            "*", *(f"{_surprisal(measure)} AS {measure}_score" for measure in _MEASURES)
        )
        .selectExpr(
            *tracks.columns,
            "n_other_vessels",
            *scores,
            f"{'+'.join(scores)} AS score",
            f"{reason} AS reason",
        )
    )


def _bin_tracks(tracks: DataFrame, cell_deg: float) -> DataFrame:
    """Materialize the tracks and add grid cells and bins. Only the turn bin is stored, as it needs the previous fix."""

    def bucketize(value: str, edges: Sequence[float]) -> str:
        return " + ".join(f"int({value} >= {edge})" for edge in edges)

    gap_s = seconds_between("prev_ts", "ts")
    is_measurable = f"sog >= {_STEERAGE_KN} AND prev_sog >= {_STEERAGE_KN}"
    # Clamp the gap to at least half a minute so that course jitter is not mistaken for a sharp turn.
    turn_rate = f"{geo.angle_between('cog', 'prev_cog')} * {MINUTE_S} / greatest({gap_s}, {MINUTE_S // 2})"
    with_turn_bin = materialize(
        TRACK_TIMELINE.with_recent(tracks, ("ts", "sog", "cog"), _MAX_TURN_GAP_S)
        .selectExpr("*", f"IF({is_measurable}, {turn_rate}, NULL) AS turn")
        .selectExpr(
            *tracks.columns,
            f"{bucketize('turn', _TURN_LIMITS_DEG_PER_MIN)} AS turn_bin",
        )
    )
    return with_turn_bin.selectExpr(
        "*",
        *geo.grid_cell_columns(cell_deg),
        f"{bucketize('sog', _SPEED_LIMITS_KN)} AS speed_bin",
        f"IF(sog >= {_STEERAGE_KN}, int(cog * {_N_BINS} / 360), NULL) AS course_bin",
    )


def _build_leave_one_out_histograms(binned: DataFrame) -> DataFrame:
    """For each cell and vessel, build the ``<measure>_votes`` histograms over all other vessels in the cell."""
    bins = {
        f"{measure}_{i}": f"{measure}_bin = {i}"
        for measure in _MEASURES
        for i in range(_N_BINS)
    }
    fractions = (
        f"coalesce(avg(int({is_in_bin})), 0) AS {name}"
        for name, is_in_bin in bins.items()
    )
    per_vessel = materialize(binned.groupBy(*_CELL_KEY, "mmsi").agg(*exprs(*fractions)))
    totals = per_vessel.groupBy(*_CELL_KEY).agg(
        *exprs(
            "count(*) - 1 AS n_other_vessels",
            *(f"sum({name}) AS all_{name}" for name in bins),
        )
    )

    def build_histogram(measure: str) -> str:
        # Round for determinism: the last digits of a floating-point total depend on summation order.
        bin_weights = (
            f"rint((all_{name} - {name}) * 1e6) / 1e6"
            for name in bins
            if name.startswith(measure)
        )
        return f"array({', '.join(bin_weights)}) AS {measure}_votes"

    return per_vessel.join(totals, list(_CELL_KEY)).selectExpr(
        *_CELL_KEY, "mmsi", "n_other_vessels", *map(build_histogram, _MEASURES)
    )


def _surprisal(measure: str) -> str:
    hist = f"{measure}_votes"
    bin_col = f"{measure}_bin"
    if measure == "course":
        prev_bin = f"pmod({bin_col} - 1, {_N_BINS})"
        next_bin = f"pmod({bin_col} + 1, {_N_BINS})"
    else:
        prev_bin = f"greatest({bin_col} - 1, 0)"
        next_bin = f"least({bin_col} + 1, {_N_BINS - 1})"
    smoothed = f"{1 - 2 * _SMOOTHING_WEIGHT}D * {hist}[{bin_col}] + {_SMOOTHING_WEIGHT}D * ({hist}[{prev_bin}] + {hist}[{next_bin}])"
    total = " + ".join(f"{hist}[{i}]" for i in range(_N_BINS))
    return f"greatest(log2(({total} + {_PRIOR_VESSELS}) / ({_N_BINS} * ({smoothed}) + {_PRIOR_VESSELS})), 0D)"
