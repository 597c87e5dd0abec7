"""Detect silences (reporting gaps of moving vessels) and find other vessels that reported nearby during them."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import MINUTE_S, seconds_between, add_seconds, time_slot
from seatrack.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from seatrack.operators.grid import Grid
from seatrack.operators.rows import union_by_name
from seatrack.operators.tracks import TRACK_TIMELINE, max_track_gap_s
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings

# A gap between two fixes must exceed this duration to count as a silence.
MIN_SILENCE_S = 600

_CELL = ("lat_cell", "lon_cell")
_SILENCE_COLUMNS = ("mmsi", "silent_from", "silent_until", "gap_s", "moved_m")

# Widths, in seconds, of the nested time blocks used to aggregate interval weights.
_FINE, _MEDIUM, _COARSE = 1, 32, 1_024


def find_silences(
    tracks: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    min_gap_s: int = MIN_SILENCE_S,
) -> DataFrame:
    """Return each gap longer than ``min_gap_s`` that follows a moving fix, with the positions before and after it."""
    endpoint_columns = ("prev_lat", "prev_lon", "lat", "lon")
    return (
        TRACK_TIMELINE.with_previous(tracks, ("ts", "lat", "lon", "sog"))
        .filter(f"prev_sog >= {literal(settings.min_sog_kn)}")
        .selectExpr(
            "mmsi",
            "prev_ts AS silent_from",
            "ts AS silent_until",
            f"{seconds_between('prev_ts', 'ts')} AS gap_s",
            f"{geo.distance_m(*endpoint_columns)} AS moved_m",
            *endpoint_columns,
        )
        .filter(f"gap_s > {min_gap_s} AND gap_s <= {max_track_gap_s(settings)}")
    )


def find_passes_during_silences(
    tracks: DataFrame, within_m: float = geo.NAUTICAL_MILE_M, step_s: int = MINUTE_S
) -> DataFrame:
    """For each silence, find the vessels that reported ``within_m`` of the silent vessel's estimated position.

    The position is linearly interpolated every ``step_s`` between the fixes before and after the gap.
    Searching reported positions alone cannot detect these passes. Reads ``tracks`` several times.
    """
    fraction = "(elapsed_s / gap_s)"
    interpolated_positions = (
        find_silences(tracks)
        .selectExpr(
            "*", f"explode(sequence({step_s}L, gap_s - 1, {step_s})) AS elapsed_s"
        )
        .selectExpr(
            "mmsi",
            "silent_from",
            f"{add_seconds('silent_from', 'elapsed_s')} AS ts",
            f"{geo.interpolate_lat('prev_lat', 'lat', fraction)} AS lat",
            f"{geo.interpolate_lon('prev_lon', 'lon', fraction)} AS lon",
        )
    )
    return (
        Grid(within_m, step_s // 2)
        .neighbours(interpolated_positions, tracks)
        .groupBy(
            *exprs(
                "mmsi_a AS mmsi", "silent_from_a AS silent_from", "mmsi_b AS other_mmsi"
            )
        )
        .agg(
            *exprs(
                "min(ts_b) AS first_ts",
                "max(ts_b) AS last_ts",
                "min(distance_m) AS presumed_distance_m",
            )
        )
    )


def count_vessels_during_silences(
    tracks: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    min_gap_s: int = MIN_SILENCE_S,
    cell_deg: float = 0.1,
) -> DataFrame:
    """Count the vessels that reported during each silence in the grid cell where it began.

    A high count suggests a transponder problem; zero suggests a receiver problem. Reads ``tracks`` twice.

    Joining silences to the vessels in their cell would scale quadratically with traffic. Instead, each
    vessel contributes signed weights (see ``_build_weighted_intervals``) whose sum over a silence is
    the exact distinct vessel count. That sum is computed from running totals.
    """
    max_gap_s = max_track_gap_s(settings)
    start_cell_columns = geo.grid_cell_columns(cell_deg, "prev_lat", "prev_lon")
    silences = find_silences(tracks, settings, min_gap_s).selectExpr(
        *_SILENCE_COLUMNS, *start_cell_columns
    )
    blocks = _covering_time_blocks(
        "unix_seconds(silent_from)", f"unix_seconds(silent_until) + {min_gap_s}"
    )
    range_queries = silences.selectExpr(
        "*", "unix_seconds(silent_until) AS begins", "0L AS weight", f"inline({blocks})"
    )
    block_weights = (
        _build_weighted_intervals(tracks, cell_deg, min_gap_s)
        .filter(f"begins - ends < {max_gap_s}")
        .selectExpr("*", f"explode(array({_FINE}, {_MEDIUM}, {_COARSE})) AS width")
        .groupBy(*_CELL, "width", *exprs("floor(ends / width) AS block"), "begins")
        .agg(*exprs("sum(weight) AS weight"))
    )
    # An interval (null mmsi) that begins exactly when a silence ends sorts after the query row, so it is excluded.
    cumulative_window = over(
        [*_CELL, "width", "block"], ["begins", "mmsi NULLS LAST"], CUMULATIVE_FRAME
    )
    return (
        union_by_name(range_queries, block_weights)
        .selectExpr(*_SILENCE_COLUMNS, f"sum(weight) {cumulative_window} AS heard")
        .filter("mmsi IS NOT NULL")
        .groupBy(*_SILENCE_COLUMNS)
        .agg(*exprs("sum(heard) AS n_others_heard"))
    )


def _build_weighted_intervals(
    tracks: DataFrame, cell_deg: float, slot_s: int
) -> DataFrame:
    """Build intervals whose ``weight`` counts for a silence if ``ends`` is after its start and ``begins`` before its end.

    A vessel's fixes in one cell and time slot form a presence interval with weight +1, too short to contain
    a silence. Each gap between two of these has weight -1 and reversed bounds, so it counts only if
    both of them do. A vessel with n presence intervals in a silence thus contributes n - (n - 1) = 1.
    """
    previous_end = f"lag(ends) {over([*_CELL, 'mmsi'], ['slot'])}"
    return (
        tracks.groupBy(
            "mmsi",
            *exprs(
                *geo.grid_cell_columns(cell_deg), f"{time_slot('ts', slot_s)} AS slot"
            ),
        )
        .agg(*exprs("min(unix_seconds(ts)) AS begins", "max(unix_seconds(ts)) AS ends"))
        .selectExpr("*", f"{previous_end} AS previous_end")
        .selectExpr(
            *_CELL, "begins", "stack(2, ends, 1, previous_end, -1) AS (ends, weight)"
        )
    )


def _covering_time_blocks(start: str, end: str) -> str:
    """Return a SQL array of disjoint (``width``, ``block``) time blocks covering each second after ``start``, up to at least ``end``."""

    def build_block_range(width: int, last_block: str) -> str:
        start_block = f"floor({start} / {width})"
        later_blocks = f"filter(sequence({start_block}, {last_block}), block -> block > {start_block})"
        return f"transform({later_blocks}, block -> struct({width} AS width, block AS block))"

    def build_remaining_blocks(width: int, parent_width: int) -> str:
        return build_block_range(
            width,
            f"(floor({start} / {parent_width}) + 1) * {parent_width // width} - 1",
        )

    coarse_blocks = build_block_range(_COARSE, f"floor(({end}) / {_COARSE}) + 1")
    return f"concat({build_remaining_blocks(_FINE, _MEDIUM)}, {build_remaining_blocks(_MEDIUM, _COARSE)}, {coarse_blocks})"
