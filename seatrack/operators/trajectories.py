"""Extract vessel trajectories around events and build their plot annotations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatrack.functions.clock import (
    MINUTE_S,
    format_minutes_label,
    seconds_between,
    add_seconds,
    time_slot,
    time_slots,
)
from seatrack.operators.cleaning import TIE_BREAK_BY_RECORD
from seatrack.operators.pairs import explode_by_vessel
from seatrack.operators.timeline import Timeline
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings

# A plotted track gets a time label at its start and about this many more.
_LABEL_INTERVALS = 4


def join_fixes_in_window(
    events: DataFrame, fixes: DataFrame, anchor: str, window_s: int
) -> DataFrame:
    """Join each event to the fixes with the same ``mmsi`` within ``window_s`` of its ``anchor`` timestamp.

    The join key includes a time slot, which avoids skew from high-volume MMSIs and avoids comparing
    fixes with events that are far apart in time.
    """
    slot_s = max(2 * window_s, MINUTE_S)
    start = add_seconds(anchor, -window_s)
    end = add_seconds(anchor, window_s)
    return (
        events.selectExpr("*", f"explode({time_slots(start, end, slot_s)}) AS _slot")
        .join(
            fixes.selectExpr("*", f"{time_slot('ts', slot_s)} AS _slot"),
            ["mmsi", "_slot"],
        )
        .filter(f"ts >= {start} AND ts <= {end}")
        .drop("_slot")
    )


def trajectories(
    encounters: DataFrame,
    fixes: DataFrame,
    key_cols: Sequence[str],
    settings: SearchSettings = DEFAULT_SETTINGS,
    tie_breakers: Sequence[str] = TIE_BREAK_BY_RECORD,
    anchor: str = "ts_a",
) -> DataFrame:
    """Return both vessels' fixes around the ``anchor`` timestamp of each encounter, identified by ``key_cols``.

    Adds the vessel's ``role``, the fix's ``seq`` among the track's ``n_fixes``, its ``offset_s`` and
    ``minutes_from_event``, and flags for plotting an endpoint marker (``is_endpoint``) or time label (``is_labelled``).
    """
    events = explode_by_vessel(encounters).selectExpr(
        *key_cols, "role", "mmsi", f"{anchor} AS _anchor"
    )
    window_fixes = join_fixes_in_window(
        events, fixes, "_anchor", settings.trajectory_window_min * MINUTE_S
    )
    offset_s = seconds_between("_anchor", "ts")
    return (
        Timeline([*key_cols, "role"], ["ts", *tie_breakers])
        .numbered(window_fixes, "seq", "n_fixes")
        .selectExpr(
            "* EXCEPT (_anchor)",
            f"{offset_s} AS offset_s",
            f"{offset_s} / {MINUTE_S} AS minutes_from_event",
            "seq = 1 OR seq = n_fixes AS is_endpoint",
            f"(seq - 1) % greatest(n_fixes DIV {_LABEL_INTERVALS}, 1) = 0 AS is_labelled",
        )
    )


def build_plot_marks(report: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build the captioned markers for one encounter's plot: track endpoints, relative times and the closest approach.

    ``tracks`` is the encounter's ``trajectories`` output, whose key must include ``name_a`` and ``name_b``.
    """
    marks = "array(IF(seq = 1, 'start', NULL), IF(seq = n_fixes, 'end', NULL), IF(is_labelled, 'time', NULL))"
    endpoint_caption = (
        "format_string('%s (%d) %s', IF(role = 'a', name_a, name_b), mmsi, mark)"
    )
    caption = f"IF(mark = 'time', {format_minutes_label('minutes_from_event')}, {endpoint_caption})"
    track_marks = tracks.selectExpr(
        "*", f"explode(array_compact({marks})) AS mark"
    ).selectExpr("mark", "role", "seq", "lat", "lon", f"{caption} AS caption")
    closest_mark = report.selectExpr(
        "'closest' AS mark",
        "'both' AS role",
        "0 AS seq",
        "lat",
        "lon",
        "'closest approach' AS caption",
    )
    return track_marks.unionByName(closest_mark)
