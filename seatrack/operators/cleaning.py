"""Clean typed reports into plausible fixes of moving vessels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import HOUR_S, seconds_between
from seatrack.functions.sql import all_of, literal
from seatrack.operators.filters import filter_valid_reports
from seatrack.operators.timeline import Timeline
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings

# Tie-breakers for a vessel's fixes within the same second: the record ID if the source provides
# one, otherwise the column values.
TIE_BREAK_BY_RECORD = ("record_id",)
TIE_BREAK_BY_VALUES = ("lat", "lon", "sog", "cog", "name")

POSITION_COLUMNS = ("mmsi", "ts", "lat", "lon")
RECORD_POSITION_COLUMNS = ("record_id", *POSITION_COLUMNS)
FIX_COLUMNS = ("record_id", "mmsi", "name", "ts", "lat", "lon", "sog", "cog")
STEP_COLUMNS = (
    "prev_ts",
    "prev_lat",
    "prev_lon",
    "step_m",
    "gap_s",
    "implied_kn",
    "is_jump",
)


def vessel_timeline(
    by: Sequence[str] = (), tie_break: Sequence[str] = TIE_BREAK_BY_RECORD
) -> Timeline:
    """Return a timeline partitioned by the ``by`` columns and vessel, and ordered by time and ``tie_break``."""
    return Timeline((*by, "mmsi"), ("ts", *tie_break))


VESSEL_TIMELINE = vessel_timeline()


def add_step_columns(
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    timeline: Timeline = VESSEL_TIMELINE,
    one_per_second: bool = False,
) -> DataFrame:
    """Add ``STEP_COLUMNS``, including the distance and implied speed since the vessel's previous fix.

    A fix is flagged as a jump if its implied speed exceeds ``max_implied_kn``. A vessel's first fix,
    a fix in the same second as the previous one and a fix after a gap longer than ``max_gap_h`` are
    never flagged.
    """
    step_m = geo.distance_m("prev_lat", "prev_lon", "lat", "lon")
    is_jump = all_of(
        f"gap_s > 0 AND gap_s / {HOUR_S} <= {literal(settings.max_gap_h)}",
        f"implied_kn > {literal(settings.max_implied_kn)}",
    )
    return (
        timeline.with_previous(fixes, ("ts", "lat", "lon"), one_per_second)
        .selectExpr(
            "*",
            f"coalesce({step_m}, 0D) AS step_m",
            f"{seconds_between('prev_ts', 'ts')} AS gap_s",
        )
        .selectExpr("*", f"{geo.speed_kn('step_m', 'gap_s')} AS implied_kn")
        .selectExpr("*", f"coalesce({is_jump}, false) AS is_jump")
    )


def drop_jumps(
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    timeline: Timeline = VESSEL_TIMELINE,
    one_per_second: bool = False,
) -> DataFrame:
    """The fixes that are not jumps. The test is made once: a spike takes the next good fix with it."""
    return (
        add_step_columns(fixes, settings, timeline, one_per_second)
        .filter("NOT is_jump")
        .drop(*STEP_COLUMNS)
    )


def clean(
    reports: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    timeline: Timeline = VESSEL_TIMELINE,
) -> DataFrame:
    """Filter reports by study period, study area and validation rules, then drop jumps."""
    return drop_jumps(filter_valid_reports(reports, settings), settings, timeline)
