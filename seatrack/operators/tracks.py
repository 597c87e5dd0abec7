"""Build complete tracks, including stationary and rescue vessels, and split them into segments."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import DAY_S, HOUR_S, MINUTE_S, seconds_between
from seatrack.functions.sql import all_of, literal
from seatrack.operators.cleaning import POSITION_COLUMNS, drop_jumps
from seatrack.operators.filters import HAS_POSITION, IS_FIXED_TRANSMITTER
from seatrack.operators.timeline import Timeline
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings

# A track has at most one fix per second, so it needs no tie-breaker and its slice sizes are bounded.
TRACK_TIMELINE = Timeline(("mmsi",), ("ts",), max_slice_rows=None)

_STEP_M = geo.distance_m("earlier.lat", "earlier.lon", "later.lat", "later.lon")
_STEP_S = seconds_between("earlier.ts", "later.ts")


def build_tracks(
    reports: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one valid fix per vessel and second, without filtering by area or time range.

    Deduplication keeps the lowest ``record_id`` in each second. Position jumps are dropped, and an invalid
    speed or course is set to null.
    """
    valid_reports = reports.filter(
        all_of(
            "ts IS NOT NULL AND mmsi IS NOT NULL",
            HAS_POSITION,
            f"NOT {IS_FIXED_TRANSMITTER}",
        )
    )
    validity_checks = {
        "sog": f"sog >= 0 AND sog <= {literal(settings.max_sog_kn)}",
        "cog": geo.is_valid_course("cog"),
    }
    motion_exprs = [
        f"IF({check}, {column}, NULL) AS {column}"
        for column, check in validity_checks.items()
        if column in reports.columns
    ]
    fixes = valid_reports.selectExpr(
        "mmsi", "ts", "record_id", "lat", "lon", *motion_exprs
    )
    return drop_jumps(fixes, settings, one_per_second=True)


def continues_voyage(
    step_m: str, step_s: str, settings: SearchSettings = DEFAULT_SETTINGS
) -> str:
    """Return a SQL predicate that checks the time gap and implied speed between two fixes are within limits."""
    return all_of(
        f"{step_s} <= {max_track_gap_s(settings)}",
        f"{geo.speed_kn(step_m, step_s)} <= {literal(settings.max_implied_kn)}",
    )


def max_track_gap_s(settings: SearchSettings = DEFAULT_SETTINGS) -> int:
    """Return the maximum gap between fixes, in seconds, for a track to count as continuous."""
    return int(settings.max_gap_h * HOUR_S)


def with_voyage_no(
    tracks: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``voyage_no`` and ``fix_no`` to each fix, both numbered from 1 over the vessel's whole track."""
    step_m = geo.distance_m("prev_lat", "prev_lon", "lat", "lon")
    is_same_voyage = continues_voyage(
        step_m, seconds_between("prev_ts", "ts"), settings
    )
    flagged = TRACK_TIMELINE.with_previous(tracks, ("ts", "lat", "lon")).selectExpr(
        *tracks.columns, f"IF({is_same_voyage}, 0, 1) AS _starts"
    )
    return TRACK_TIMELINE.with_running_sum(
        flagged, _voyages="_starts", fix_no="1"
    ).selectExpr(*tracks.columns, "int(_voyages) AS voyage_no", "fix_no")


def voyages(
    tracks: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per continuous voyage, with its number, endpoints, distance and maximum speed."""
    voyages_df = TRACK_TIMELINE.runs(
        tracks.selectExpr(*POSITION_COLUMNS, "sog"),
        continues_voyage(_STEP_M, _STEP_S, settings),
        step_sums={"sailed_m": _STEP_M},
        maxima={"max_sog": "sog"},
    ).selectExpr(
        "mmsi",
        "first.ts AS start_ts",
        "last.ts AS end_ts",
        "first.lat AS start_lat",
        "first.lon AS start_lon",
        "last.lat AS end_lat",
        "last.lon AS end_lon",
        "n_rows AS n_fixes",
        f"sailed_m / {geo.NAUTICAL_MILE_M} AS distance_nm",
        "max_sog",
    )
    numbered = Timeline(("mmsi",), ("start_ts",), DAY_S, max_slice_rows=None).numbered(
        voyages_df, "voyage_no"
    )
    return numbered.selectExpr("mmsi", "voyage_no", "* EXCEPT (mmsi, voyage_no)")


def find_stationary_periods(
    tracks: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    max_drift_m: float = 500.0,
    min_duration_s: int = 600,
) -> DataFrame:
    """Find when and where vessels were stationary, based on reported speed rather than navigational status."""
    min_sog = literal(settings.min_sog_kn)
    stays_stationary = all_of(
        f"earlier.sog < {min_sog} AND later.sog < {min_sog}",
        f"{_STEP_S} <= {max_track_gap_s(settings)}",
        f"{_STEP_M} <= {literal(max_drift_m)}",
    )
    # Merge moving fixes into runs as well, to keep each slice's output small.
    stays_moving = f"earlier.sog >= {min_sog} AND later.sog >= {min_sog}"
    fixes_with_speed = tracks.filter("sog IS NOT NULL").selectExpr(
        *POSITION_COLUMNS, "sog"
    )
    return (
        TRACK_TIMELINE.runs(fixes_with_speed, f"({stays_moving}) OR {stays_stationary}")
        .filter(f"first.sog < {min_sog}")
        .selectExpr(
            "mmsi",
            "first.ts AS start_ts",
            "last.ts AS end_ts",
            f"{seconds_between('first.ts', 'last.ts')} AS duration_s",
            "n_rows AS n_fixes",
            "first.lat",
            "first.lon",
        )
        .filter(f"duration_s >= {min_duration_s}")
    )


def resample(
    tracks: DataFrame, step_s: int = MINUTE_S, max_gap_s: int = 600
) -> DataFrame:
    """Resample positions to multiples of ``step_s``, interpolating across gaps of at most ``max_gap_s``."""
    gap_s = seconds_between("prev_ts", "ts")
    start_s = f"IF({gap_s} <= {max_gap_s}, unix_seconds(prev_ts) + 1, unix_seconds(ts))"
    first_tick = f"ceil({start_s} / {step_s})"
    last_tick = f"floor(unix_seconds(ts) / {step_s})"
    return (
        TRACK_TIMELINE.with_previous(
            tracks.selectExpr(*POSITION_COLUMNS), ("ts", "lat", "lon")
        )
        .selectExpr(
            "*",
            f"explode(IF({first_tick} <= {last_tick}, sequence({first_tick}, {last_tick}), NULL)) AS tick",
        )
        .selectExpr(
            "*", f"(tick * {step_s} - unix_seconds(prev_ts)) / {gap_s} AS share"
        )
        .selectExpr("*", f"tick * {step_s} != unix_seconds(ts) AS is_interpolated")
        .selectExpr(
            "mmsi",
            f"timestamp_seconds(tick * {step_s}) AS ts",
            f"IF(is_interpolated, {geo.interpolate_lat('prev_lat', 'lat', 'share')}, lat) AS lat",
            f"IF(is_interpolated, {geo.interpolate_lon('prev_lon', 'lon', 'share')}, lon) AS lon",
            "is_interpolated",
        )
    )
