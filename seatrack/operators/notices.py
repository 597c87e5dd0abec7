"""Reconcile watch officers' incident notices with AIS reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seatrack.functions import geo
from seatrack.functions.clock import add_seconds, time_slot, time_slots
from seatrack.functions.parsing import parse_long
from seatrack.functions.sql import exprs
from seatrack.operators.cleaning import POSITION_COLUMNS
from seatrack.operators.grid import Grid
from seatrack.operators.pairs import find_close_pairs, explode_by_vessel
from seatrack.operators.rows import union_by_name
from seatrack.operators.trajectories import join_fixes_in_window
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

IS_VALID_ENCOUNTER_NOTICE = "noticed_at IS NOT NULL AND mmsi_a != mmsi_b"


def with_vessel_mmsis(notices: DataFrame) -> DataFrame:
    """Parse each notice's two MMSIs into numeric ``mmsi_a`` and ``mmsi_b`` columns, preserving their order."""
    return notices.selectExpr(
        "*", f"{parse_long('mmsi_1')} AS mmsi_a", f"{parse_long('mmsi_2')} AS mmsi_b"
    )


def find_witnesses(
    notices: DataFrame,
    tracks: DataFrame,
    within_m: float = geo.NAUTICAL_MILE_M,
    within_s: int = 600,
) -> DataFrame:
    """Find all vessels near each notice's location within its time window. Reads ``tracks`` several times."""
    query_points = (
        with_vessel_mmsis(notices)
        .filter(f"noticed_at IS NOT NULL AND {geo.on_globe('latitude', 'longitude')}")
        .selectExpr(
            "notice_id",
            "noticed_at AS ts",
            "latitude AS lat",
            "longitude AS lon",
            "array(mmsi_a, mmsi_b) AS named",
        )
    )
    return (
        Grid(within_m, within_s)
        .neighbours(query_points, tracks.selectExpr(*POSITION_COLUMNS))
        .groupBy(*exprs("notice_id_a AS notice_id", "mmsi_b AS mmsi"))
        .agg(
            *exprs(
                "count(*) AS n_fixes",
                "min(ts_b) AS first_ts",
                "max(ts_b) AS last_ts",
                "min(distance_m) AS min_distance_m",
                "bool_or(array_contains(named_a, mmsi_b) IS TRUE) AS is_named",
            )
        )
    )


def evaluate_detection_outcomes(
    notices: DataFrame,
    reports: DataFrame,
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    within_s: int = 600,
) -> DataFrame:
    """Report whether each notice's vessels are detected as a close pair within its time window, and if not, why.

    The outcome is 'unusable', 'detected', 'not_heard' (a vessel sent no report), 'filtered_out'
    (cleaning removed all of a vessel's fixes) or 'not_close'. Only the named vessels' fixes are searched.
    """

    def in_notice_window(ts: str) -> str:
        return f"({ts} BETWEEN {add_seconds('noticed_at', -within_s)} AND {add_seconds('noticed_at', within_s)})"

    parsed_notices = with_vessel_mmsis(notices)
    vessels = explode_by_vessel(
        parsed_notices.filter(IS_VALID_ENCOUNTER_NOTICE)
    ).select("notice_id", "noticed_at", "role", "mmsi")
    window_fixes = materialize(
        join_fixes_in_window(
            vessels, fixes, "noticed_at", within_s + settings.time_tolerance_s
        )
    )
    evidence = union_by_name(
        parsed_notices.selectExpr(
            "notice_id", f"({IS_VALID_ENCOUNTER_NOTICE}) IS TRUE AS is_usable"
        ),
        _find_reporting_vessels(vessels, reports, within_s).selectExpr(
            "notice_id", "role = 'a' AS heard_a", "role = 'b' AS heard_b"
        ),
        window_fixes.filter(in_notice_window("ts")).selectExpr(
            "notice_id", "role = 'a' AS kept_a", "role = 'b' AS kept_b"
        ),
        find_close_pairs(window_fixes, settings, by=["notice_id", "noticed_at"])
        .filter(in_notice_window("event_ts"))
        .select("notice_id", "distance_m"),
    )
    outcome = """CASE WHEN NOT bool_or(is_usable) THEN 'unusable'
                      WHEN count(distance_m) > 0 THEN 'detected'
                      WHEN (bool_or(heard_a) AND bool_or(heard_b)) IS NOT TRUE THEN 'not_heard'
                      WHEN (bool_or(kept_a) AND bool_or(kept_b)) IS NOT TRUE THEN 'filtered_out'
                      ELSE 'not_close' END"""
    return evidence.groupBy("notice_id").agg(
        *exprs(
            f"{outcome} AS outcome",
            "count(distance_m) AS n_pairs",
            "min(distance_m) AS closest_m",
        )
    )


def _find_reporting_vessels(
    vessels: DataFrame, reports: DataFrame, within_s: int
) -> DataFrame:
    """Find the named vessels that sent at least one report within their notice's time window.

    A time slot is shorter than the window, so checking each slot's first and last report is sufficient.
    """
    start = add_seconds("noticed_at", -within_s)
    end = add_seconds("noticed_at", within_s)
    report_ranges = reports.groupBy(
        *exprs("mmsi AS sender", f"{time_slot('ts', within_s)} AS sent_in")
    ).agg(*exprs("min(ts) AS first_ts", "max(ts) AS last_ts"))
    return vessels.selectExpr(
        "*", f"explode({time_slots(start, end, within_s)}) AS slot"
    ).join(
        report_ranges,
        expr(
            f"sender = mmsi AND sent_in = slot AND first_ts <= {end} AND last_ts >= {start}"
        ),
    )
