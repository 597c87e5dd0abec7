"""Streaming encounter search: position cleaning, proximity alerts and daily closest encounters.

Spark's keyed state would send all reports for a hot key (a shared MMSI or a dense cell) to a single
task. Instead, these jobs keep the last few minutes of the feed in a state table between batches
and run the batch operators on it, which split skewed groups and produce identical results.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seatrack.functions.clock import DAY_S, add_seconds, time_slots, utc_date
from seatrack.functions.sql import literal, literals
from seatrack.operators.cleaning import FIX_COLUMNS, POSITION_COLUMNS, drop_jumps
from seatrack.operators.feed import MAX_DELAY_S
from seatrack.operators.grid import Grid
from seatrack.operators.pairs import (
    EVENT_TS,
    to_encounter_report,
    closest_first_order,
    initial_search_radius_m,
    padded_distance_limit,
    is_safely_within_limit,
    build_search_grid,
)
from seatrack.operators.rows import first_per
from seatrack.operators.timeline import Timeline
from seatrack.operators.tracks import max_track_gap_s
from seatrack.settings import SearchSettings
from seatrack.sources.scratch import materialize
from seatrack.stores.store import ChangeSet, Store, Table
from seatrack.streaming.feed import CLOCK_S, IS_ACCEPTED, route
from seatrack.streaming.job import StoreJob

_FIX_SCHEMA = "record_id BIGINT, mmsi BIGINT, name STRING, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE"

# Reports whose predecessor may still arrive, plus each vessel's latest report already checked for jumps.
PENDING_FIXES_TABLE = Table("held_back", f"{_FIX_SCHEMA}, is_judged BOOLEAN")
# Recent reports and fixes that could still pair with rows in a later batch.
RECENT_REPORTS_TABLE = Table(
    "recent_reports",
    "record_id BIGINT, received_at TIMESTAMP, mmsi BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE",
)
RECENT_FIXES_TABLE = Table("recent_fixes", _FIX_SCHEMA)

# Approximate number of time slices per batch, whether it covers one minute or a backlog of weeks.
_SLICES_PER_BATCH = 512


@dataclass(frozen=True)
class ReportBatch:
    """A micro-batch's accepted reports, their event-time span in seconds, and the first incomplete second."""

    reports: DataFrame
    span_s: int
    open_from_s: int


class _SearchJob(StoreJob):
    """Base class for jobs that process selected ``columns`` of the accepted reports."""

    columns: tuple[str, ...] = FIX_COLUMNS

    def transform(self, source: DataFrame) -> DataFrame:
        # Rows that are not accepted still advance the clock, so keep them with all other columns set to null.
        masked_columns = (
            f"IF({IS_ACCEPTED}, {column}, NULL) AS {column}" for column in self.columns
        )
        return route(source, self.settings, *self.columns).selectExpr(
            f"{CLOCK_S} AS clock_s", *masked_columns
        )

    def apply(self, batch: DataFrame, store: Store, changes: ChangeSet) -> None:
        clock_s, span_s = batch.selectExpr(
            "max(clock_s)", "max(unix_seconds(ts)) - min(unix_seconds(ts))"
        ).first()
        if clock_s is not None:
            clock_s = changes.notes["clock_s"] = max(
                clock_s, store.notes.get("clock_s", clock_s)
            )
            reports = batch.filter("record_id IS NOT NULL").drop("clock_s")
            self.take_in(
                ReportBatch(reports, span_s or 0, clock_s - MAX_DELAY_S), store, changes
            )

    @abstractmethod
    def take_in(self, batch: ReportBatch, store: Store, changes: ChangeSet) -> None:
        """Stage the ``changes`` to the ``store`` for a batch of newly accepted reports."""


class CleanPositions(_SearchJob):
    """Appends each accepted report that passes the jump check, as soon as its predecessor is final."""

    output = Table("fixes", _FIX_SCHEMA)

    def take_in(self, batch: ReportBatch, store: Store, changes: ChangeSet) -> None:
        changes.append(
            self.output, _emit_clean_fixes(batch, store, changes, self.settings)
        )


class ProximityAlerts(_SearchJob):
    """Appends an alert for each pair of nearby reports once both arrive, without waiting for the jump check."""

    columns = ("record_id", "received_at", *POSITION_COLUMNS)
    output = Table(
        "alerts",
        "record_id_a BIGINT, record_id_b BIGINT, mmsi_a BIGINT, mmsi_b BIGINT, ts_a TIMESTAMP, ts_b TIMESTAMP,"
        " distance_m DOUBLE, known_at TIMESTAMP",
    )

    def take_in(self, batch: ReportBatch, store: Store, changes: ChangeSet) -> None:
        retain_from_s = batch.open_from_s - self.settings.time_tolerance_s
        reports = _union_with_recent(
            batch.reports, RECENT_REPORTS_TABLE, retain_from_s, store, changes
        )
        alerts = Grid.of(self.settings).pairs(reports, involving="is_new")
        changes.append(
            self.output,
            alerts.selectExpr(
                "*", "greatest(received_at_a, received_at_b) AS known_at"
            ),
        )


class DailyClosest(_SearchJob):
    """Maintains the closest encounter for each day, replacing it when a closer one is found."""

    output = Table(
        "daily_closest",
        "encounter_date DATE, mmsi_a BIGINT, name_a STRING, mmsi_b BIGINT, name_b STRING, ts_a TIMESTAMP,"
        " ts_b TIMESTAMP, time_diff_s BIGINT, lat DOUBLE, lon DOUBLE, distance_m DOUBLE, sog_a DOUBLE, sog_b DOUBLE",
    )

    def take_in(self, batch: ReportBatch, store: Store, changes: ChangeSet) -> None:
        new_fixes = materialize(_emit_clean_fixes(batch, store, changes, self.settings))
        retain_from_s = batch.open_from_s - self.settings.time_tolerance_s
        fixes = _union_with_recent(
            new_fixes, RECENT_FIXES_TABLE, retain_from_s, store, changes
        )
        existing = store.read(self.output)
        new_encounters = to_encounter_report(
            _find_closest_new_pairs(fixes, self._narrowed(fixes, existing)),
            "encounter_date",
        )
        # All fixes for a given second are emitted together, so a new encounter never ties with a stored row.
        candidates = existing.unionByName(new_encounters)
        changes.replace(
            self.output,
            first_per(
                candidates, ["encounter_date"], closest_first_order(tie_break=())
            ),
        )

    def _narrowed(self, fixes: DataFrame, existing: DataFrame) -> SearchSettings:
        """Return settings capped at the largest distance that could still update a day covered by ``fixes``."""
        days = fixes.selectExpr(f"{utc_date('ts')} AS encounter_date").join(
            existing, "encounter_date", "left"
        )
        limit_m = f"least({padded_distance_limit('distance_m')}, {literal(self.settings.max_distance_m)})"
        return self.settings.but(
            max_distance_m=days.selectExpr(f"coalesce(max({limit_m}), 0D)").first()[0]
        )


def _find_closest_new_pairs(fixes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return each day's closest pair that includes a new fix.

    The full radius is searched only for days with no match within the initial radius.
    """

    def find_closest_per_day(fixes: DataFrame, settings: SearchSettings) -> DataFrame:
        pairs = build_search_grid(settings).pairs(fixes, involving="is_new")
        dated_pairs = pairs.selectExpr("*", f"{utc_date(EVENT_TS)} AS encounter_date")
        return first_per(dated_pairs, ["encounter_date"], closest_first_order())

    radius_m = initial_search_radius_m(settings)
    near_pairs = materialize(
        find_closest_per_day(fixes, settings.but(max_distance_m=radius_m)).filter(
            is_safely_within_limit(radius_m)
        )
    )
    matched_days = [
        row[0] for row in near_pairs.selectExpr("unix_date(encounter_date)").collect()
    ]
    candidate_days = time_slots(
        add_seconds("ts", -settings.time_tolerance_s),
        add_seconds("ts", settings.time_tolerance_s),
        DAY_S,
    )
    remaining = (
        fixes.filter(
            f"size(array_except({candidate_days}, array({literals(matched_days)}))) > 0"
        )
        if matched_days
        else fixes
    )
    if remaining.isEmpty():
        return near_pairs
    return near_pairs.unionByName(
        find_closest_per_day(remaining, settings).join(
            near_pairs, "encounter_date", "left_anti"
        )
    )


def _emit_clean_fixes(
    batch: ReportBatch, store: Store, changes: ChangeSet, settings: SearchSettings
) -> DataFrame:
    """Return the clean fixes for newly completed seconds and buffer later reports for the next batch."""
    reports = store.read(PENDING_FIXES_TABLE).unionByName(
        batch.reports.selectExpr("*", "false AS is_judged")
    )
    is_complete = f"unix_seconds(ts) < {batch.open_from_s}"
    within_max_gap = (
        f"unix_seconds(ts) >= {batch.open_from_s - max_track_gap_s(settings)}"
    )
    predecessors = first_per(
        reports.filter(f"{is_complete} AND {within_max_gap}"),
        ["mmsi"],
        ["ts DESC", "record_id DESC"],
    )
    pending = reports.filter(f"NOT {is_complete}").unionByName(predecessors)
    changes.replace(
        PENDING_FIXES_TABLE,
        pending.selectExpr(*FIX_COLUMNS, f"{is_complete} AS is_judged").hint(
            "rebalance"
        ),
    )

    timeline = Timeline(
        ["mmsi"],
        ["ts", "record_id"],
        batch.span_s // _SLICES_PER_BATCH + 1,
        from_tables=True,
    )
    return (
        drop_jumps(reports.filter(is_complete), settings, timeline)
        .filter("NOT is_judged")
        .drop("is_judged")
    )


def _union_with_recent(
    new_rows: DataFrame,
    state_table: Table,
    retain_from_s: int,
    store: Store,
    changes: ChangeSet,
) -> DataFrame:
    """Union ``new_rows``, flagged by ``is_new``, with ``state_table`` and evict state before ``retain_from_s``."""
    combined = (
        store.read(state_table)
        .selectExpr("*", "false AS is_new")
        .unionByName(new_rows.selectExpr("*", "true AS is_new"))
    )
    changes.replace(
        state_table,
        combined.filter(f"unix_seconds(ts) >= {retain_from_s}").hint("rebalance"),
    )
    return combined
