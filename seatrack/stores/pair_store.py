"""An incrementally maintained table of close pairs that always matches a full recompute over all deliveries."""

import math
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.clock import DAY_S, add_seconds, utc_date
from seatrack.functions.sql import literals
from seatrack.operators.cleaning import (
    RECORD_POSITION_COLUMNS,
    VESSEL_TIMELINE,
    drop_jumps,
)
from seatrack.operators.filters import filter_valid_reports
from seatrack.operators.pairs import PAIR_KEY, find_close_pairs
from seatrack.operators.tracks import max_track_gap_s
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize, scratch_scope
from seatrack.stores.store import Store, Table, collect_distinct_dates

# Reports that passed row-level validation. Position jumps are kept because a late report can make them valid.
_SCREENED_TABLE = Table(
    "screened",
    "record_id BIGINT, mmsi BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, fix_date DATE",
    "fix_date",
)
_PAIRS_TABLE = Table(
    "pairs",
    "mmsi_a BIGINT, mmsi_b BIGINT, ts_a TIMESTAMP, ts_b TIMESTAMP, time_diff_s BIGINT, event_ts TIMESTAMP,"
    " distance_m DOUBLE, since_delivery INT, event_date DATE",
    "event_date",
)


class PairStore:
    """A store of close pairs. ``since_delivery`` is the delivery since which a pair has been continuously present."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settings: SearchSettings = DEFAULT_SETTINGS,
    ):
        self._store = Store(spark, store_dir)
        self._settings = settings

    def pairs(self) -> DataFrame:
        return self._store.read(_PAIRS_TABLE).drop("event_date")

    def is_loaded(self, delivery_no: int) -> bool:
        return f"delivery {delivery_no}" in self._store.labels

    def load(self, delivery_no: int, reports_df: DataFrame) -> None:
        """Insert, update and delete pairs for a delivery of typed reports. No-op if it is already loaded.

        A report can change the position jump check of the next fix, at most the maximum track gap
        later, and either fix can affect pairs within the time tolerance. Only date partitions in that
        range are recomputed and rewritten; beyond those, only the adjacent dates are read.
        """
        if self.is_loaded(delivery_no):
            return
        tolerance_s = self._settings.time_tolerance_s
        lookahead_s = max_track_gap_s(self._settings) + tolerance_s
        with scratch_scope(), self._store.commit(f"delivery {delivery_no}") as changes:
            valid_df = filter_valid_reports(reports_df, self._settings)
            incoming_df = materialize(
                valid_df.selectExpr(
                    *RECORD_POSITION_COLUMNS, f"{utc_date('ts')} AS fix_date"
                )
            )
            dates_expr = f"sequence({utc_date(add_seconds('ts', -tolerance_s))}, {utc_date(add_seconds('ts', lookahead_s))})"
            dates = collect_distinct_dates(incoming_df, f"explode({dates_expr})")
            if dates:
                existing_df = self._store.read(
                    _SCREENED_TABLE,
                    _expand_dates(dates, math.ceil(lookahead_s / DAY_S)),
                )
                new_df = _filter_new_reports(incoming_df, existing_df)
                changes.append(_SCREENED_TABLE, new_df)
                changes.replace(
                    _PAIRS_TABLE,
                    self._search(existing_df.unionByName(new_df), dates, delivery_no),
                    dates,
                )

    def _search(
        self, valid_df: DataFrame, dates: list[date], delivery_no: int
    ) -> DataFrame:
        existing_pairs_df = self._store.read(_PAIRS_TABLE, dates).select(
            *PAIR_KEY, "since_delivery"
        )
        fixes_df = drop_jumps(
            valid_df.drop("fix_date"),
            self._settings,
            replace(VESSEL_TIMELINE, from_tables=True),
        )
        return (
            find_close_pairs(materialize(fixes_df), self._settings)
            .selectExpr("*", f"{utc_date('event_ts')} AS event_date")
            .filter(f"event_date IN ({literals(dates)})")
            .join(existing_pairs_df, list(PAIR_KEY), "left")
            .fillna(delivery_no, "since_delivery")
        )


def _filter_new_reports(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming reports not yet stored. Only record IDs are shuffled, unless many are redelivered."""
    duplicate_ids_df = materialize(
        incoming_df.select("record_id").join(existing_df, "record_id", "left_semi")
    )
    return (
        incoming_df
        if duplicate_ids_df.isEmpty()
        else incoming_df.join(duplicate_ids_df, "record_id", "left_anti")
    )


def _expand_dates(dates: list[date], days: int) -> set[date]:
    return {
        day + timedelta(offset) for day in dates for offset in range(-days, days + 1)
    }
