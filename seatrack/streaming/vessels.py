"""Per-vessel streaming jobs: latest known positions and signal loss alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window
from pyspark.sql.streaming import StreamingQuery

from seatrack.functions.sql import all_of, exprs
from seatrack.operators.feed import IS_FROM_FUTURE
from seatrack.operators.filters import HAS_POSITION
from seatrack.sources.reports import parse_reports
from seatrack.stores.store import ChangeSet, Store, Table
from seatrack.streaming.feed import (
    IS_ACCEPTED,
    IS_TIMELY,
    with_event_time_watermark,
    route,
)
from seatrack.streaming.job import AppendJob, StoreJob

_LOCAL_SESSION_MERGE_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class LatestPositions(StoreJob):
    """Upserts each transmitter's last known position. Reports may arrive in any order.

    The latest fix is chosen by event time, not arrival time, and reports timestamped after their
    arrival are ignored. The state and the output table each hold one row per transmitter.
    """

    output = Table(
        "latest_positions",
        "mmsi BIGINT, record_id BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, sog DOUBLE, nav_status STRING,"
        " n_reports BIGINT",
    )
    output_mode = "update"

    def transform(self, source: DataFrame) -> DataFrame:
        report_columns = ("ts", "record_id", "lat", "lon", "sog", "nav_status")
        return (
            parse_reports(source, ("mmsi", "received_at", *report_columns))
            .filter(all_of("mmsi IS NOT NULL", f"NOT {IS_FROM_FUTURE}", HAS_POSITION))
            .groupBy("mmsi")
            .agg(
                *exprs(
                    f"max(struct({', '.join(report_columns)})) AS latest",
                    "count(*) AS n_reports",
                )
            )
            .selectExpr("mmsi", "latest.*", "n_reports")
        )

    def apply(self, batch: DataFrame, store: Store, changes: ChangeSet) -> None:
        unchanged = store.read(self.output).join(batch, "mmsi", "left_anti")
        changes.replace(self.output, unchanged.unionByName(batch).hint("rebalance"))


class SignalLossAlerts(AppendJob):
    """Appends an alert when a vessel whose last report was accepted has not reported for ``silence_s``.

    Any on-time report counts as activity. Alerts are triggered by the feed clock, without waiting for
    the vessel's next report, so closing the feed would trigger one for every vessel still under way.
    """

    schema = "mmsi BIGINT, heard_since TIMESTAMP, last_ts TIMESTAMP, n_reports BIGINT, lat DOUBLE, lon DOUBLE, sog DOUBLE"
    silence_s = 1_800

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            with_event_time_watermark(
                route(source, self.settings), f"{IS_TIMELY} AND mmsi IS NOT NULL"
            )
            .groupBy("mmsi", session_window("event_time", f"{self.silence_s} seconds"))
            .agg(
                *exprs(
                    "min(ts) AS heard_since",
                    "count(*) AS n_reports",
                    f"max(struct(ts, record_id, lat, lon, sog, {IS_ACCEPTED} AS is_accepted)) AS last",
                )
            )
            .filter("last.is_accepted")
            .selectExpr(
                "mmsi",
                "heard_since",
                "last.ts AS last_ts",
                "n_reports",
                "last.lat",
                "last.lon",
                "last.sog",
            )
        )

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        # Merge sessions before the shuffle, so a hot MMSI reaches its task as a few sessions instead of
        # all its reports. The query copies the configuration at startup, so it is safe to restore it afterwards.
        previous_value = self.spark.conf.get(_LOCAL_SESSION_MERGE_KEY)
        self.spark.conf.set(_LOCAL_SESSION_MERGE_KEY, True)
        try:
            return super().start(source, **trigger)
        finally:
            self.spark.conf.set(_LOCAL_SESSION_MERGE_KEY, previous_value)
