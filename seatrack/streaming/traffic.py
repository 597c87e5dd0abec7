"""Streaming traffic counts per grid cell and per zone, with duplicate reports counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions import geo
from seatrack.functions.sql import exprs
from seatrack.operators.zones import ZoneIndex
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.streaming.feed import with_event_time_watermark, route
from seatrack.streaming.job import AppendJob


class TrafficWindows(AppendJob):
    """Appends traffic aggregates per grid cell over ten-minute windows that slide every five minutes."""

    schema = "window_start TIMESTAMP, lat_cell BIGINT, lon_cell BIGINT, n_fixes BIGINT, n_vessels BIGINT, max_sog DOUBLE"
    cell_deg = 0.1

    def transform(self, source: DataFrame) -> DataFrame:
        reports = with_event_time_watermark(route(source, self.settings)).selectExpr(
            "*", *geo.grid_cell_columns(self.cell_deg)
        )
        return _aggregate_traffic(
            reports,
            F.window("event_time", "10 minutes", "5 minutes"),
            ("lat_cell", "lon_cell"),
        )


class ZoneOccupancy(AppendJob):
    """Appends hourly traffic aggregates per zone."""

    schema = "zone_id BIGINT, hour_start TIMESTAMP, zone_kind STRING, n_vessels BIGINT, n_fixes BIGINT, max_sog DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: DataFrame,
        settings: SearchSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self.zones = zones

    def transform(self, source: DataFrame) -> DataFrame:
        reports = ZoneIndex(self.zones).inside(
            with_event_time_watermark(route(source, self.settings))
        )
        hourly = _aggregate_traffic(
            reports, F.window("event_time", "1 hour"), ("zone_id", "zone_kind")
        )
        return hourly.withColumnRenamed("window_start", "hour_start")


def _aggregate_traffic(
    reports: DataFrame, window: Column, location_columns: Sequence[str]
) -> DataFrame:
    """Compute exact distinct fix and vessel counts and the maximum speed per window and location.

    Streaming queries do not support distinct aggregations, so the first stage collects each vessel's
    distinct seconds. That set is bounded by the window length, regardless of traffic volume. The
    second stage aggregates across vessels when the watermark closes the window.
    """
    return (
        reports.groupBy(window, *location_columns, "mmsi")
        .agg(
            *exprs(
                "size(collect_set(unix_seconds(ts))) AS n_fixes", "max(sog) AS max_sog"
            )
        )
        .groupBy("window", *location_columns)
        .agg(
            *exprs(
                "sum(n_fixes) AS n_fixes",
                "count(*) AS n_vessels",
                "max(max_sog) AS max_sog",
            )
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
