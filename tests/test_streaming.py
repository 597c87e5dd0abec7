"""Tests for the streaming jobs on small synthetic feeds, restarting each job between batches."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatrack.sources.files import HadoopPath
from seatrack.stores.store import Store
from seatrack.streaming.csv_intake import CsvIntake, watch_folder
from seatrack.streaming.feed import END_OF_FEED, read_feed
from seatrack.streaming.routing import ReportRouting
from seatrack.streaming.search import (
    PENDING_FIXES_TABLE,
    CleanPositions,
    DailyClosest,
    ProximityAlerts,
)
from seatrack.streaming.traffic import TrafficWindows, ZoneOccupancy
from seatrack.streaming.vessels import LatestPositions, SignalLossAlerts
from tests.compare import records
from tests.made_up import (
    NOON,
    create_arrow_table,
    at,
    create_df,
    offset_position,
    report,
)


class FeedSimulator:
    """Writes one feed file at a time and starts a new job instance to process it."""

    def __init__(self, spark, base_dir: Path, kind, **options):
        self.source = base_dir / "feed"
        self.source.mkdir()
        self.job = lambda: kind(spark, str(base_dir / "job"), **options)
        self._record_ids = itertools.count(1)
        self._files = itertools.count()

    def deliver(self, *reports: dict, clock: datetime | None = None) -> None:
        rows = [{**row, "record_id": next(self._record_ids)} for row in reports]
        if clock:
            rows.append({"received_at": clock})
        pq.write_table(
            create_arrow_table("ais_reports", rows),
            self.source / f"{next(self._files)}.parquet",
        )
        self.resume()

    def resume(self) -> None:
        job = self.job()
        job.catch_up(read_feed(job.spark, str(self.source)))

    def output(self, *columns: str) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in records(self.job().result().selectExpr(*columns))
        )


def test_routing_accepts_or_quarantines_each_report(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, ReportRouting)
    feed.deliver(
        report(1, NOON, delay_s=-0.001),
        report(1, NOON, timestamp_text="never"),
        report(1, NOON, latitude=None),
    )
    feed.deliver(
        report(1, NOON, sog="0"),
        report(1, NOON, delay_s=600),
        report(1, NOON, delay_s=600.001),
        clock=at(700),
    )
    feed.resume()
    expected_routes = ["future", "no_time", "outside", "rejected", "accepted", "late"]
    assert feed.output("record_id", "route") == list(enumerate(expected_routes, 1))
    assert (feed.job().accepted().count(), feed.job().quarantine().count()) == (1, 5)


def test_cleaning_buffers_fixes_only_until_watermark_passes(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, CleanPositions)
    feed.deliver(report(1, at(0)), report(1, at(60)), report(1, at(120)), clock=at(630))
    assert feed.output("record_id") == [(1,)]
    feed.deliver(
        report(1, at(30), offset_position(9_000), delay_s=600), clock=at(1_000)
    )
    assert feed.output("record_id") == [(1,), (3,)]
    feed.deliver(
        report(1, at(1_200), offset_position(90_000)),
        report(2, at(1_200)),
        clock=END_OF_FEED,
    )
    assert feed.output("record_id") == [(1,), (3,), (6,)]
    assert Store(spark, feed.job().folder).read(PENDING_FIXES_TABLE).isEmpty()


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_alerts_are_emitted_exactly_once_after_batch_failure(
    spark, tmp_path, monkeypatch, committed
):
    feed = FeedSimulator(spark, tmp_path, ProximityAlerts)
    original_publish = HadoopPath.publish_as
    feed.deliver(
        report(5, at(0)), report(7, at(0), offset_position(400)), clock=at(720)
    )

    def failing_publish(staging_path: HadoopPath, target_path: HadoopPath) -> None:
        if committed:
            original_publish(staging_path, target_path)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(HadoopPath, "publish_as", failing_publish)
        feed.deliver(*[report(3, at(120), offset_position(-200), delay_s=600)] * 2)
    feed.resume()
    assert feed.output("record_id_a", "record_id_b", "known_at") == [
        (1, 2, at(0)),
        (3, 1, at(720)),
        (4, 1, at(720)),
    ]


def test_daily_closest_encounter_updates_and_ignores_position_jumps(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, DailyClosest)
    midnight = datetime(2021, 12, 6)
    columns = ("encounter_date", "mmsi_a", "round(distance_m)")
    feed.deliver(
        report(1, at(0)),
        report(2, at(0), offset_position(300)),
        report(3, at(900)),
        report(4, at(900), offset_position(5)),
    )
    assert feed.output(*columns) == [(date(2021, 12, 5), 1, 300)]
    feed.deliver(
        report(3, at(890), offset_position(9_000), delay_s=20),
        report(5, at(-70, midnight)),
        clock=at(590, midnight),
    )
    feed.deliver(
        report(6, at(50, midnight), offset_position(80), delay_s=600), clock=END_OF_FEED
    )
    assert feed.output(*columns) == [(date(2021, 12, 5), 5, 80)]


def test_traffic_windows_deduplicate_reports(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, TrafficWindows)
    feed.deliver(report(1, at(0), sog=None), report(1, at(299)), clock=at(899))
    assert feed.output("*") == []
    feed.deliver(
        report(1, at(299), delay_s=600, sog="12"),
        report(2, at(300), delay_s=600, sog=None),
        clock=END_OF_FEED,
    )
    assert feed.output("window_start", "n_fixes", "n_vessels", "max_sog") == [
        (at(-300), 2, 1, 12.0),
        (at(0), 3, 2, 12.0),
        (at(300), 1, 1, None),
    ]


def test_hourly_zone_occupancy_is_emitted_before_end_of_feed(spark, tmp_path):
    triangle = [
        {"lat": 55.0, "lon": 14.0},
        {"lat": 55.0, "lon": 14.5},
        {"lat": 55.3, "lon": 14.25},
    ]
    zones_df = create_df(
        spark,
        "zone_id BIGINT, zone_kind STRING, corners ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>",
        [(8, None, triangle)],
    )
    feed = FeedSimulator(spark, tmp_path, ZoneOccupancy, zones=zones_df)
    feed.deliver(report(1, at(10)), report(2, at(10), offset_position(30_000)))
    feed.deliver(
        report(1, at(10), delay_s=5), report(3, at(3_599)), report(3, at(4_201))
    )
    assert feed.output("zone_id", "hour_start", "n_vessels", "n_fixes") == [
        (8, NOON, 2, 2)
    ]


def test_latest_position_is_not_overwritten_by_stale_or_future_dated_reports(
    spark, tmp_path
):
    feed = FeedSimulator(spark, tmp_path, LatestPositions)
    feed.deliver(report(1, at(100)), report(2, at(0)), report(3, at(0)))
    feed.deliver(
        report(1, at(50), delay_s=10**6),
        report(1, at(10**6), delay_s=-1),
        report(2, at(0), sog=None),
    )
    assert feed.output("mmsi", "record_id", "sog", "n_reports") == [
        (1, 1, 10.0, 2),
        (2, 6, None, 2),
        (3, 3, 10.0, 1),
    ]


def test_signal_loss_alert_fires_when_feed_clock_passes_timeout(spark, tmp_path):
    feed = FeedSimulator(spark, tmp_path, SignalLossAlerts)
    feed.deliver(
        report(1, at(0), sog="0"),
        report(2, at(0)),
        report(2, at(1), sog="0"),
        clock=at(2_400),
    )
    feed.deliver(report(1, at(1_800), delay_s=600), clock=at(4_200))
    assert feed.output("*") == []
    feed.deliver(report("x", at(0), delay_s=4_200.000001))
    assert feed.output("mmsi", "heard_since", "last_ts", "n_reports") == [
        (1, at(0), at(1_800), 2)
    ]


def test_csv_ingestion_loads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def ingest_files(files: dict[str, str]) -> list[tuple]:
        for name, text in files.items():
            (input_dir / name).write_text(text)
        job = CsvIntake(spark, str(tmp_path / "job"))
        job.catch_up(watch_folder(spark, str(input_dir), "*.csv"))
        return sorted(
            map(
                tuple,
                job.files()
                .select("file_name", "status", "n_rows", "n_complete")
                .collect(),
            )
        )

    rejected_status = ("a.csv", "missing_columns", 0, 0)
    assert ingest_files(
        {"a.csv": "MMSI\n1\n", "b.csv.tmp": "Timestamp,MMSI,Latitude,Longitude\n,1\n"}
    ) == [rejected_status]
    file_statuses = ingest_files(
        {
            "c [1] %.csv": "mmsi,Timestamp,Latitude,Longitude\n1,05/12/2021 12:00:00,55,14\n1\n1\n"
        }
    )
    assert (
        file_statuses
        == ingest_files({})
        == [rejected_status, ("c [1] %.csv", "ok", 3, 1)]
    )
