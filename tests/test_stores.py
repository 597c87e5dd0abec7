"""Tests that stores apply each delivery exactly once, even when a load is replayed or interrupted."""

from datetime import date, datetime

import pytest

from seatrack.plans import inputs
from seatrack.sources.files import HadoopPath
from seatrack.sources.tables import read_table
from seatrack.stores.pair_store import PairStore
from seatrack.stores.report_archive import ReportArchive
from seatrack.stores.store import Store, Table
from seatrack.stores.vessel_register import VesselRegister, build_register
from tests.compare import assert_same_rows, records
from tests.made_up import (
    NOON,
    at,
    create_df,
    offset_position,
    numbered,
    report,
    write_tables,
)


def load_with_crash_and_retry(monkeypatch, open_store, delivery_no: int, df) -> None:
    """Simulate a crash between write and commit, then retry the load twice, reopening the store each time."""

    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(HadoopPath, "publish_as", simulate_crash)
        open_store().load(delivery_no, df)
    open_store().load(delivery_no, df)
    open_store().load(delivery_no, df)


def test_reopened_store_restores_all_commits_and_lists_unused_folders(spark, tmp_path):
    daily_table = Table("daily", "n INT, day DATE", "day")
    total_table = Table("total", "n INT")
    for n, days in enumerate([(1, 2), (2,), (3,)]):
        dates = [date(2021, 12, day) for day in days]
        with Store(spark, str(tmp_path), commits_per_summary=2).commit(
            f"load {n}"
        ) as txn:
            txn.replace(
                daily_table,
                create_df(spark, daily_table.schema, [(n, day) for day in dates]),
                dates,
            )
            txn.append(total_table, create_df(spark, total_table.schema, [(n,)]))
            txn.notes[f"note {n}"] = n
    store = Store(spark, str(tmp_path))
    assert (store.labels, list(store.notes.values())) == (
        ["load 0", "load 1", "load 2"],
        [0, 1, 2],
    )
    assert sorted(
        (row.day.day, row.n) for row in store.read(daily_table).collect()
    ) == [(1, 0), (2, 1), (3, 2)]
    assert store.read(total_table).count() == 3
    (unused_dir,) = store.unused_folders()
    assert unused_dir.endswith("day=2021-12-02") and not any(
        unused_dir in path for path in store.read(daily_table).inputFiles()
    )


def test_long_lived_store_stays_bounded_and_deletes_only_its_own_versions(
    spark, tmp_path
):
    log_table = Table("log", "id BIGINT")
    state_table = Table("state", "id BIGINT")
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.replace(state_table, spark.range(1))
    (previous_writer_dir,) = tmp_path.glob("state/version=*")
    store = Store(
        spark, str(tmp_path), commits_per_summary=6, max_folders=4, grace_commits=2
    )
    for i in range(24):
        with store.commit() as txn:
            txn.append(log_table, spark.range(i, i + 1, numPartitions=1))
            txn.replace(state_table, spark.range(i, i + 1, numPartitions=1))
        assert (
            len(list(tmp_path.glob("log/version=*"))) <= 7
            and len(list(tmp_path.glob("state/version=*"))) <= 4
        )
    reopened_store = Store(spark, str(tmp_path))
    assert sorted(reopened_store.read(log_table).collect()) == [(i,) for i in range(24)]
    assert (
        reopened_store.read(state_table).collect() == [(23,)]
        and previous_writer_dir.exists()
    )
    assert max(entry.stat().st_size for entry in tmp_path.glob("_commits/*.json")) < 800


def test_archive_deduplicates_and_quarantines_reports_incrementally(
    spark, tmp_path, monkeypatch
):
    first_delivery = [
        report(1, NOON, delay_s=9, cog="NaN", latitude="0", ship_name=None),
        report(2, at(86_400)),
        report("x", NOON),
    ]
    second_delivery = [
        report("001", NOON, delay_s=5, cog="nan", latitude="-0", ship_name=None),
        report(1, NOON, cog="NaN", latitude="0", ship_name=""),
        report(1, NOON, timestamp_text="never"),
    ]
    reports_df = inputs.reports(
        spark,
        write_tables(tmp_path, ais_reports=numbered(first_delivery + second_delivery)),
    )

    def open_archive() -> ReportArchive:
        return ReportArchive(spark, str(tmp_path / "archive"))

    open_archive().load(1, reports_df.filter("record_id <= 3"))
    next_day_files = {
        path
        for path in open_archive().reports().inputFiles()
        if "report_date=2021-12-06" in path
    }
    load_with_crash_and_retry(
        monkeypatch, open_archive, 2, reports_df.filter("record_id > 3")
    )

    archived_rows = records(
        open_archive()
        .reports()
        .select("record_id", "n_copies", "last_received_at")
        .orderBy("record_id")
    )
    assert [tuple(row.values()) for row in archived_rows] == [
        (2, 1, at(86_400)),
        (4, 2, at(9)),
        (5, 1, NOON),
    ]
    assert sorted(row.record_id for row in open_archive().quarantine().collect()) == [
        3,
        6,
    ]
    assert next_day_files and next_day_files <= set(
        open_archive().reports().inputFiles()
    ), "an untouched date is not rewritten"


def test_late_reports_remove_and_restore_next_day_pairs(spark, tmp_path, monkeypatch):
    midnight = datetime(2021, 12, 6)
    raw_reports = [
        report(1, at(5, midnight)),
        report(2, at(15, midnight), offset_position(100)),
        report(3, at(20, midnight), offset_position(550)),
        # Delivery 2: an outlier before midnight flags vessel 1's fix as a jump; vessel 3 gets a closer position.
        report(1, at(-10, midnight), offset_position(50_000)),
        report(3, at(20, midnight), offset_position(540)),
        # Delivery 3: a valid fix in between is flagged as the jump instead, which restores the original fix.
        report(1, at(-5, midnight)),
    ]
    reports_df = inputs.reports(
        spark, write_tables(tmp_path, ais_reports=numbered(raw_reports))
    )

    def open_store() -> PairStore:
        return PairStore(spark, str(tmp_path / "pairs"))

    def read_pairs() -> list[tuple]:
        return sorted(
            (row.mmsi_a, row.mmsi_b, round(row.distance_m), row.since_delivery)
            for row in open_store().pairs().collect()
        )

    open_store().load(1, reports_df.filter("record_id <= 3"))
    assert read_pairs() == [(1, 2, 100, 1), (2, 3, 450, 1)]
    load_with_crash_and_retry(
        monkeypatch, open_store, 2, reports_df.filter("record_id <= 5")
    )
    assert read_pairs() == [(2, 3, 440, 1)]
    open_store().load(3, reports_df.filter("record_id = 6"))
    open_store().load(4, reports_df.limit(0))
    assert read_pairs() == [(1, 2, 100, 3), (2, 3, 440, 1)]
    assert open_store().is_loaded(4) and not open_store().is_loaded(5)


def test_register_handles_out_of_order_and_overlapping_deliveries(
    spark, awkward, tmp_path, monkeypatch
):
    messages_df = read_table(spark, awkward, "static_messages")

    def open_register() -> VesselRegister:
        return VesselRegister(spark, str(tmp_path))

    open_register().load(
        1, messages_df.filter("sent_at >= TIMESTAMP '2021-12-11 00:00:00Z'")
    )
    load_with_crash_and_retry(
        monkeypatch,
        open_register,
        2,
        messages_df.filter("sent_at < TIMESTAMP '2021-12-21 00:00:00Z'"),
    )
    assert_same_rows(
        records(open_register().vessels()), records(build_register(messages_df))
    )
