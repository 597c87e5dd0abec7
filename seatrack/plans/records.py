"""Queries for feed quality, vessel names and incrementally loaded stores.

Stores are written to ``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Pass the directory of an interrupted run to resume from the incomplete batch.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.sql import literal
from seatrack.operators import feed, identity
from seatrack.plans import inputs
from seatrack.sources.scratch import make_unique_path
from seatrack.sources.tables import read_table
from seatrack.stores.pair_store import PairStore
from seatrack.stores.report_archive import ReportArchive
from seatrack.stores.vessel_register import VesselRegister

# Arrival-time boundaries between consecutive batches.
DELIVERY_CUTS = (datetime(2021, 12, 11), datetime(2021, 12, 21))


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid-position, late and duplicate reports per arrival date."""
    return feed.compute_daily_quality(
        inputs.reports(
            spark, data_dir, "received_at", "ts", "mmsi", "lat", "lon", "sog"
        )
    )


def heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs that account for at least 1% of a day's reports."""
    heavy_hitters_df = feed.find_flooding_transmitters(
        inputs.reports(spark, data_dir, "received_at", "mmsi")
    )
    return heavy_hitters_df.withColumnRenamed("n_reports", "approx_reports")


def non_ship_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft, base stations and navigation aids with their counts of cleaned fixes and close pairs."""
    transmitters_df = identity.find_non_ship_transmitters(
        inputs.reports(spark, data_dir, "mmsi", "mobile_type")
    )
    return identity.with_search_stats(
        transmitters_df, inputs.materialized_fixes(spark, data_dir)
    )


def vessel_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transmitter's latest valid name, falling back to its MMSI."""
    return identity.resolve_display_names(
        inputs.reports(spark, data_dir, "record_id", "mmsi", "ts", "name")
    )


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's declared names with their validity intervals (SCD Type 2)."""
    return identity.build_name_history(read_table(spark, data_dir, "static_messages"))


def deduplicated_report_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all batches into the archive and return the deduplicated reports with their occurrence counts."""
    archive = ReportArchive(spark, store_dir or make_unique_path(spark, "archive"))
    for batch_id, reports_df in _split_into_batches(
        inputs.reports(spark, data_dir)
    ).items():
        archive.load(batch_id, reports_df)
    return archive.reports().select(
        "record_id",
        "report_date",
        "mmsi",
        "ts",
        "lat",
        "lon",
        "n_copies",
        "last_received_at",
    )


def incremental_pair_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all batches and return the stored close pairs, each with the batch since which it has been present."""
    store = PairStore(spark, store_dir or make_unique_path(spark, "pairs"))
    for batch_id, reports_df in _split_into_batches(
        inputs.reports_for_cleaning(spark, data_dir, "received_at")
    ).items():
        store.load(batch_id, reports_df)
    return store.pairs()


def vessel_register_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into the register and return the current record for each vessel."""
    register = VesselRegister(spark, store_dir or make_unique_path(spark, "register"))
    for batch_id, messages_df in _split_into_batches(
        read_table(spark, data_dir, "static_messages")
    ).items():
        register.load(batch_id, messages_df)
    return register.vessels()


def _split_into_batches(
    df: DataFrame, boundaries: Sequence[datetime] = DELIVERY_CUTS
) -> dict[int, DataFrame]:
    """Split ``df`` by ``received_at`` into batches numbered from 1."""
    lower_bounds = [
        "true",
        *(f"received_at >= {literal(boundary)}" for boundary in boundaries),
    ]
    upper_bounds = [
        *(f"received_at < {literal(boundary)}" for boundary in boundaries),
        "true",
    ]
    return {
        batch_id: df.filter(f"{start} AND {end}")
        for batch_id, (start, end) in enumerate(zip(lower_bounds, upper_bounds), 1)
    }
