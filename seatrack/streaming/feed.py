"""Read and route the live feed of raw reports and track its progress.

Reports are in arrival order, and the feed clock is the latest ``received_at``. An on-time report
arrives at most ``MAX_DELAY_S`` after its fix, so all data further behind the clock is complete.
A row without a ``record_id`` is a heartbeat: it only advances the clock, so that results are still
emitted while the feed is idle.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.sql import literal
from seatrack.operators.feed import IS_FROM_FUTURE, IS_LATE, MAX_DELAY_S
from seatrack.operators.filters import FILTER_COLUMNS, violates_any_rule, in_study_scope
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.reports import parse_reports
from seatrack.sources.tables import SCHEMAS

# A heartbeat with this timestamp permanently closes a feed and flushes all pending results.
END_OF_FEED = datetime(9000, 1, 1)

IS_ACCEPTED = "route = 'accepted'"
IS_TIMELY = "route IN ('outside', 'rejected', 'accepted')"

# The feed clock at a given row, rounded up because fixes have whole-second timestamps.
CLOCK_S = "unix_seconds(received_at) + int(unix_micros(received_at) % 1000000 != 0)"


def read_feed(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read raw reports as a stream from the Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(SCHEMAS["ais_reports"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def create_heartbeat(
    spark: SparkSession, received_at: datetime = END_OF_FEED
) -> DataFrame:
    """Create a feed row signaling that all reports received before ``received_at`` have been delivered."""
    return spark.sql(f"SELECT {literal(received_at)} AS received_at")


def route(
    feed: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS, *extra_columns: str
) -> DataFrame:
    """Parse the feed, including any ``extra_columns``, and add a ``route`` column (null for heartbeats).

    The route is the first match among 'no_time', 'future', 'late', 'outside' (the study period
    or radius), 'rejected' (by a row-level rule) and 'accepted'.
    """
    return with_columns_no_pushdown(
        parse_reports(
            feed, ("record_id", "received_at", *FILTER_COLUMNS, *extra_columns)
        ),
        route=f"""CASE WHEN record_id IS NULL THEN NULL
                       WHEN ts IS NULL THEN 'no_time'
                       WHEN {IS_FROM_FUTURE} THEN 'future'
                       WHEN {IS_LATE} THEN 'late'
                       WHEN {in_study_scope(settings)} IS NOT TRUE THEN 'outside'
                       WHEN {violates_any_rule(settings)} THEN 'rejected'
                       ELSE 'accepted' END""",
    )


def with_event_time_watermark(
    routed: DataFrame, condition: str = IS_ACCEPTED
) -> DataFrame:
    """Return the on-time reports matching ``condition``, with ``ts`` as a watermarked ``event_time`` column.

    Every input row, matching or not, emits a clock tick so that the watermark follows the feed clock.
    The filter that removes the ticks must reference ``event_time``, or the optimizer would push it
    below the watermark.
    """
    tick = f"struct(timestamp_seconds({CLOCK_S}) AS event_time, timestamp(NULL) AS report_time)"
    report = "struct(ts AS event_time, ts AS report_time)"
    return (
        routed.selectExpr(
            "*", f"inline(IF({condition}, array({tick}, {report}), array({tick})))"
        )
        .withWatermark("event_time", f"{MAX_DELAY_S + 1} seconds")
        .filter("event_time <=> report_time")
        .drop("report_time")
    )
