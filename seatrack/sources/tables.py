"""Input tables, stored as Parquet files or directories named ``<table>.parquet`` in one data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Timestamps are stored as timezone-naive UTC. Declaring them as TIMESTAMP reads them as UTC instants
# regardless of the session time zone.
SCHEMAS = {
    "ais_reports": """
        record_id BIGINT, received_at TIMESTAMP, timestamp_text STRING, mmsi STRING,
        latitude STRING, longitude STRING, sog STRING, cog STRING,
        ship_name STRING, navigational_status STRING, type_of_mobile STRING""",
    "csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "static_messages": """
        message_id BIGINT, received_at TIMESTAMP, mmsi STRING, sent_at TIMESTAMP,
        ship_name STRING, call_sign STRING, ship_type STRING, length_m INT, width_m INT""",
    "watch_notices": """
        notice_id BIGINT, noticed_at TIMESTAMP, latitude DOUBLE, longitude DOUBLE,
        mmsi_1 STRING, mmsi_2 STRING, verdict STRING""",
    "sea_zones": """
        zone_id BIGINT, zone_name STRING, zone_kind STRING,
        corners ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>""",
    "run_settings": """
        run_id BIGINT, run_name STRING, center_lat DOUBLE, center_lon DOUBLE, radius_nm DOUBLE,
        start_ts TIMESTAMP, end_ts TIMESTAMP, exclude_rescue BOOLEAN,
        min_sog_kn DOUBLE, max_sog_kn DOUBLE, max_implied_kn DOUBLE, max_gap_h DOUBLE,
        min_distance_m DOUBLE, max_distance_m DOUBLE, time_tolerance_s INT""",
}


class UnusableInput(ValueError):
    """Raised when the input does not meet the requirements for starting a job."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read an input table. Missing columns are read as null, or raise an error if listed in ``required``."""
    path = f"{data_dir}/{name}.parquet"
    if required:
        require_columns(spark.read.parquet(path), required)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise an error listing the missing and found columns if any required column is absent (case-insensitive)."""
    found = {column.lower() for column in df.columns}
    missing = [column for column in required if column.lower() not in found]
    if missing:
        raise UnusableInput(
            f"Required columns {missing} are missing; found {df.columns}"
        )
