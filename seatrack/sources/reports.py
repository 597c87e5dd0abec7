"""Parse raw position reports, whose fields are all strings, into typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatrack.functions.parsing import parse_double, parse_long, parse_timestamp
from seatrack.operators.rows import with_columns_no_pushdown

REQUIRED_RAW_COLUMNS = ("record_id", "timestamp_text", "mmsi", "latitude", "longitude")

_PARSED_FIELDS = {
    "ts": parse_timestamp("timestamp_text"),
    "mmsi": parse_long("mmsi"),
    "lat": parse_double("latitude"),
    "lon": parse_double("longitude"),
    "sog": parse_double("sog"),
    "cog": parse_double("cog"),
}
_RENAMED_FIELDS = {
    "name": "ship_name",
    "nav_status": "navigational_status",
    "mobile_type": "type_of_mobile",
}

REPORT_FIELDS = (*_PARSED_FIELDS, *_RENAMED_FIELDS)
REPORT_COLUMNS = ("record_id", "received_at", *REPORT_FIELDS)
FIELD_SCHEMA = (
    "ts TIMESTAMP, mmsi BIGINT, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE,"
    " name STRING, nav_status STRING, mobile_type STRING"
)


def parse_reports(
    raw_df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Parse a batch or streaming DataFrame into one typed row per raw report. Malformed values become null.

    ``columns`` may include any of ``REPORT_FIELDS`` and any column of ``raw_df`` to pass through.
    Parsing is the most expensive part of a scan, so request only the columns you need.
    """
    columns = list(dict.fromkeys(columns))
    aliases = {
        column: f"parsed_{column}" for column in columns if column in _PARSED_FIELDS
    }
    # One step per field keeps each generated method small enough for the JVM to compile.
    df = raw_df
    for column, alias in aliases.items():
        df = with_columns_no_pushdown(df, **{alias: _PARSED_FIELDS[column]})
    sources = _RENAMED_FIELDS | aliases
    return df.selectExpr(
        *(
            f"{sources[column]} AS {column}" if column in sources else column
            for column in columns
        )
    )
