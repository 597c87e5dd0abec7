"""Timestamp arithmetic in UTC, independent of the session time zone."""

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the signed difference ``end_ts - start_ts`` in whole seconds."""
    return f"(unix_seconds({end_ts}) - unix_seconds({start_ts}))"


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add whole seconds to a timestamp, preserving sub-second precision."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * 1000000L)"


def time_slot(ts: str, width_s: int | str) -> str:
    """Return the index of the ``width_s``-second slot containing ``ts``, counted from the Unix epoch."""
    return f"floor(unix_seconds({ts}) / {width_s})"


def time_slots(start_ts: str, end_ts: str, width_s: int | str) -> str:
    """Return an array of the indices of all slots that overlap an inclusive time range."""
    return f"sequence({time_slot(start_ts, width_s)}, {time_slot(end_ts, width_s)})"


def time_bucket(ts: str, width_s: int) -> str:
    """Round a timestamp down to a multiple of ``width_s`` seconds."""
    return f"timestamp_seconds({time_slot(ts, width_s)} * {width_s})"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({time_slot(ts, DAY_S)}))"


def format_utc_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    sec_of_day = f"pmod(unix_seconds({ts}), {DAY_S})"
    time = f"format_string(' %02d:%02d:%02d', {sec_of_day} DIV 3600, {sec_of_day} DIV 60 % 60, {sec_of_day} % 60)"
    return f"concat(string({utc_date(ts)}), {time})"


def midpoint_time(ts_a: str, ts_b: str) -> str:
    """Return the midpoint of two timestamps, rounded down to the second."""
    return (
        f"timestamp_seconds(floor((unix_seconds({ts_a}) + unix_seconds({ts_b})) / 2))"
    )


def format_minutes_label(minutes: str) -> str:
    """Format a label such as ``+2 min``. Rounds half to even and keeps the sign, so -0.2 becomes ``-0 min``."""
    return f"format_string('%+.0f min', rint({minutes}))"
