"""SQL expressions that format search results as plain-text reports."""

from seatrack.functions.clock import format_utc_timestamp
from seatrack.functions.sql import literal


def _format_speed(sog: str) -> str:
    return f"coalesce(concat({sog}, ' kn'), 'not reported')"


def _format_page(title: str, *lines: str) -> str:
    heading = map(literal, (title, "=" * len(title)))
    return f"concat_ws('\\n', {', '.join([*heading, *lines])})"


_FIELDS = {
    "Vessel A MMSI": "mmsi_a",
    "Vessel A name": "name_a",
    "Vessel B MMSI": "mmsi_b",
    "Vessel B name": "name_b",
    "Timestamp A": format_utc_timestamp("ts_a"),
    "Timestamp B": format_utc_timestamp("ts_b"),
    "Time difference": "concat(time_diff_s, ' s')",
    "Latitude": "format_string('%.6f', lat)",
    "Longitude": "format_string('%.6f', lon)",
    "Distance": "format_string('%.2f m', distance_m)",
    "SOG A": _format_speed("sog_a"),
    "SOG B": _format_speed("sog_b"),
}

# Expects the columns returned by ``seatrack.operators.pairs.to_encounter_report``.
REPORT_TEXT = _format_page(
    "CLOSEST ENCOUNTER",
    *(f"concat('{label:<16}: ', {value})" for label, value in _FIELDS.items()),
)

# Expects the ``reason`` column returned by ``seatrack.operators.stages.diagnose_outcome``.
NO_RESULT_TEXT = _format_page("NO RESULT", "reason")
