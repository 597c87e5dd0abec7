"""Parse strings into timestamps and numbers. Malformed input returns null regardless of ANSI mode.

These expressions run on every row of every query, so common inputs take a fast path that is still exact.
"""

import re
from collections.abc import Sequence

from seatrack.functions.clock import DAY_S, HOUR_S, MINUTE_S
from seatrack.functions.sql import literal

# Timestamp formats that receivers use for position fixes.
TIMESTAMP_FORMATS = (
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
)

_TIME_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_WHOLE_NUMBER = r"^\s*+[+-]?\d++\s*+\z"
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:[\d.]++(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf))\s*+\z"


def parse_timestamp(text: str, formats: Sequence[str] = TIMESTAMP_FORMATS) -> str:
    """Parse a UTC timestamp using the first of ``formats`` that matches exactly and yields a valid date.

    A format consists of the zero-padded fields yyyy, MM, dd, HH, mm and ss, in any order with any separators.
    """
    return f"timestamp_seconds(coalesce({', '.join(_parse_epoch_seconds(text, fmt) for fmt in formats)}))"


def parse_long(text: str) -> str:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding whitespace."""
    # Spark's cast would also accept control characters as padding.
    is_unpadded = (
        f"{text} >= '+' AND {text} < ':' AND contains('0123456789', substr({text}, -1))"
    )
    return f"IF(({is_unpadded}) OR {text} RLIKE {literal(_WHOLE_NUMBER)}, try_cast({text} AS BIGINT), NULL)"


def parse_double(text: str) -> str:
    """Parse a decimal number, NaN or infinity, ignoring surrounding whitespace."""
    # Spark's cast would also accept '1d', '1f' and '0x1p3'. Appending an exponent restricts it to
    # plain decimals; the few other valid inputs fall back to the regex check.
    fast_path = f"IF({text} >= '+' AND {text} < ':', try_cast(concat({text}, 'e0') AS DOUBLE), NULL)"
    return f"coalesce({fast_path}, IF({text} RLIKE {literal(_DECIMAL_NUMBER)}, try_cast({text} AS DOUBLE), NULL))"


def _parse_epoch_seconds(text: str, fmt: str) -> str:
    regex = re.sub(
        "|".join(_TIME_FIELDS),
        lambda match: _TIME_FIELDS[match.group()],
        rf"^{re.escape(fmt)}\z",
    )
    year, month, day, hour, minute, second = (
        f"substr({text}, {fmt.index(field) + 1}, {len(field)})"
        for field in _TIME_FIELDS
    )
    epoch_days = (
        f"unix_date(try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE))"
    )
    time_terms = (
        f"try_cast({field} AS INT) * {unit_s}"
        for field, unit_s in [(hour, HOUR_S), (minute, MINUTE_S), (second, 1)]
    )
    return f"IF({text} RLIKE {literal(regex)}, {epoch_days} * {DAY_S}L + {' + '.join(time_terms)}, NULL)"
