"""Normalization and matching of vessel names, CSV column names and file names."""

import re
from collections.abc import Sequence

from seatrack.functions.sql import literal, literals

# Placeholder values that transmitters and loaders use for a missing vessel name.
NAME_PLACEHOLDERS = ("", "unknown", "nan", "none")

# Substring that identifies a rescue vessel by name.
RESCUE_KEYWORD = "rescue"

_SPACE = r"\p{IsWhite_Space}"
_SURROUNDING_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_replace({text}, {literal(_SURROUNDING_SPACE)}, '')"


def null_if_placeholder(
    text: str, placeholders: Sequence[str] = NAME_PLACEHOLDERS
) -> str:
    """Replace placeholder values with null, ignoring the case of ``text``."""
    return f"IF(lower({text}) IN ({literals(placeholders)}), NULL, {text})"


def clean_vessel_name(name: str) -> str:
    """Return the stripped vessel name, or null if it is blank or a placeholder."""
    return null_if_placeholder(strip_whitespace(name))


def display_name(name: str, mmsi: str) -> str:
    """Return the cleaned vessel name, falling back to the MMSI."""
    return f"coalesce({clean_vessel_name(name)}, concat('MMSI ', {mmsi}))"


def is_rescue_name(name: str) -> str:
    return f"coalesce(contains(lower({name}), {literal(RESCUE_KEYWORD)}), false)"


def column_name(header: str) -> str:
    """Normalize a CSV header to a column name: ``# Timestamp`` becomes ``Timestamp``, ``a / b-c`` becomes ``a_b_c``."""
    cleaned = strip_whitespace(rf"regexp_replace({header}, r'[\x{{FEFF}}#]', '')")
    return f"btrim(regexp_replace({cleaned}, '[ /_-]+', '_'), '_')"


def matches_glob(file_name: str, pattern: str) -> str:
    """Check whether the entire file name matches a glob. Supports ``*``, ``?``, ``[a-z]`` and ``{a,b}``."""
    regex = rf"(?s)\A{_glob_to_regex(pattern)}\z"
    return f"({file_name} RLIKE {literal(regex)})"


def _glob_to_regex(pattern: str) -> str:
    def translate(match: re.Match) -> str:
        token = match.group()
        if len(token) == 1:
            return {"*": ".*", "?": "."}.get(token, re.escape(token))
        if token.startswith("["):
            return re.sub(r"^\[!", "[^", token)
        return "(?:" + "|".join(map(_glob_to_regex, token[1:-1].split(","))) + ")"

    return re.sub(r"\[[^\]]+\]|\{[^}]*\}|.", translate, pattern)
