"""Configuration for the encounter search."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, fields, replace
from datetime import datetime

from seatrack.functions.sql import Sql


def _setting_field(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class SearchSettings:
    """Search area, period and thresholds. Bounds are inclusive; naive datetimes are treated as UTC."""

    center_lat: float = _setting_field(
        55.225, "latitude of the study circle's centre, degrees"
    )
    center_lon: float = _setting_field(
        14.245, "longitude of the study circle's centre, degrees"
    )
    radius_nm: float = _setting_field(
        50.0, "radius of the study circle, nautical miles"
    )
    start_ts: datetime = _setting_field(
        datetime(2021, 12, 1), "first moment of the study period"
    )
    end_ts: datetime = _setting_field(
        datetime(2021, 12, 31, 23, 59, 59), "last moment of the study period"
    )
    exclude_rescue: bool = _setting_field(
        True, "drop reports whose vessel name contains 'rescue'"
    )
    min_sog_kn: float = _setting_field(
        0.5, "lowest reported speed that counts as moving, knots"
    )
    max_sog_kn: float = _setting_field(50.0, "highest believable reported speed, knots")
    max_implied_kn: float = _setting_field(
        80.0, "highest believable speed between two fixes, knots"
    )
    max_gap_h: float = _setting_field(
        6.0, "longest gap between fixes that is checked for jumps, hours"
    )
    min_distance_m: float = _setting_field(
        0.5, "closer fixes are one antenna under two numbers, metres"
    )
    max_distance_m: float = _setting_field(
        500.0, "greatest distance between the fixes of a pair, metres"
    )
    time_tolerance_s: int = _setting_field(
        120, "greatest time between the fixes of a pair, seconds"
    )
    trajectory_window_min: int = _setting_field(
        10, "track shown before and after an encounter, minutes"
    )
    cell_deg: float | None = _setting_field(
        None, "search cell, degrees; it changes only the speed, and is fitted if unset"
    )

    def __post_init__(self):
        if self.cell_deg is not None and not 0 < self.cell_deg < math.inf:
            raise ValueError(
                f"The cell size must be a positive number, not {self.cell_deg}"
            )

    def but(self, **overrides) -> SearchSettings:
        """Return a copy of these settings with the given fields overridden."""
        return replace(self, **overrides)


def settings_from_columns(prefix: str = "") -> SearchSettings:
    """Build settings that reference columns named ``prefix`` + field name, so many searches can run in one pass."""
    field_names = (
        setting.name for setting in fields(SearchSettings) if setting.name != "cell_deg"
    )
    return SearchSettings(**{name: Sql(prefix + name) for name in field_names})


DEFAULT_SETTINGS = SearchSettings()
COLUMN_SETTINGS = settings_from_columns()
