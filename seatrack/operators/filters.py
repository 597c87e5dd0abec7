"""Row-level report filters: study period, study area and validation rules."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.names import is_rescue_name
from seatrack.functions.sql import all_of, any_of, literal, literals
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings

# Navigational statuses of a vessel that is not under way.
IDLE_STATUSES = ("at anchor", "moored", "aground", "not under command")
# Transmitters that are not vessels; an AtoN is an aid to navigation.
FIXED_TRANSMITTERS = ("base station", "aton")
# Sentinel values that transponders send for missing coordinates.
NO_LATITUDE, NO_LONGITUDE = 91, 0

HAS_POSITION = all_of(geo.on_globe(), f"lon != {NO_LONGITUDE}")
IS_FIXED_TRANSMITTER = (
    f"coalesce(lower(mobile_type) IN ({literals(FIXED_TRANSMITTERS)}), false)"
)

# In order: columns used only by the validation rules, all columns those rules read, and all columns
# that ``filter_valid_reports`` reads.
RULE_ONLY_COLUMNS = ("nav_status", "mobile_type")
RULE_COLUMNS = ("mmsi", "lat", "lon", "sog", "name", *RULE_ONLY_COLUMNS)
FILTER_COLUMNS = ("ts", *RULE_COLUMNS)


def in_period(settings: SearchSettings = DEFAULT_SETTINGS) -> str:
    return f"(ts >= {literal(settings.start_ts)} AND ts <= {literal(settings.end_ts)})"


def latitude_bounds(settings: SearchSettings = DEFAULT_SETTINGS) -> tuple[str, str]:
    """Return the study circle's southern and northern bounds, or -90 and 90 if its centre latitude is invalid."""
    centre_lat = literal(settings.center_lat)
    lat_delta = (
        f"IF(abs({centre_lat}) <= 90, {geo.max_lat_delta(_radius_m(settings))}, NULL)"
    )
    return (
        f"greatest({centre_lat} - {lat_delta}, -90D)",
        f"least({centre_lat} + {lat_delta}, 90D)",
    )


def in_bounding_box(settings: SearchSettings = DEFAULT_SETTINGS) -> str:
    """Return a bounding box predicate that covers the whole study circle and needs no per-row trigonometry."""
    south, north = latitude_bounds(settings)
    centre_lon = f"(pmod({literal(settings.center_lon)} + 180D, 360) - 180)"
    half_width = geo.max_lon_delta(literal(settings.center_lat), _radius_m(settings))
    return all_of(
        f"lat >= {south} AND lat <= {north} AND abs(lon) <= 180",
        f"{geo.angle_between('lon', centre_lon)} <= {half_width}",
    )


def km_from_centre(
    settings: SearchSettings = DEFAULT_SETTINGS, lat: str = "lat", lon: str = "lon"
) -> str:
    return f"({geo.distance_m(literal(settings.center_lat), literal(settings.center_lon), lat, lon)} / 1000)"


def in_study_area(
    settings: SearchSettings = DEFAULT_SETTINGS, lat: str = "lat", lon: str = "lon"
) -> str:
    return f"({km_from_centre(settings, lat, lon)} <= {_radius_m(settings)} / 1000)"


def inscribed_ellipse_params(
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> tuple[str, str]:
    """Return the ``weight`` and ``bound`` of an ellipse inscribed in the study circle.

    A position within ``latitude_bounds`` is in the circle if north ** 2 + weight * east ** 2 < bound,
    with offsets in degrees from the centre. This accepts most positions in the circle without
    per-row trigonometry.
    """
    centre_lat = literal(settings.center_lat)
    radius_m = _radius_m(settings)
    south, north = latitude_bounds(settings)
    weight = (
        f"cos(radians({centre_lat})) * cos(radians(greatest({south}, -{north}, 0D)))"
    )
    chord = f"degrees(2 * sin(least({radius_m} / {geo.EARTH_RADIUS_M}, pi()) / 2))"
    return (
        weight,
        f"IF(abs({centre_lat}) <= 90 AND {radius_m} > 0, pow({chord}, 2) * 0.999999D, NULL)",
    )


def in_study_scope(settings: SearchSettings = DEFAULT_SETTINGS) -> str:
    """Return a predicate for reports in the study period and circle; null if the timestamp or position is missing."""
    return all_of(
        in_period(settings), in_bounding_box(settings), in_study_area(settings)
    )


def rejection_rules(settings: SearchSettings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Map each rejection reason to a predicate that never evaluates to null.

    Strings are compared in lower case without trimming. A missing speed, status, transmitter type or
    name does not cause a rejection.
    """
    rules = {
        "incomplete": "mmsi IS NULL OR lat IS NULL OR lon IS NULL",
        "bad_coordinates": f"NOT {geo.on_globe()}",
        "sentinel": f"lat = {NO_LATITUDE} OR lon = {NO_LONGITUDE}",
        "too_fast": f"sog > {literal(settings.max_sog_kn)} OR isnan(sog)",
        "not_moving": f"sog < {literal(settings.min_sog_kn)}",
        "idle_status": f"lower(nav_status) IN ({literals(IDLE_STATUSES)})",
        "not_vessel": IS_FIXED_TRANSMITTER,
        "rescue": f"{literal(settings.exclude_rescue)} AND {is_rescue_name('name')}",
    }
    return {
        reason: f"coalesce({condition}, false)" for reason, condition in rules.items()
    }


def violates_any_rule(settings: SearchSettings = DEFAULT_SETTINGS) -> str:
    return any_of(*rejection_rules(settings).values())


def filter_valid_reports(
    reports: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reports in the study period and circle that pass all validation rules."""
    return reports.filter(
        all_of(in_study_scope(settings), f"NOT {violates_any_rule(settings)}")
    ).drop(*RULE_ONLY_COLUMNS)


def get_rejected_reports(
    reports: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``record_id`` of each report that fails validation, with one flag per rule."""
    rules = rejection_rules(settings)
    flag_exprs = (f"{condition} AS {reason}" for reason, condition in rules.items())
    return reports.selectExpr("record_id", *flag_exprs).filter(any_of(*rules))


def _radius_m(settings: SearchSettings) -> str:
    return f"({literal(settings.radius_nm)} * {geo.NAUTICAL_MILE_M}D)"
