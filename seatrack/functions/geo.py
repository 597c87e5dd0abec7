"""Spherical Earth geometry, valid across the antimeridian and at the poles. Angles are in degrees."""

EARTH_RADIUS_M = 6_371_000
NAUTICAL_MILE_M = 1_852
KNOT_M_PER_S = NAUTICAL_MILE_M / 3_600


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # Rounding can push antipodal points just above 1. least() skips nulls, so the cap must propagate them too.
    cap = f"1 + 0 * ({lat1} + {lon1} + {lat2} + {lon2})"
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, {cap}))))"


def bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the initial great-circle bearing from the first position to the second, clockwise from north."""
    lat1_rad = f"radians({lat1})"
    lat2_rad = f"radians({lat2})"
    dlon_rad = f"radians({lon2} - {lon1})"
    northward = f"cos({lat1_rad}) * sin({lat2_rad}) - sin({lat1_rad}) * cos({lat2_rad}) * cos({dlon_rad})"
    return f"pmod(degrees(atan2(sin({dlon_rad}) * cos({lat2_rad}), {northward})), 360)"


def destination(lat: str, lon: str, course: str, metres: str) -> tuple[str, str]:
    """Return the destination latitude and longitude for an initial bearing and great-circle distance."""
    lat_rad = f"radians({lat})"
    course_rad = f"radians({course})"
    arc_rad = f"({metres} / {EARTH_RADIUS_M})"
    z = f"sin({lat_rad}) * cos({arc_rad}) + cos({lat_rad}) * sin({arc_rad}) * cos({course_rad})"
    x = f"cos({lat_rad}) * cos({arc_rad}) - sin({lat_rad}) * sin({arc_rad}) * cos({course_rad})"
    y = f"sin({arc_rad}) * sin({course_rad})"
    return f"degrees(atan2({z}, hypot({x}, {y})))", wrap_angle(
        f"{lon} + degrees(atan2({y}, {x}))"
    )


def to_micrometres(metres: str) -> str:
    """Round a distance to integer micrometres so that ranking ignores floating-point noise."""
    return f"floor({metres} * 1e6 + 0.5D)"


def speed_kn(metres: str, seconds: str) -> str:
    """Return the speed in knots for a distance and duration, or 0 unless the duration is positive."""
    return f"IF({seconds} > 0, {metres} / {NAUTICAL_MILE_M} / ({seconds} / 3600), 0D)"


def on_globe(lat: str = "lat", lon: str = "lon") -> str:
    """Check that latitude and longitude are in range. NaN and infinity are out of range."""
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def is_valid_course(cog: str) -> str:
    """Check that a course is in [0, 360). Transponders send 360 for 'not available'."""
    return f"({cog} >= 0 AND {cog} < 360)"


def angle_between(angle_a: str, angle_b: str) -> str:
    """Return the smaller angle (0 to 180) between two longitudes or two courses."""
    return f"least(abs({angle_a} - {angle_b}), 360 - abs({angle_a} - {angle_b}))"


def wrap_angle(angle: str) -> str:
    """Normalize an angle to [-180, 180)."""
    return f"({angle} - 360 * floor(({angle} + 180) / 360))"


def lon_delta(from_lon: str, to_lon: str) -> str:
    """Return the shortest signed longitude difference in degrees."""
    delta = f"({to_lon} - {from_lon})"
    return f"IF(abs({delta}) > 180, {delta} - 360 * signum({delta}), {delta})"


def max_lat_delta(metres: str) -> str:
    """Return the maximum latitude difference within a distance, with a margin for rounding error."""
    return f"least(degrees(greatest({metres}, 0) / {EARTH_RADIUS_M}) * 1.000001D + 1e-9, 180D)"


def max_lon_delta(lat: str, metres: str) -> str:
    """Return the maximum longitude difference within a distance of a point at ``lat``; 180 if a pole is in range."""
    arc_deg = max_lat_delta(metres)
    half_width = (
        f"degrees(asin(least(sin(radians({arc_deg})) / cos(radians({lat})), 1D)))"
    )
    return f"IF(abs({lat}) + {arc_deg} >= 90, 180D, {half_width})"


def grid_cell_index(degrees: str, cell_deg: float) -> str:
    """Return the grid cell index along one axis, rounding towards negative infinity."""
    return f"floor({degrees} / {cell_deg}D)"


def grid_cell_columns(
    cell_deg: float, lat: str = "lat", lon: str = "lon"
) -> tuple[str, str]:
    """Return the ``lat_cell`` and ``lon_cell`` column expressions for a position."""
    return (
        f"{grid_cell_index(lat, cell_deg)} AS lat_cell",
        f"{grid_cell_index(lon, cell_deg)} AS lon_cell",
    )


def midpoint_lat(lat_a: str, lat_b: str) -> str:
    return f"(({lat_a} + {lat_b}) / 2)"


def midpoint_lon(lon_a: str, lon_b: str) -> str:
    """Return the mean longitude, shifted by 180 degrees if the shortest path crosses the antimeridian."""
    mean = f"({lon_a} + {lon_b}) / 2"
    return (
        f"IF(abs({lon_a} - {lon_b}) > 180, {mean} + IF({mean} < 0, 180, -180), {mean})"
    )


def interpolate_lat(from_lat: str, to_lat: str, fraction: str) -> str:
    return f"({from_lat} + ({to_lat} - {from_lat}) * {fraction})"


def interpolate_lon(from_lon: str, to_lon: str, fraction: str) -> str:
    """Linearly interpolate between two longitudes along the shorter arc."""
    interpolated = f"{from_lon} + {lon_delta(from_lon, to_lon)} * {fraction}"
    return f"IF(abs({to_lon} - {from_lon}) > 180, {wrap_angle(interpolated)}, {interpolated})"


def north_m(from_lat: str, to_lat: str) -> str:
    """Return the northward offset in metres between nearby positions, using a local planar approximation."""
    return f"({EARTH_RADIUS_M} * radians({to_lat} - {from_lat}))"


def east_m(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return the eastward offset in metres between nearby positions, using a local planar approximation."""
    cos_mid_lat = f"cos(radians({midpoint_lat(from_lat, to_lat)}))"
    return (
        f"({EARTH_RADIUS_M} * radians({lon_delta(from_lon, to_lon)}) * {cos_mid_lat})"
    )


def north_speed(sog: str, cog: str) -> str:
    """Return the northward velocity in m/s, given a speed in knots and a course."""
    return f"({sog} * {KNOT_M_PER_S}D * cos(radians({cog})))"


def east_speed(sog: str, cog: str) -> str:
    """Return the eastward velocity in m/s, given a speed in knots and a course."""
    return f"({sog} * {KNOT_M_PER_S}D * sin(radians({cog})))"
