"""Vectorized NumPy equivalents of ``seatrack.functions.geo``, for the few steps that run in Python."""

import numpy as np

from seatrack.functions.geo import EARTH_RADIUS_M


def distances_m(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return great-circle distances in metres."""
    sin_half_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def turns(from_angle: np.ndarray, to_angle: np.ndarray) -> np.ndarray:
    """Return the shortest signed difference in degrees from one longitude or course to another."""
    delta = to_angle - from_angle
    return np.where(np.abs(delta) > 180, delta - 360 * np.sign(delta), delta)
