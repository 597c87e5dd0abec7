"""Derive the shipping lane network from vessel tracks."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.sql import exprs, literal
from seatrack.operators.cleaning import POSITION_COLUMNS
from seatrack.operators.tracks import TRACK_TIMELINE, with_voyage_no
from seatrack.sources.scratch import materialize

_CELL = ["lat_cell", "lon_cell"]
_PREVIOUS_CELL = [f"prev_{axis}" for axis in _CELL]


def build_lane_network(
    tracks: DataFrame,
    cell_deg: float = 0.03,
    min_vessels: int = 3,
    min_sog_kn: float = 3.0,
) -> DataFrame:
    """Return one row per directed leg between two waypoints that at least ``min_vessels`` vessels sailed.

    Waypoints are local traffic peaks: on lanes, at crossings and off harbours. A leg connects two
    waypoints passed consecutively on one voyage. Each leg has its endpoints, length, bearing,
    passage and vessel counts, and mean speed. The legs form a graph with waypoint names as node IDs.
    """
    voyage_fixes = with_voyage_no(tracks.select(*POSITION_COLUMNS, "sog")).drop(
        "fix_no"
    )
    moving_fixes = materialize(
        voyage_fixes.filter(f"sog >= {literal(min_sog_kn)}")
    ).selectExpr("*", *geo.grid_cell_columns(cell_deg))
    waypoints = materialize(_find_waypoints(moving_fixes, min_vessels))
    # Keep only the waypoint's peak cell on each fix; names and positions are joined back after aggregation.
    peak_cell_cols = [f"waypoint.{axis}" for axis in _CELL]
    waypoint_fixes = moving_fixes.join(waypoints, _CELL).select(
        "mmsi", "ts", "voyage_no", "sog", *peak_cell_cols
    )
    peaks = waypoints.select(*peak_cell_cols, "waypoint").distinct()
    endpoint_cols = (
        "prev_waypoint.lat",
        "prev_waypoint.lon",
        "waypoint.lat",
        "waypoint.lon",
    )
    return (
        TRACK_TIMELINE.with_previous(waypoint_fixes, ("voyage_no", *_CELL, "sog"))
        .filter(
            "voyage_no = prev_voyage_no AND (lat_cell != prev_lat_cell OR lon_cell != prev_lon_cell)"
        )
        .groupBy(*_PREVIOUS_CELL, *_CELL)
        .agg(
            *exprs(
                "count(*) AS n_passages",
                "count(DISTINCT mmsi) AS n_vessels",
                "avg(prev_sog + sog) / 2 AS sog",
            )
        )
        .filter(f"n_vessels >= {min_vessels}")
        .join(peaks, _CELL)
        .join(peaks.toDF(*_PREVIOUS_CELL, "prev_waypoint"), _PREVIOUS_CELL)
        .selectExpr(
            "prev_waypoint.name AS from_waypoint",
            "waypoint.name AS to_waypoint",
            *(
                f"{column} AS {alias}"
                for column, alias in zip(
                    endpoint_cols, ("from_lat", "from_lon", "to_lat", "to_lon")
                )
            ),
            f"{geo.distance_m(*endpoint_cols)} / {geo.NAUTICAL_MILE_M} AS length_nm",
            f"{geo.bearing(*endpoint_cols)} AS bearing_deg",
            "n_passages",
            "n_vessels",
            "sog AS mean_sog",
        )
    )


def _find_waypoints(fixes: DataFrame, min_vessels: int) -> DataFrame:
    """Map each grid cell at or adjacent to a traffic peak to that peak's ``waypoint``.

    A peak is a local maximum of the distinct vessel count, so one busy ferry cannot create one. Its
    waypoint is the mean position of those vessels, so it lies on the lane instead of snapping to the grid.
    """
    mean_position = ("avg(lat) AS lat", "avg(lon) AS lon")
    cell_name = "concat(lat_cell, ':', lon_cell)"
    # Break ties by hash. A monotonic order would give a lane with uniform traffic a single peak, at its end.
    rank_fields = f"count(*) AS n_vessels, xxhash64({cell_name}) AS lot"
    candidates = (
        fixes.groupBy(*_CELL, "mmsi")
        .agg(*exprs(*mean_position))
        .groupBy(*_CELL)
        .agg(
            *exprs(
                f"struct({rank_fields}, {cell_name} AS name, {', '.join([*mean_position, *_CELL])}) AS waypoint"
            )
        )
        .filter(f"waypoint.n_vessels >= {min_vessels}")
    )
    return _find_busiest_neighbour(
        _find_busiest_neighbour(candidates).filter(f"waypoint.name = {cell_name}")
    )


def _find_busiest_neighbour(cells: DataFrame) -> DataFrame:
    """For each input or adjacent cell, return the ``waypoint`` with the most vessels in its 3x3 neighbourhood."""
    for axis in _CELL:
        cells = cells.selectExpr(
            f"* EXCEPT ({axis})", f"explode(sequence({axis} - 1, {axis} + 1)) AS {axis}"
        )
    return cells.groupBy(*_CELL).agg(*exprs("max(waypoint) AS waypoint"))
