"""Detect harbours and anchorages by clustering the locations of stationary vessels."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.sql import exprs, literals
from seatrack.operators.graph import connected_components
from seatrack.operators.zones import ZoneIndex, filter_berthing_zones


def find_berthing_areas(
    periods: DataFrame, zones: DataFrame, cell_deg: float = 0.01
) -> DataFrame:
    """Return one row per cluster of adjacent grid cells with stationary periods, flagging charted areas.

    Reads ``periods`` several times.
    """
    # Cell IDs are in row-major order, so an area's lowest ID is its first cell. The row stride spans
    # more than 360 degrees, so cells on opposite sides of the antimeridian are never adjacent.
    row_stride = int(400 / cell_deg) + 4
    gridded_periods = periods.selectExpr(
        "mmsi", "lat", "lon", *geo.grid_cell_columns(cell_deg)
    ).selectExpr("*", f"lat_cell * {row_stride} + lon_cell AS node")
    occupied_cells = gridded_periods.select("node").distinct()
    adjacency_edges = (
        occupied_cells.selectExpr(
            "node AS origin",
            f"explode(array({literals([1, row_stride - 1, row_stride, row_stride + 1])})) AS step",
        )
        .selectExpr("origin", "origin + step AS node")
        .join(occupied_cells, "node")
    )
    charted_cells = (
        ZoneIndex(filter_berthing_zones(zones))
        .inside(gridded_periods)
        .selectExpr("node", "true AS is_charted")
        .distinct()
    )
    return (
        gridded_periods.join(connected_components(adjacency_edges), "node", "left")
        .join(charted_cells, "node", "left")
        .groupBy(*exprs("coalesce(component, node) AS area"))
        .agg(
            *exprs(
                "min_by(lat_cell, node) AS lat_cell",
                "min_by(lon_cell, node) AS lon_cell",
                "count(DISTINCT node) AS n_cells",
                "count(*) AS n_periods",
                "count(DISTINCT mmsi) AS n_vessels",
                "avg(lat) AS lat",
                "avg(lon) AS lon",
                "count(is_charted) > 0 AS is_charted",
            )
        )
        .drop("area")
    )
