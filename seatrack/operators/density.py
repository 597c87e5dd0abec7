"""Traffic density aggregations by grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import MINUTE_S, time_slot, utc_date
from seatrack.functions.sql import all_of, exprs, literals
from seatrack.operators.filters import HAS_POSITION
from seatrack.sources.scratch import materialize

_AXES = ("minute", "lat_cell", "lon_cell")
# Cells per axis in each block. Blocks are the join key for matching neighbouring cells.
_BLOCK_SIZE = 4


def compute_neighbourhood_density(
    fixes: DataFrame, cell_deg: float = 0.01
) -> DataFrame:
    """Count fixes and vessels per minute and grid cell, and distinct vessels in its 3x3x3 space-time neighbourhood.

    Each occupied cell is replicated to the blocks that its neighbourhood overlaps. Vessel rows are not
    replicated, so each joins to a bounded number of cells regardless of traffic density.
    """
    vessel_cell_counts = materialize(
        fixes.groupBy(
            "mmsi",
            *exprs(
                f"{time_slot('ts', MINUTE_S)} AS minute",
                *geo.grid_cell_columns(cell_deg),
            ),
        ).count()
    )
    cells = vessel_cell_counts.groupBy(*_AXES).agg(
        *exprs("sum(count) AS n_fixes", "count(*) AS n_vessels")
    )
    for axis in _AXES:
        overlapping_blocks = f"sequence(floor(({axis} - 1) / {_BLOCK_SIZE}), floor(({axis} + 1) / {_BLOCK_SIZE}))"
        cells = cells.selectExpr("*", f"explode({overlapping_blocks}) AS {axis}_block")
    vessels = vessel_cell_counts.selectExpr(
        "mmsi",
        *(f"{axis} AS vessel_{axis}" for axis in _AXES),
        *(f"floor({axis} / {_BLOCK_SIZE}) AS {axis}_block" for axis in _AXES),
    )
    return (
        cells.join(vessels.hint("merge"), [f"{axis}_block" for axis in _AXES])
        .filter(all_of(*(f"abs({axis} - vessel_{axis}) <= 1" for axis in _AXES)))
        .groupBy(*_AXES, "n_fixes", "n_vessels")
        .agg(*exprs("count(DISTINCT mmsi) AS n_vessels_around"))
        .selectExpr(
            f"timestamp_seconds(minute * {MINUTE_S}) AS bucket_ts", "* EXCEPT (minute)"
        )
    )


def build_density_pyramid(
    tracks: DataFrame, cell_deg: float = 0.01, factors: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Return fix count, distinct vessel count and mean speed per grid cell, scaling the cell size by each factor."""
    return (
        tracks.groupBy("mmsi", *exprs(*geo.grid_cell_columns(cell_deg)))
        .agg(
            *exprs(
                "count(*) AS n_fixes", "sum(sog) AS total_sog", "count(sog) AS n_sog"
            )
        )
        .selectExpr("*", f"explode(array({literals(factors)})) AS factor")
        .groupBy(
            "factor",
            *exprs(
                "floor(lat_cell / factor) AS lat_cell",
                "floor(lon_cell / factor) AS lon_cell",
            ),
        )
        .agg(
            *exprs(
                "sum(n_fixes) AS n_fixes",
                "count(DISTINCT mmsi) AS n_vessels",
                "try_divide(sum(total_sog), sum(n_sog)) AS mean_sog",
            )
        )
    )


def estimate_distinct_transmitters(
    reports: DataFrame, cell_deg: float = 0.1, sketch_bits: int = 13
) -> DataFrame:
    """Count reports and estimate distinct transmitters per cell and day, with null keys marking totals.

    One theta sketch is built per cell and day, and totals are unions of those sketches. A sketch is
    bounded in size and exact up to ``2 ** sketch_bits`` transmitters; at 13 bits the error beyond
    that is about 1%.
    """
    return (
        reports.filter(all_of("mmsi IS NOT NULL AND ts IS NOT NULL", HAS_POSITION))
        .groupBy(
            *exprs(*geo.grid_cell_columns(cell_deg), f"{utc_date('ts')} AS report_date")
        )
        .agg(
            *exprs(
                "count(*) AS n_reports",
                f"theta_sketch_agg(mmsi, {sketch_bits}) AS sketch",
            )
        )
        .cube("lat_cell", "lon_cell", "report_date")
        .agg(
            *exprs(
                "sum(n_reports) AS n_reports",
                f"theta_sketch_estimate(theta_union_agg(sketch, {sketch_bits})) AS approx_vessels",
            )
        )
        .filter("(lat_cell IS NULL) = (lon_cell IS NULL)")
    )
