"""Charted zones: point-in-polygon joins, vessel visits and trips between harbours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seatrack.functions import geo
from seatrack.functions.clock import DAY_S, seconds_between
from seatrack.functions.sql import all_of, exprs, literals
from seatrack.operators.cleaning import POSITION_COLUMNS
from seatrack.operators.medians import aggregate_with_median
from seatrack.operators.timeline import Timeline
from seatrack.operators.tracks import TRACK_TIMELINE, max_track_gap_s
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

# Zone kinds in which vessels are normally stationary and close together.
BERTHING_KINDS = ("harbour", "anchorage")

_STRIP_DEG = 0.005
_TILE_DEG = 1.0
_INDEX_COLUMNS = ("_strip", "_tile", "_west", "_east", "_edges")

# Even-odd rule: a point is inside if a ray cast east from it crosses an odd number of edges.
_RAY_CROSSES_EDGE = "(edge.lat1 > lat) != (edge.lat2 > lat) AND lon < edge.lon1 + (lat - edge.lat1) * edge.slope"
_IS_INSIDE = all_of(
    f"_strip = {geo.grid_cell_index('lat', _STRIP_DEG)} AND _tile = {geo.grid_cell_index('lon', _TILE_DEG)}",
    "lon >= _west AND lon <= _east",
    f"size(filter(_edges, edge -> {_RAY_CROSSES_EDGE})) % 2 = 1",
)


class ZoneIndex:
    """Spatial index that splits polygons into thin latitude strips, so a point is tested only against its strip's edges.

    Edges are straight lines in unprojected degrees. A zone with fewer than three vertices, or with a null
    or non-finite vertex, contains no points. The index is materialized: Spark broadcasts it if its
    actual size allows, and uses a shuffle join otherwise.
    """

    def __init__(self, zones: DataFrame):
        self._strips = materialize(_strips(_edges(zones)))

    def inside(self, points: DataFrame) -> DataFrame:
        """Join each batch or streaming row to every zone that contains it, adding ``zone_id`` and ``zone_kind``."""
        return points.join(self._strips, expr(_IS_INSIDE)).drop(*_INDEX_COLUMNS)

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the rows that fall outside all zones."""
        return points.join(self._strips, expr(_IS_INSIDE), "left_anti")


def filter_berthing_zones(zones: DataFrame) -> DataFrame:
    return zones.filter(f"zone_kind IN ({literals(BERTHING_KINDS)})")


def visits(
    tracks: DataFrame, zones: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per vessel visit to a zone. Any fix outside the zone or a long reporting gap ends a visit."""
    fixes_with_prev = TRACK_TIMELINE.with_previous(
        tracks.selectExpr(*POSITION_COLUMNS), ("ts",)
    )
    zone_fixes = ZoneIndex(zones).inside(fixes_with_prev).drop("lat", "lon")
    gap_s = seconds_between("earlier.ts", "later.ts")
    is_same_visit = (
        f"later.prev_ts = earlier.ts AND {gap_s} <= {max_track_gap_s(settings)}"
    )
    return (
        Timeline(("zone_id", "mmsi"), ("ts",), max_slice_rows=None)
        .runs(zone_fixes, is_same_visit)
        .selectExpr(
            "zone_id",
            "mmsi",
            "first.ts AS entry_ts",
            "last.ts AS exit_ts",
            "n_rows AS n_fixes",
            "first.zone_kind",
        )
    )


def flows(zone_visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips between consecutively visited zones into a trip count, vessel count and median duration."""
    trips = (
        Timeline(("mmsi",), ("entry_ts", "zone_id"), DAY_S)
        .with_previous(zone_visits, ("zone_id", "exit_ts"))
        .filter("zone_id != prev_zone_id AND entry_ts > prev_exit_ts")
        .selectExpr(
            "prev_zone_id AS from_zone_id",
            "zone_id AS to_zone_id",
            "mmsi",
            f"{seconds_between('prev_exit_ts', 'entry_ts')} AS trip_s",
        )
    )
    route_key = ("from_zone_id", "to_zone_id")
    summary = aggregate_with_median(
        materialize(trips),
        route_key,
        "trip_s",
        "median_trip_s",
        n_trips="count(*)",
        n_vessels="count(DISTINCT mmsi)",
    )
    for prefix in ("from", "to"):
        zone_names = zones.selectExpr(
            f"zone_id AS {prefix}_zone_id", f"zone_name AS {prefix}_name"
        )
        summary = summary.join(zone_names, f"{prefix}_zone_id")
    return summary.selectExpr(
        *route_key, "from_name", "to_name", "n_trips", "n_vessels", "median_trip_s"
    )


def _edges(zones: DataFrame) -> DataFrame:
    """Return the edges of valid polygons, excluding horizontal edges, which an eastward ray cannot cross."""
    is_finite = "coalesce(abs(corner.lat) + abs(corner.lon) < double('inf'), false)"
    vertex_pairs = "transform(corners, (corner, i) -> struct(corner AS one, corners[(i + 1) % size(corners)] AS other))"
    return (
        zones.filter(f"size(corners) >= 3 AND forall(corners, corner -> {is_finite})")
        .selectExpr("zone_id", "zone_kind", f"inline({vertex_pairs})")
        .filter("one.lat != other.lat")
        .selectExpr(
            "zone_id",
            "zone_kind",
            "one.lat AS lat1",
            "one.lon AS lon1",
            "other.lat AS lat2",
            "try_divide(other.lon - one.lon, other.lat - one.lat) AS slope",
        )
    )


def _strips(edges: DataFrame) -> DataFrame:
    """Return one row per zone, strip and longitude tile, with the strip's edges and their longitude bounds in it."""

    def explode_cells(low: str, high: str, limit: int, cell_deg: float) -> str:
        cell_bounds = (
            geo.grid_cell_index(
                f"greatest(least({bound}, {limit}), -{limit})", cell_deg
            )
            for bound in (low, high)
        )
        return f"explode(sequence({', '.join(cell_bounds)}))"

    def interpolate_edge_lon(strip_offset: float) -> str:
        lat = (
            f"greatest(least((_strip + {strip_offset}D) * {_STRIP_DEG}D, north), south)"
        )
        return f"lon1 + ({lat} - lat1) * slope"

    # Pad the strip slightly so that rounding errors cannot put a point outside its longitude bounds.
    lon_bounds = f"{interpolate_edge_lon(-0.001)}, {interpolate_edge_lon(1.001)}"
    return (
        edges.selectExpr(
            "*", "least(lat1, lat2) AS south", "greatest(lat1, lat2) AS north"
        )
        .selectExpr("*", f"{explode_cells('south', 'north', 90, _STRIP_DEG)} AS _strip")
        .groupBy("zone_id", "zone_kind", "_strip")
        .agg(
            *exprs(
                f"min(least({lon_bounds})) AS _west",
                f"max(greatest({lon_bounds})) AS _east",
                "collect_list(struct(lat1, lon1, lat2, slope)) AS _edges",
            )
        )
        .selectExpr("*", f"{explode_cells('_west', '_east', 180, _TILE_DEG)} AS _tile")
    )
