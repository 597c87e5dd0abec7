"""Find pairs of fixes that are close in space and time, and rank them by distance."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import midpoint_time, time_slot
from seatrack.functions.names import display_name
from seatrack.functions.sql import Sql, exprs, literal
from seatrack.operators.cleaning import TIE_BREAK_BY_RECORD, POSITION_COLUMNS
from seatrack.operators.grid import Grid
from seatrack.operators.rows import first_per
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import (
    SMALL_SOURCE_BYTES,
    largest_source_bytes,
    materialize,
)

VESSEL_PAIR = ("mmsi_a", "mmsi_b")
PAIR_KEY = (*VESSEL_PAIR, "ts_a", "ts_b")
PAIR_COLUMNS = (
    "mmsi_a",
    "mmsi_b",
    "name_a",
    "name_b",
    "ts_a",
    "ts_b",
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "sog_a",
    "sog_b",
    "time_diff_s",
    "event_ts",
    "distance_m",
)

EVENT_TS = midpoint_time("ts_a", "ts_b")
MIDPOINT = (
    f"{geo.midpoint_lat('lat_a', 'lat_b')} AS lat",
    f"{geo.midpoint_lon('lon_a', 'lon_b')} AS lon",
)
RANKED_DISTANCE = geo.to_micrometres("distance_m")

# The output of ``find_close_pairs`` is partitioned by vessel pair and time slots of this length.
EVENT_SLOT_S = 600

# Fraction of the distance range covered by the initial search for the closest pairs.
_INITIAL_SEARCH_FRACTION = 1 / 16
_SAMPLE_FRACTION = 1 / 32


def build_search_grid(
    settings: SearchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
    differing_in: Sequence[str] = (),
) -> Grid:
    """Build a search grid that may deduplicate repeated positions, keeping the first by ``tie_break``.

    Fixes that differ in any of the ``differing_in`` columns are not duplicates.
    """
    deduplicate_positions = partial(
        first_per, keys=(*by, *POSITION_COLUMNS, *differing_in), order=tie_break
    )
    return Grid.of(settings, by=by, merge_copies=deduplicate_positions)


def find_close_pairs(
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
) -> DataFrame:
    """Return one row per ``PAIR_KEY`` for fixes of different vessels that are close in space and time.

    Returns the columns of ``Grid.pairs`` plus ``event_ts`` and ``event_slot``.
    Reads ``fixes`` several times.
    """
    return deduplicate_pairs(
        build_search_grid(settings, by, tie_break).pairs(fixes), by, tie_break
    )


def deduplicate_pairs(
    pairs: DataFrame,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
) -> DataFrame:
    """Keep the closest pair per ``PAIR_KEY``. Reports in the same second can produce duplicate keys."""
    partition_keys = [*by, *VESSEL_PAIR, "event_slot"]
    slotted_pairs = pairs.selectExpr(
        "*",
        f"{EVENT_TS} AS event_ts",
        f"{time_slot(EVENT_TS, EVENT_SLOT_S)} AS event_slot",
    )
    return first_per(
        slotted_pairs.repartition(*partition_keys),
        [*partition_keys, "ts_a", "ts_b"],
        [RANKED_DISTANCE, *_add_side_suffixes(tie_break)],
    )


def closest_first_order(tie_break: Sequence[str] = TIE_BREAK_BY_RECORD) -> list[str]:
    """Return sort expressions that rank pairs closest first, breaking ties consistently with ``deduplicate_pairs``."""
    return [RANKED_DISTANCE, "time_diff_s", *PAIR_KEY, *_add_side_suffixes(tie_break)]


def padded_distance_limit(distance_m: str) -> str:
    """Return a search limit padded to include every pair that ties with or ranks before one at ``distance_m``."""
    return f"({distance_m} + 2e-6)"


def initial_search_radius_m(settings: SearchSettings, known_m: str = "NULL") -> Sql:
    """Return the initial search radius: the low end of the distance range, or ``known_m`` if that is smaller.

    In dense traffic this finds the closest pairs with far fewer comparisons than searching the full range.
    """
    min_m = literal(settings.min_distance_m)
    max_m = literal(settings.max_distance_m)
    return Sql(
        f"least({min_m} + ({max_m} - {min_m}) * {_INITIAL_SEARCH_FRACTION}D, {max_m}, {padded_distance_limit(known_m)})"
    )


def is_safely_within_limit(limit_m: str) -> str:
    """Return a predicate for pairs that are strictly closer than any pair beyond ``limit_m``, even after rounding."""
    return f"{RANKED_DISTANCE} < {geo.to_micrometres(limit_m)}"


def sample_fixes(fixes: DataFrame) -> DataFrame:
    """Sample the fixes. The sample's closest-pair distances are upper bounds on those of the full data."""
    return materialize(fixes.sample(_SAMPLE_FRACTION, seed=0).hint("rebalance"))


def find_closest_encounters(
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    count: int = 1,
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
) -> DataFrame:
    """Find and materialize the closest pair of fixes for each of the ``count`` closest vessel pairs.

    Falls back to the full distance range only if a narrower search finds too few. For large or dense
    inputs, a recursive search on a sample bounds the radius, which keeps the cost proportional to
    the number of fixes regardless of density. The result is exact either way.
    Reads ``fixes`` several times.
    """
    order = closest_first_order(tie_break)

    def build_grid_with_limit(limit_m: Sql) -> Grid:
        return build_search_grid(
            settings.but(max_distance_m=limit_m), tie_break=tie_break
        )

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        candidates = pairs if count == 1 else first_per(pairs, VESSEL_PAIR, order)
        return materialize(candidates.orderBy(*exprs(*order)).limit(count))

    grid, fixes = build_grid_with_limit(initial_search_radius_m(settings)).fitted_to(
        fixes
    )
    if (
        grid.layout.crowded is not None
        or largest_source_bytes(fixes) > SMALL_SOURCE_BYTES
    ):
        sample_encounters = find_closest_encounters(
            sample_fixes(fixes), settings, count, tie_break
        )
        n_found, upper_bound_m = sample_encounters.selectExpr(
            "count(*)", "max(distance_m)"
        ).first()
        if n_found == count:
            grid = build_grid_with_limit(
                initial_search_radius_m(settings, known_m=literal(upper_bound_m))
            )

    encounters = select_top_pairs(
        grid.pairs(fixes).filter(is_safely_within_limit(grid.max_m))
    )
    if not encounters.offset(count - 1).isEmpty():
        return encounters
    return select_top_pairs(
        build_search_grid(settings, tie_break=tie_break).pairs(fixes)
    )


def to_encounter_report(pairs: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any ``leading_columns`` followed by the twelve encounter report columns."""
    return pairs.selectExpr(
        *leading_columns,
        "mmsi_a",
        f"{display_name('name_a', 'mmsi_a')} AS name_a",
        "mmsi_b",
        f"{display_name('name_b', 'mmsi_b')} AS name_b",
        "ts_a",
        "ts_b",
        "time_diff_s",
        *MIDPOINT,
        "distance_m",
        "sog_a",
        "sog_b",
    )


def explode_by_vessel(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per vessel, adding ``role`` ('a' or 'b'), ``mmsi`` and ``partner``."""
    return pairs.selectExpr(
        "*",
        "stack(2, 'a', mmsi_a, mmsi_b, 'b', mmsi_b, mmsi_a) AS (role, mmsi, partner)",
    )


def _add_side_suffixes(columns: Sequence[str]) -> list[str]:
    return [f"{column}_{side}" for side in "ab" for column in columns]
