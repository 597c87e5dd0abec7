"""Detect MMSIs used by several vessels at once and split their reports into separate tracks."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import (
    DAY_S,
    seconds_between,
    add_seconds,
    time_slot,
    utc_date,
)
from seatrack.functions.names import clean_vessel_name
from seatrack.functions.sql import Sql, exprs, literal, literals
from seatrack.operators.cleaning import (
    RECORD_POSITION_COLUMNS,
    POSITION_COLUMNS,
    vessel_timeline,
    add_step_columns,
)
from seatrack.operators.graph import connected_components
from seatrack.operators.grid import Grid
from seatrack.operators.medians import aggregate_with_median
from seatrack.operators.rows import first_per, union_by_name
from seatrack.operators.timeline import Timeline
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

# An MMSI with at least this many position jumps in a day is considered shared.
MIN_DAILY_JUMPS = 10

# Lookback windows for finding a predecessor. Positions unmatched in the short one are matched to track ends in the long one.
_NEAR_PAST_S, _FAR_PAST_S = 90, 1_800
# Time step for extrapolating a track end by dead reckoning.
_DEAD_RECKONING_STEP_S = 150
# Allowed dead-reckoning error: a fixed margin plus a fraction of the distance travelled.
_POSITION_NOISE_M, _MANOEUVRE_SHARE = 100, 0.75
# Ranking penalty in metres per second of age, which favours the more recent of two matching candidates.
_AGE_PENALTY = 2
# Fallback speed when neither report has one.
_TYPICAL_SOG_KN = 15
# Chains with fewer linked positions are treated as outliers.
_MIN_TRACK_POSITIONS = 3


def find_identity_conflicts(
    steps: DataFrame, min_jumps: int = MIN_DAILY_JUMPS
) -> DataFrame:
    """Return each MMSI and date with at least ``min_jumps`` jumps in the output of ``add_step_columns``."""
    jumps = materialize(
        steps.selectExpr(
            "mmsi",
            f"{utc_date('ts')} AS fix_date",
            "IF(is_jump, step_m, NULL) AS jump_m",
        )
    )
    group_keys = ["mmsi", "fix_date"]
    suspect_days = (
        jumps.groupBy(*group_keys)
        .agg(*exprs("count(*) AS n_fixes", "count(jump_m) AS n_jumps"))
        .filter(f"n_jumps >= {min_jumps}")
        .selectExpr("*", "n_jumps / n_fixes AS jump_share")
    )
    medians = aggregate_with_median(
        jumps.filter("jump_m IS NOT NULL"), group_keys, "jump_m", "median_jump_m"
    )
    return suspect_days.join(medians, group_keys)


def split_tracks(
    filtered_reports: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    min_jumps: int = MIN_DAILY_JUMPS,
) -> DataFrame:
    """Assign each filtered report to the track of one physical vessel.

    An MMSI that is not shared keeps a single track. For a shared MMSI, each position is linked to
    the earlier position that best predicts it by dead reckoning, excluding those with a conflicting
    vessel name. Each chain of links forms a track, and a long reporting gap starts a new one.

    Returns ``record_id``, ``mmsi``, ``ts``, ``lat``, ``lon``, ``is_shared``, the ``track_no`` within the
    MMSI (null for an outlier that matches no track), and whether cleaning discards the report
    before (``was_jump``) and after (``is_jump``) the split.
    """
    steps = materialize(
        add_step_columns(filtered_reports, settings).selectExpr(
            *RECORD_POSITION_COLUMNS, "sog", "cog", "name", "is_jump AS was_jump"
        )
    )
    shared_mmsis = materialize(
        steps.filter("was_jump")
        .groupBy("mmsi", *exprs(time_slot("ts", DAY_S)))
        .count()
        .filter(f"count >= {min_jumps}")
        .select("mmsi")
        .distinct()
    )
    shared_steps = steps.join(shared_mmsis, "mmsi", "left_semi")
    positions = materialize(
        first_per(shared_steps, POSITION_COLUMNS, ["record_id"]).selectExpr(
            *RECORD_POSITION_COLUMNS,
            "sog",
            f"IF({geo.is_valid_course('cog')}, cog, NULL) AS cog",
            f"crc32(lower({clean_vessel_name('name')})) AS name",
        )
    )
    assigned_steps = shared_steps.join(
        _assign_track_numbers(positions, settings), list(POSITION_COLUMNS), "left"
    )
    # Outliers temporarily get track number 0 because the window keys cannot be null.
    shared_tracks = add_step_columns(
        assigned_steps.fillna(0, "track_no"), settings, vessel_timeline(by=["track_no"])
    ).selectExpr(
        *RECORD_POSITION_COLUMNS,
        "true AS is_shared",
        "nullif(track_no, 0) AS track_no",
        "was_jump",
        "is_jump OR track_no = 0 AS is_jump",
    )
    unshared_tracks = steps.join(shared_mmsis, "mmsi", "left_anti").selectExpr(
        *RECORD_POSITION_COLUMNS,
        "false AS is_shared",
        "1 AS track_no",
        "was_jump",
        "was_jump AS is_jump",
    )
    return unshared_tracks.unionByName(shared_tracks)


def find_track_continuations(
    track_ends: DataFrame,
    unmatched_positions: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pair each track end (side a) with later positions of the same MMSI (side b) that could continue it.

    Each end is extrapolated by dead reckoning in fixed time steps and matched only to positions within
    that step's tolerance. Tolerances are rounded up to powers of two, with a separate grid for each.
    An end without speed or course stays in place, with a tolerance that covers its possible travel distance.
    """
    speed_m_per_s = (
        f"coalesce(sog, {literal(settings.max_sog_kn)}) * {geo.KNOT_M_PER_S}D"
    )
    half_step_s = _DEAD_RECKONING_STEP_S // 2
    age_expr = f"explode(sequence({half_step_s}, {_FAR_PAST_S}, {_DEAD_RECKONING_STEP_S})) AS age_s"
    lat, lon = geo.destination("lat", "lon", "coalesce(cog, 0)", "way_m")
    tolerance_m = f"{_POSITION_NOISE_M} + {1 + _MANOEUVRE_SHARE}D * {speed_m_per_s} * (age_s + {half_step_s}) - way_m"
    predicted_positions = materialize(
        track_ends.selectExpr("*", age_expr)
        .selectExpr("*", f"IF(isnull(sog + cog), 0, {speed_m_per_s} * age_s) AS way_m")
        .selectExpr(
            "* EXCEPT (ts, lat, lon, age_s, way_m)",
            "struct(ts, lat, lon) AS reported",
            f"{add_seconds('ts', 'age_s')} AS ts",
            f"{lat} AS lat",
            f"{lon} AS lon",
            f"pow(2, ceil(log2({tolerance_m}))) AS reach_m",
        )
    )
    (search_radii,) = predicted_positions.selectExpr(
        "sort_array(collect_set(reach_m))"
    ).first()
    unmatched_per_radius = materialize(unmatched_positions).selectExpr(
        "*", f"explode(array({literals(search_radii or [0.0])})) AS reach_m"
    )
    return (
        Grid(Sql("reach_m"), half_step_s, by=["mmsi", "reach_m"], sender="record_id")
        .neighbours(predicted_positions, unmatched_per_radius)
        .withColumns(
            dict(
                zip(
                    ("ts_a", "lat_a", "lon_a"),
                    exprs("reported_a.ts", "reported_a.lat", "reported_a.lon"),
                )
            )
        )
        .selectExpr(
            "* EXCEPT (reported_a, reach_m, distance_m, time_diff_s)",
            f"{geo.distance_m('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS distance_m",
            f"{seconds_between('ts_a', 'ts_b')} AS time_diff_s",
        )
        .filter("time_diff_s > 0")
    )


def _assign_track_numbers(positions: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return the positions that belong to a track, with ``track_no`` assigned per MMSI in start time order."""
    search_radius_m = settings.max_sog_kn * geo.KNOT_M_PER_S * _NEAR_PAST_S
    grid = Grid(search_radius_m, _NEAR_PAST_S, by=["mmsi"], sender="record_id")
    candidates = grid.neighbours(positions, positions, only_later=True)
    links = [materialize(_select_best_origins(candidates))]
    track_ends = positions.join(
        links[0].selectExpr("origin AS record_id"), "record_id", "left_anti"
    )
    unmatched_positions = positions.join(links[0], "record_id", "left_anti")
    links.append(
        materialize(
            _select_best_origins(
                find_track_continuations(track_ends, unmatched_positions, settings)
            )
        )
    )
    # Range partitioning gives each task a contiguous time range, so most of a chain is merged before the next shuffle.
    sorted_links = (
        union_by_name(*links)
        .repartitionByRange("mmsi", "ts")
        .sortWithinPartitions("mmsi", "ts")
    )
    components = connected_components(sorted_links.select("record_id", "origin")).toDF(
        "record_id", "chain"
    )
    linked_positions = materialize(
        positions.select(*RECORD_POSITION_COLUMNS).join(components, "record_id")
    )
    tracks = (
        linked_positions.groupBy("mmsi", "chain")
        .agg(*exprs("min(ts) AS start_ts", "count(*) AS n_positions"))
        .filter(f"n_positions >= {_MIN_TRACK_POSITIONS}")
    )
    numbered_tracks = Timeline(("mmsi",), ("start_ts", "chain"), DAY_S).numbered(
        tracks, "track_no"
    )
    return linked_positions.join(
        numbered_tracks.select("chain", "track_no"), "chain"
    ).drop("chain", "record_id")


def _select_best_origins(candidates: DataFrame) -> DataFrame:
    """For each position (side b), select as ``origin`` the earlier candidate (side a) that best predicts it."""
    sog = f"coalesce(sog_a, sog_b, {_TYPICAL_SOG_KN})"
    cog = "coalesce(cog_a, cog_b)"
    expected_distance_m = f"{sog} * {geo.KNOT_M_PER_S}D * time_diff_s"
    east_error_m = f"{geo.east_m('lat_a', 'lon_a', 'lat_b', 'lon_b')} - {geo.east_speed(sog, cog)} * time_diff_s"
    north_error_m = (
        f"{geo.north_m('lat_a', 'lat_b')} - {geo.north_speed(sog, cog)} * time_diff_s"
    )
    valid_candidates = (
        candidates.filter("(name_a = name_b) IS NOT FALSE")
        .selectExpr(
            "*",
            f"coalesce(sqrt(pow({east_error_m}, 2) + pow({north_error_m}, 2)), abs(distance_m - {expected_distance_m})) AS miss_m",
        )
        .filter(
            f"miss_m <= {_POSITION_NOISE_M} + {_MANOEUVRE_SHARE} * {expected_distance_m}"
        )
    )
    return first_per(
        valid_candidates,
        ["record_id_b"],
        [f"miss_m + {_AGE_PENALTY} * time_diff_s", "record_id_a"],
    ).selectExpr(
        "record_id_b AS record_id", "record_id_a AS origin", "mmsi", "ts_b AS ts"
    )
