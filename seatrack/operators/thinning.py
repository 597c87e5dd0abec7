"""Simplify tracks for storage and rendering, with a guaranteed error bound."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.arrays import distances_m, turns
from seatrack.functions.sql import exprs, literal
from seatrack.operators.cleaning import POSITION_COLUMNS
from seatrack.operators.rows import GroupedBatches, map_sorted_groups, union_by_name
from seatrack.operators.tracks import with_voyage_no
from seatrack.sources.scratch import materialize, release

_FIX_COLUMNS = ("second", "lat", "lon")
# A segment runs between two consecutive retained fixes. ``stretch`` is its start in epoch seconds, or 0 for a whole voyage.
_SEGMENT_KEY = ["mmsi", "voyage_no", "stretch"]


def simplify_tracks(
    tracks: DataFrame, tolerance_m: float = 50.0, piece_fixes: int = 500_000
) -> DataFrame:
    """Keep the fixes of each voyage that are needed to interpolate all the others within ``tolerance_m``.

    Uses Douglas-Peucker with the error measured at the dropped fix's timestamp, which preserves stops
    and speed changes as well as turns. Segments of up to ``piece_fixes`` fixes are simplified in one task.
    Longer ones are first split across tasks by the same algorithm, so the limit does not affect the result.
    """
    fixes = materialize(
        with_voyage_no(tracks.selectExpr(*POSITION_COLUMNS)).selectExpr(
            "mmsi",
            "voyage_no",
            "0L AS stretch",
            "unix_seconds(ts) AS second",
            "lat",
            "lon",
        )
    )
    short_segment_dfs = []
    while not (
        long_segments := _find_long_segments(fixes, max(piece_fixes, 2))
    ).isEmpty():
        dfs_to_release = fixes, long_segments
        short_segment_dfs.append(
            materialize(fixes.join(long_segments, _SEGMENT_KEY, "left_anti"))
        )
        fixes = _split_at_max_error(
            fixes.join(long_segments, _SEGMENT_KEY), tolerance_m
        )
        release(*dfs_to_release)

    def simplify_segments(segment_batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        for batch, offsets in segment_batches:
            yield batch.filter(
                _douglas_peucker(
                    offsets,
                    *(batch[name].to_numpy() for name in _FIX_COLUMNS),
                    tolerance_m,
                )
            )

    retained_fixes = map_sorted_groups(
        union_by_name(*short_segment_dfs, fixes),
        _SEGMENT_KEY,
        ["second"],
        simplify_segments,
        fixes.schema,
    )
    # Deduplicate the split points, which appear in both adjacent segments.
    return retained_fixes.selectExpr(
        "mmsi", "timestamp_seconds(second) AS ts", "voyage_no", "lat", "lon"
    ).distinct()


def _find_long_segments(fixes: DataFrame, piece_fixes: int) -> DataFrame:
    endpoint_aggs = {"from": "min_by", "to": "max_by"}
    endpoint_exprs = (
        f"{agg_func}({name}, second) AS {prefix}_{name}"
        for prefix, agg_func in endpoint_aggs.items()
        for name in _FIX_COLUMNS
    )
    segments = fixes.groupBy(*_SEGMENT_KEY).agg(
        *exprs("count(*) AS n_fixes", *endpoint_exprs)
    )
    return materialize(segments.filter(f"n_fixes > {piece_fixes}"))


def _split_at_max_error(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Split each segment at its maximum-error fix (earliest on ties), or keep only its endpoints if within tolerance."""
    fraction = "((second - from_second) / (to_second - from_second))"
    interpolated_position = geo.interpolate_lat(
        "from_lat", "to_lat", fraction
    ), geo.interpolate_lon("from_lon", "to_lon", fraction)
    interior_fixes = fixes.filter("second NOT IN (from_second, to_second)")
    max_errors = materialize(
        interior_fixes.selectExpr(
            "*", f"{geo.distance_m('lat', 'lon', *interpolated_position)} AS error_m"
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            *exprs(
                "max(error_m) AS worst_m",
                f"max_by(second, struct({geo.to_micrometres('error_m')}, -second)) AS cut",
            )
        )
    )
    segment_ids_expr = f"""CASE WHEN worst_m > {literal(tolerance_m)}
                     THEN array_compact(array(IF(second <= cut, from_second, NULL), IF(second >= cut, cut, NULL)))
                     WHEN second IN (from_second, to_second) THEN array(from_second) END"""
    with_max_error = fixes.join(max_errors, _SEGMENT_KEY)
    split_fixes = materialize(
        with_max_error.selectExpr(
            "mmsi",
            "voyage_no",
            f"explode({segment_ids_expr}) AS stretch",
            *_FIX_COLUMNS,
        )
    )
    release(max_errors)
    return split_fixes


def _douglas_peucker(
    offsets: np.ndarray,
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return a mask of fixes to keep: the endpoints, then iteratively the maximum-error fix of each segment over tolerance."""
    keep_mask = np.zeros(len(epoch_s), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        vertex_idx = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(vertex_idx, pending_idx)
        start_idx = vertex_idx[segment_ids - 1]
        end_idx = vertex_idx[segment_ids]
        fraction = (epoch_s[pending_idx] - epoch_s[start_idx]) / (
            epoch_s[end_idx] - epoch_s[start_idx]
        )
        error_m = distances_m(
            lat[pending_idx],
            lon[pending_idx],
            lat[start_idx] + fraction * (lat[end_idx] - lat[start_idx]),
            lon[start_idx] + fraction * turns(lon[start_idx], lon[end_idx]),
        )
        max_error_m = np.zeros(len(vertex_idx))
        np.maximum.at(max_error_m, segment_ids, error_m)
        needs_split = max_error_m[segment_ids] > tolerance_m
        max_error_idx = np.flatnonzero(
            needs_split
            & (
                np.floor(error_m * 1e6 + 0.5)
                == np.floor(max_error_m * 1e6 + 0.5)[segment_ids]
            )
        )
        _, earliest_idx = np.unique(segment_ids[max_error_idx], return_index=True)
        keep_mask[pending_idx[max_error_idx[earliest_idx]]] = True
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]
    return keep_mask
