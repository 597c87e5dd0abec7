"""Detect position jumps by comparing each fix with the vessel's last accepted fix.

Each result depends on the previous ones, so a window function cannot compute it, and scanning a whole
vessel in one task would not scale for a shared MMSI. However, a time slice depends on earlier data
only through its entry state, the last good fix before it. There are few candidates for that state:
fixes from which no later fix is reachable. The slices are therefore scanned in parallel, in at most
three passes:

1. Validate every slice assuming that its first fix is good, which is nearly always true.
2. If any candidate entry states reject a slice's first fix, compute the exit state for each of them.
   Composing these small entry-to-exit transition maps per vessel gives the actual entry states.
3. Revalidate the slices whose actual entry state rejects their first fix.

The result is identical to that of a single sequential scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.arrays import distances_m
from seatrack.functions.clock import DAY_S
from seatrack.operators.cleaning import RECORD_POSITION_COLUMNS
from seatrack.operators.rows import GroupedBatches, map_sorted_groups, union_by_name
from seatrack.operators.timeline import Timeline
from seatrack.operators.tracks import max_track_gap_s
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize, release

# Longer slices mean fewer transition maps to compose. A day with too many rows is split further.
LONG_SLICES = Timeline(("mmsi",), ("ts", "record_id"), DAY_S)

_SLICE = ["mmsi", "_slice"]
_ORDER = ["second", "record_id"]
_FIX = [*_ORDER, "lat", "lon"]
_ROW = [*_SLICE, *_FIX]
_ROW_SCHEMA = "mmsi BIGINT, _slice BIGINT, second BIGINT, record_id BIGINT, lat DOUBLE, lon DOUBLE"
_FIRST_SEARCH_WIDTH = 16


def validate_against_last_good_fix(
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    timeline: Timeline = LONG_SLICES,
) -> DataFrame:
    """Return ``record_id``, ``mmsi``, ``ts``, ``compared_record_id`` and the ``is_kept`` flag for each fix.

    A fix is kept if it follows the last good fix after a long gap or is reachable from it at a
    plausible speed. A zero time gap is treated as one second.
    """
    scanner = _LastGoodFixScanner(
        max_track_gap_s(settings), settings.max_implied_kn * geo.KNOT_M_PER_S
    )
    sliced_fixes = (
        timeline.sliced(fixes.select(*RECORD_POSITION_COLUMNS))
        .selectExpr("*", "unix_seconds(ts) AS second")
        .select(_ROW)
    )
    result_schema = f"{_ROW_SCHEMA}, compared_record_id BIGINT, is_kept BOOLEAN, is_exit BOOLEAN, may_exit BOOLEAN"
    first_pass = materialize(
        map_sorted_groups(sliced_fixes, _SLICE, _ORDER, scanner.judge, result_schema)
    )

    def union_with_slice_fixes(entries: DataFrame) -> DataFrame:
        matching_fixes = first_pass.join(entries, _SLICE, "left_semi").selectExpr(
            *_ROW, "false AS is_entry"
        )
        return matching_fixes.unionByName(entries.selectExpr(*_ROW, "true AS is_entry"))

    boundary_fixes = first_pass.filter("may_exit OR compared_record_id IS NULL").select(
        *_ROW, "may_exit"
    )
    rejecting_entries = materialize(
        map_sorted_groups(
            boundary_fixes,
            _SLICE,
            _ORDER,
            scanner.rejecting_entries,
            _ROW_SCHEMA,
            ["mmsi"],
        )
    )
    transitions = union_by_name(
        map_sorted_groups(
            union_with_slice_fixes(rejecting_entries),
            _SLICE,
            _ORDER,
            scanner.exits,
            f"{_ROW_SCHEMA}, entry_id BIGINT",
        ),
        first_pass.filter("is_exit").select(_ROW),
    )
    entry_schema = f"{_ROW_SCHEMA}, rejects BOOLEAN"
    entries = materialize(
        map_sorted_groups(
            transitions, _SLICE, [], _resolve_entry_states, entry_schema, ["mmsi"]
        )
    )
    release(rejecting_entries)

    corrected = map_sorted_groups(
        union_with_slice_fixes(entries.filter("rejects")),
        _SLICE,
        _ORDER,
        scanner.judge,
        result_schema,
    )
    first_pass_with_entries = first_pass.join(
        entries.selectExpr(*_SLICE, "record_id AS entry_id", "rejects"), _SLICE, "left"
    )
    results = union_by_name(
        first_pass_with_entries.filter("rejects IS NOT TRUE"),
        corrected.filter("compared_record_id IS NOT NULL"),
    )
    return results.selectExpr(
        "record_id",
        "mmsi",
        "timestamp_seconds(second) AS ts",
        "coalesce(compared_record_id, entry_id) AS compared_record_id",
        "is_kept",
    )


@dataclass(frozen=True)
class _LastGoodFixScanner:
    """Per-slice scans over fixes stored as (3, n) arrays of epoch second, latitude and longitude."""

    max_gap_s: int
    max_m_per_s: float

    def judge(self, slices: GroupedBatches) -> Iterator[pa.RecordBatch]:
        """Validate each slice from its first fix. Flag its exit state and the candidate exits for any entry state."""
        for batch, bounds in slices:
            fixes = _to_fix_array(batch)
            is_slice_start = np.isin(np.arange(len(batch)), bounds)
            accepted_by_prev = (
                np.r_[True, self._accepts(fixes[:, :-1], fixes[:, 1:])] | is_slice_start
            )
            is_kept = np.ones(len(batch), bool)
            may_exit = np.roll(is_slice_start, -1)
            # Until a check fails, the last good fix is the previous row, so only failures need a search.
            for slice_no in np.unique(
                np.searchsorted(bounds, np.flatnonzero(~accepted_by_prev), side="right")
            ):
                start = bounds[slice_no - 1]
                end = bounds[slice_no]
                resume_idx = start
                run_ends = start + np.flatnonzero(~accepted_by_prev[start + 1 : end])
                for good_idx in run_ends:
                    if good_idx >= resume_idx:
                        resume_idx = self._next_accepted(
                            fixes[:, :end], good_idx, good_idx + 1
                        )
                        is_kept[good_idx + 1 : resume_idx] = False
                # Only a fix that accepts no later fix can be the exit state. Each one found prunes other candidates.
                candidates = np.append(run_ends, end - 1)
                while len(candidates):
                    candidates, latest_idx = candidates[:-1], candidates[-1]
                    may_exit[latest_idx] = True
                    candidates = candidates[
                        ~self._accepts(fixes[:, candidates], fixes[:, latest_idx])
                    ]
            last_good_indices = np.maximum.accumulate(
                np.where(is_kept, np.arange(len(batch)), 0)
            )
            compared_ids = pa.array(
                batch["record_id"].to_numpy()[np.roll(last_good_indices, 1)],
                mask=is_slice_start,
            )
            is_exit = np.isin(np.arange(len(batch)), last_good_indices[bounds[1:] - 1])
            yield pa.record_batch(
                [*batch.select(_ROW).columns, compared_ids, is_kept, is_exit, may_exit],
                names=[*_ROW, "compared_record_id", "is_kept", "is_exit", "may_exit"],
            )

    def rejecting_entries(self, slices: GroupedBatches) -> Iterator[pa.RecordBatch]:
        """Yield candidate entries that reject a slice's first fix, given consecutive slices' first fixes and candidate exits."""
        current_mmsi = None
        for batch, bounds in slices:
            output_rows, fixes, rows = [], _to_fix_array(batch), batch.to_pylist()
            for start, end in pairwise(bounds):
                if rows[start]["mmsi"] != current_mmsi:
                    current_mmsi, candidates = rows[start]["mmsi"], []
                if candidates:
                    entries = np.array(
                        [
                            [entry[column] for entry in candidates]
                            for column in ("second", "lat", "lon")
                        ]
                    )
                    rejecting_indices = np.flatnonzero(
                        ~self._accepts(entries, fixes[:, start])
                    )
                    output_rows += [
                        candidates[i] | {"_slice": rows[start]["_slice"]}
                        for i in rejecting_indices
                    ]
                    # An entry that accepts none of these fixes may still be the last good fix after this slice.
                    slice_fixes = fixes[:, start:end]
                    candidates = [
                        candidates[i]
                        for i in rejecting_indices
                        if not self._accepts(entries[:, i], slice_fixes).any()
                    ]
                candidates += [row for row in rows[start:end] if row["may_exit"]]
            yield pa.RecordBatch.from_pylist(output_rows, batch.select(_ROW).schema)

    def exits(self, slices: GroupedBatches) -> Iterator[pa.RecordBatch]:
        """Yield the exit state for each entry state at the start of a slice. Converging scans are memoized."""
        for batch, bounds in slices:
            all_fixes = _to_fix_array(batch)
            is_entry = batch["is_entry"].to_numpy(zero_copy_only=False)
            exit_indices = []
            for start, end in pairwise(bounds):
                fixes = all_fixes[:, start:end]
                n_entries = is_entry[start:end].sum()
                exit_cache = {}
                run_ends = np.flatnonzero(
                    np.r_[~self._accepts(fixes[:, :-1], fixes[:, 1:]), True]
                )
                for good_idx in range(n_entries):
                    path = []
                    while good_idx not in exit_cache:
                        path.append(good_idx)
                        next_idx = self._next_accepted(
                            fixes, good_idx, max(good_idx + 1, n_entries)
                        )
                        if next_idx == end - start:
                            exit_cache[good_idx] = good_idx
                        else:
                            good_idx = run_ends[np.searchsorted(run_ends, next_idx)]
                    exit_cache.update(dict.fromkeys(path, exit_cache[good_idx]))
                    exit_indices.append(start + exit_cache[good_idx])
            yield batch.select(_ROW).take(exit_indices).append_column(
                "entry_id", batch["record_id"].filter(batch["is_entry"])
            )

    def _accepts(self, reference: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        gap_s = candidate[0] - reference[0]
        step_m = distances_m(*reference[1:], *candidate[1:])
        return (gap_s > self.max_gap_s) | (
            step_m <= self.max_m_per_s * np.maximum(gap_s, 1)
        )

    def _next_accepted(self, fixes: np.ndarray, good_idx: int, start: int) -> int:
        """Return the first index from ``start`` accepted by the fix at ``good_idx``, or the number of fixes if none is."""
        width = _FIRST_SEARCH_WIDTH
        while start < fixes.shape[1]:
            is_accepted = self._accepts(
                fixes[:, good_idx], fixes[:, start : start + width]
            )
            if is_accepted.any():
                return start + is_accepted.argmax()
            start, width = start + width, 2 * width
        return fixes.shape[1]


def _resolve_entry_states(transitions: GroupedBatches) -> Iterator[pa.RecordBatch]:
    """Compose the transition maps of consecutive slices. An entry missing from a map accepts the slice's first fix."""
    entry = {"mmsi": None}
    for batch, bounds in transitions:
        output_rows, rows = [], batch.to_pylist()
        for start, end in pairwise(bounds):
            exit_by_entry = {row["entry_id"]: row for row in rows[start:end]}
            entry_id = None
            if entry["mmsi"] == rows[start]["mmsi"]:
                entry_id = entry["record_id"]
                output_rows.append(
                    entry
                    | {
                        "_slice": rows[start]["_slice"],
                        "rejects": entry_id in exit_by_entry,
                    }
                )
            entry = exit_by_entry.get(entry_id, exit_by_entry[None])
        yield pa.RecordBatch.from_pylist(
            output_rows,
            batch.select(_ROW).schema.append(pa.field("rejects", pa.bool_())),
        )


def _to_fix_array(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[column].to_numpy() for column in ("second", "lat", "lon")])
