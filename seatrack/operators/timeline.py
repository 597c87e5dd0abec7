"""Skew-tolerant ordered window operations that stay parallel when one key holds a large share of all rows.

A window partitioned by vessel alone sends every report with a factory-default MMSI to one task.
A ``Timeline`` partitions by key *and* time slice, then combines the slices using one summary row
per slice. Results are identical to those of the plain window, regardless of the slice boundaries.
For large tables, the partition count scales with the input size to keep each task's sort small.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import IntegralType

from seatrack.functions.clock import (
    HOUR_S,
    seconds_between,
    add_seconds,
    time_slot,
    time_slots,
)
from seatrack.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    over,
)
from seatrack.operators.rows import first_per
from seatrack.sources.scratch import (
    SMALL_SOURCE_BYTES,
    largest_source_bytes,
    materialize,
    get_max_source_bytes,
    stored,
)

# Skew detection samples at a rate that yields about this many rows from a slice of the maximum allowed size.
_SAMPLED_ROWS_PER_SLICE = 50
# Spacing between slice IDs, which reserves IDs for the sub-slices of a skewed slice.
_MAX_PARTS = 2**20
# Target on-disk bytes per task; sorting them takes several times as much memory.
_SOURCE_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``: a timestamp, then tie-breakers.

    Keys and the timestamp must not be null. A slice spans ``slice_s`` and is split further if a key has
    more than ``max_slice_rows`` in it; pass None if the data rules out such skew. Skew handling that needs an
    extra pass is skipped if no source is larger than ``small_source_bytes``, which one task can sort.
    Inputs that are read more than once are materialized first, unless ``from_tables`` marks them as table scans.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_s: int = HOUR_S
    max_slice_rows: int | None = 2_000_000
    small_source_bytes: int = SMALL_SOURCE_BYTES
    from_tables: bool = False

    def sliced(
        self,
        df: DataFrame,
        reduce_skewed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add ``_slice``, a slice ID that is non-decreasing in each key's sort order.

        Skewed slices are passed through ``reduce_skewed``, if given, and then range-partitioned evenly
        by the sort order, even if they consist of duplicates of a single report.
        """
        df = df.selectExpr(
            "*", f"{time_slot(self.order[0], self.slice_s)} * {_MAX_PARTS} AS _slice"
        )
        if self.max_slice_rows is None or self._fits_one_task(df):
            return df

        df = self._stored(df)
        sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / self.max_slice_rows)
        skewed_slices = materialize(
            df.sample(sample_fraction, seed=0)
            .groupBy(*self._slice_key)
            .agg(
                *exprs(f"count(*) / {sample_fraction * self.max_slice_rows}D AS _load")
            )
            .filter("_load > 1")
        )
        (total_load,) = skewed_slices.selectExpr("sum(_load)").first()
        if total_load is None:
            return df

        # The skewed slices are materialized, so Spark decides whether to broadcast them from their actual size.
        skewed_df, unskewed_df = (
            df.join(skewed_slices, self._slice_key, how)
            for how in ("left_semi", "left_anti")
        )
        if reduce_skewed:
            skewed_df = materialize(reduce_skewed(skewed_df))
        # Row IDs are deterministic for a materialized table, and let identical rows be split across partitions.
        partitioned_df = skewed_df.repartitionByRange(
            min(2 * math.ceil(total_load), _MAX_PARTS),
            *self.keys,
            *self.order,
            monotonically_increasing_id(),
        )
        # Materialize, because the range boundaries are sampled and must be the same for every consumer.
        split_df = materialize(
            partitioned_df.withColumn("_slice", expr("_slice + spark_partition_id()"))
        )
        return unskewed_df.unionByName(split_df).select(df.columns)

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], one_per_instant: bool = False
    ) -> DataFrame:
        """Add ``prev_<column>`` from the previous row, regardless of the time gap.

        With ``one_per_instant``, deduplicate by key and timestamp beforehand, keeping the first row.
        """
        return self._with_neighbour(
            df, "lag", {f"prev_{column}": column for column in columns}, one_per_instant
        )

    def with_recent(
        self, df: DataFrame, columns: Sequence[str], within_s: int
    ) -> DataFrame:
        """Add ``prev_<column>`` from the previous row if it is at most ``within_s`` older, else null.

        Rows in a slice's lookback period are replicated into it, so the input is read once and not materialized.
        Skewed slices are not split, so use this only where slice sizes are bounded, as they are for tracks.
        """
        ts = self.order[0]
        window = over(self._slice_key, self.order)
        is_recent = f"{seconds_between(f'lag({ts}) {window}', ts)} <= {within_s}"
        return (
            df.selectExpr(
                "*",
                f"explode({time_slots(ts, add_seconds(ts, within_s), self.slice_s)}) AS _slice",
            )
            .selectExpr(
                "*",
                *(
                    f"IF({is_recent}, lag({name}) {window}, NULL) AS prev_{name}"
                    for name in columns
                ),
            )
            .filter(f"_slice = {time_slot(ts, self.slice_s)}")
            .drop("_slice")
        )

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next_<column>`` from the next row."""
        return self._with_neighbour(
            df, "lead", {f"next_{column}": column for column in columns}
        )

    def with_running_sum(self, df: DataFrame, **values: str) -> DataFrame:
        """Add the running sum of each named expression, including the current row. Values must not be null."""
        return self._with_running(df, values, "sum", "{own} + coalesce({earlier}, 0)")

    def with_running_max(self, df: DataFrame, **values: str) -> DataFrame:
        """Add the running maximum of each named expression, including the current row. Nulls are ignored."""
        return self._with_running(df, values, "max", "greatest({own}, {earlier})")

    def numbered(
        self, df: DataFrame, number_col: str, total: str | None = None
    ) -> DataFrame:
        """Add a 1-based row number per key as ``number_col`` and, optionally, the key's row count as ``total``."""
        if self._fits_one_task(df):
            total_exprs = (
                [f"count(*) {over(self.keys, self.order, UNBOUNDED_FRAME)} AS {total}"]
                if total
                else []
            )
            return df.selectExpr(
                "*",
                f"row_number() {over(self.keys, self.order)} AS {number_col}",
                *total_exprs,
            )

        df = self.with_running_sum(df, _count="1").selectExpr(
            *df.columns, f"int(_count) AS {number_col}"
        )
        if total:
            totals = materialize(
                df.groupBy(*self.keys).agg(*exprs(f"count(*) AS {total}"))
            )
            df = df.join(totals, list(self.keys)).select(*df.columns, total)
        return df

    def runs(
        self,
        df: DataFrame,
        run_condition: str,
        step_sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Sessionize the input: return one row per maximal run whose consecutive rows satisfy ``run_condition``.

        ``run_condition`` and ``step_sums`` are expressions over two consecutive rows, exposed as the structs
        ``earlier`` and ``later``; ``maxima`` are expressions over single rows. The output has the keys, the structs
        ``first`` and ``last``, ``n_rows`` and the named aggregates.
        """
        step_sums, maxima = step_sums or {}, maxima or {}
        partial_runs = self._pieces(df, run_condition, step_sums, maxima)
        # Only a slice's first and last runs can cross its boundaries, so group them in a null slice for merging.
        regrouped = partial_runs.withColumn(
            "_slice", expr("IF(_opens OR _closes, NULL, _slice)")
        )
        merged_runs = self._join_pieces(
            self._spread(regrouped.drop("_closes")), run_condition, step_sums, maxima
        )
        return merged_runs.drop("_slice", "_opens", "_closes")

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, "_slice"]

    def _stored(self, df: DataFrame) -> DataFrame:
        return df if self.from_tables else stored(df)

    def _fits_one_task(self, df: DataFrame) -> bool:
        return largest_source_bytes(df) <= self.small_source_bytes

    def _spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice into more tasks once the input per core exceeds the target task size.

        Adaptive query execution only coalesces a window's partitions; it never splits an oversized one.
        """
        cores = sliced.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(
            get_max_source_bytes(sliced) / (cores * _SOURCE_BYTES_PER_TASK)
        )
        return (
            sliced.repartition(waves * cores, *self._slice_key) if waves > 1 else sliced
        )

    def _first_per_instant(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        ts = self.order[0]
        flagged = df.selectExpr(
            "*", f"lag({ts}) {over(keys, self.order)} <=> {ts} AS _repeats"
        )
        return flagged.filter("NOT _repeats").drop("_repeats")

    def _with_neighbour(
        self,
        df: DataFrame,
        offset_fn: str,
        aliases: Mapping[str, str],
        one_per_instant: bool = False,
    ) -> DataFrame:
        """Apply lag or lead, shuffling and sorting the rows once. Cross-slice values come from a partial aggregate."""

        def with_offset_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            window = over(keys, self.order)
            return (
                self._first_per_instant(df, keys) if one_per_instant else df
            ).selectExpr(
                "*",
                *(
                    f"{offset_fn}({column}) {window} AS {name}"
                    for name, column in aliases.items()
                ),
                f"{offset_fn}(false, 1, true) {window} AS _looks_out",
            )

        if self._fits_one_task(df):
            return with_offset_columns(df, self.keys).drop("_looks_out")

        dedupe = (
            partial(first_per, keys=[*self.keys, self.order[0]], order=self.order)
            if one_per_instant
            else None
        )
        sliced = self.sliced(self._stored(df), dedupe)
        sort_key = self._place(df, ties_reversed=one_per_instant)
        candidates = (
            self._first_per_instant(sliced, self._slice_key)
            if one_per_instant and not sort_key
            else sliced
        )
        agg_fn = "max_by" if offset_fn == "lag" else "min_by"
        sort_key = sort_key or f"struct({', '.join(self.order)})"
        boundary_df = (
            candidates.selectExpr("*", f"{sort_key} AS _place")
            .groupBy(*self._slice_key)
            .agg(
                *exprs(
                    *(
                        f"{agg_fn}({column}, _place) AS {name}"
                        for name, column in aliases.items()
                    )
                )
            )
            .selectExpr(
                *self._slice_key,
                *(
                    f"{offset_fn}({n}) {over(self.keys, ['_slice'])} AS _{n}"
                    for n in aliases
                ),
            )
        )
        # The window output is already sorted by slice, as the sort-merge join requires.
        joined = with_offset_columns(self._spread(sliced), self._slice_key).join(
            boundary_df.hint("merge"), self._slice_key
        )
        return joined.selectExpr(
            *df.columns,
            *(f"IF(_looks_out, _{name}, {name}) AS {name}" for name in aliases),
        )

    def _place(self, df: DataFrame, ties_reversed: bool) -> str | None:
        """Encode the order as one numeric sort key, if possible. Unlike a struct, it avoids a sort-based aggregate."""
        ts, *tie_breakers = self.order
        if not tie_breakers:
            return f"unix_micros({ts})"
        if len(tie_breakers) > 1 or not isinstance(
            df.schema[tie_breakers[0]].dataType, IntegralType
        ):
            return None
        tie_breaker = f"coalesce({tie_breakers[0]}, -{2**63 + 1}BD)"
        return f"CAST(unix_micros({ts}) AS DECIMAL(18)) * {2**65}BD {'-' if ties_reversed else '+'} {tie_breaker}"

    def _with_running(
        self, df: DataFrame, values: Mapping[str, str], agg_fn: str, merge_template: str
    ) -> DataFrame:
        sliced = self.sliced(self._stored(df))
        preceding_window = over(self.keys, ["_slice"], PRECEDING_FRAME)
        running_window = over(self._slice_key, self.order, CUMULATIVE_FRAME)
        prefix_df = (
            sliced.groupBy(*self._slice_key)
            .agg(
                *exprs(
                    *(f"{agg_fn}({value}) AS {name}" for name, value in values.items())
                )
            )
            .selectExpr(
                *self._slice_key,
                *(f"{agg_fn}({name}) {preceding_window} AS _{name}" for name in values),
            )
        )
        running_exprs = (
            merge_template.format(
                own=f"{agg_fn}({value}) {running_window}", earlier=f"_{name}"
            )
            + f" AS {name}"
            for name, value in values.items()
        )
        return (
            self._spread(sliced)
            .join(prefix_df.hint("merge"), self._slice_key)
            .selectExpr(*df.columns, *running_exprs)
        )

    def _pieces(
        self,
        df: DataFrame,
        run_condition: str,
        step_sums: Mapping[str, str],
        maxima: Mapping[str, str],
    ) -> DataFrame:
        """Compute the partial runs within each slice, sorting the rows once and building endpoints only per run.

        Endpoints are aggregated column by column, since aggregating structs would trigger another sort.
        """
        columns = [
            *self.order,
            *(
                column
                for column in df.columns
                if column not in (*self.keys, *self.order)
            ),
        ]
        row_struct = f"struct({', '.join(columns)})"
        window = over(self._slice_key, self.order)

        def build_endpoint(agg_fn: str) -> str:
            return f"struct({', '.join(f'{agg_fn}({column}, _row_no) AS {column}' for column in columns)})"

        return (
            self._spread(self.sliced(df).repartition(*self._slice_key))
            .selectExpr(
                "*",
                f"struct({', '.join(f'lag({column}) {window} AS {column}' for column in columns)}) AS earlier",
                f"row_number() {window} AS _row_no",
                f"lead(false, 1, true) {window} AS _closes",
            )
            .selectExpr("*", f"{row_struct} AS later")
            .selectExpr(
                "*", f"_row_no > 1 AND coalesce({run_condition}, false) AS _joins"
            )
            .selectExpr(
                "*",
                f"sum(int(NOT _joins)) {over(self._slice_key, self.order, CUMULATIVE_FRAME)} AS _run",
            )
            .groupBy(*self._slice_key, "_run")
            .agg(
                *exprs(
                    f"{build_endpoint('min_by')} AS first",
                    f"{build_endpoint('max_by')} AS last",
                    "count(*) AS n_rows",
                    "min(_row_no) = 1 AS _opens",
                    "bool_or(_closes) AS _closes",
                    *(
                        f"sum(IF(_joins, {step}, 0D)) AS {name}"
                        for name, step in step_sums.items()
                    ),
                    *(f"max({value}) AS {name}" for name, value in maxima.items()),
                )
            )
            .drop("_run")
        )

    def _join_pieces(
        self,
        partial_runs: DataFrame,
        run_condition: str,
        step_sums: Mapping[str, str],
        maxima: Mapping[str, str],
    ) -> DataFrame:
        """Merge adjacent partial runs within each slice; only a run flagged ``_opens`` can extend the previous one."""
        window = over(self._slice_key, ["first"])
        return (
            partial_runs.selectExpr(
                "*",
                f"lag(last) {window} AS earlier",
                "first AS later",
                f"lead(false, 1, true) {window} AS _closes",
            )
            .selectExpr(
                "*",
                f"_opens AND earlier IS NOT NULL AND coalesce({run_condition}, false) AS _joins",
            )
            .selectExpr(
                "*",
                f"sum(int(NOT _joins)) {over(self._slice_key, ['first'], CUMULATIVE_FRAME)} AS _run",
            )
            .groupBy(*self._slice_key, "_run")
            .agg(
                *exprs(
                    "min(first) AS first",
                    "max(last) AS last",
                    "sum(n_rows) AS n_rows",
                    "bool_or(earlier IS NULL) AS _opens",
                    "bool_or(_closes) AS _closes",
                    *(
                        f"sum({name} + IF(_joins, {step}, 0)) AS {name}"
                        for name, step in step_sums.items()
                    ),
                    *(f"max({name}) AS {name}" for name in maxima),
                )
            )
            .drop("_run")
        )
