"""Exact spatiotemporal proximity join that works anywhere on the globe.

Space is bucketed into latitude bands, each split into as many cells as fit around the globe, and
time into slots, all sized from the search limits. Each indexed row is assigned to its own cell. Each
probe row is replicated to every cell its search window overlaps (two to four on average), so two
nearby rows match exactly once in a plain equi-join. The grid affects performance, never the result.

The cost of a cell is quadratic in its row count, so the input is sampled first. Sparse data gets
larger cells, which reduces replication. Hot cells are salted into shards. The most frequent sender
in a hot cell gets dedicated shards that its own probe rows skip, so a transmitter that floods one
location is not compared with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import seconds_between, add_seconds, time_slot, time_slots
from seatrack.functions.sql import Sql, all_of, exprs, literal
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.settings import SearchSettings
from seatrack.sources.scratch import materialize

RowReducer = Callable[[DataFrame], DataFrame]

# Cell size as a multiple of the search limits: larger cells mean fewer replicated rows to shuffle but
# more candidates to filter. A small radius allows a larger multiple, up to the default cell size.
_LEAST_CELL_PER_REACH = 3
_MOST_CELL_PER_REACH = 16
_DEFAULT_CELL_DEG = 0.002
_SLOT_TO_TOLERANCE_RATIO = 2
_MIN_SLOT_S = 30

# Skew is estimated from a sample in which a full shard contributes this many rows.
_SAMPLED_ROWS_PER_SHARD = 20
# Cells are doubled on every axis if an average row would still share its cell with at most this many rows.
_SPARSE_OCCUPANCY_THRESHOLD = 100
# Fixed cells narrower than this fraction of the search radius are still grouped into blocks to bound replication.
_MIN_BLOCK_TO_RADIUS_RATIO = 0.25


@dataclass(frozen=True)
class GridLayout:
    """Data-dependent grid tuning: the cell scale factor and the shard counts of hot cells."""

    enlargement: int = 1
    crowded: DataFrame | None = None


@dataclass(frozen=True)
class Grid:
    """Proximity join for rows of different senders that are ``min_m`` to ``max_m`` and at most ``max_s`` apart.

    Rows need a ``ts`` and a valid ``lat`` and ``lon``. The ``by`` columns act as additional join
    keys, and a limit may be an expression that is constant within each ``by`` group. The output has
    both sides' columns with the suffixes ``_a`` and ``_b``, plus ``distance_m`` and ``time_diff_s``.

    ``merge_copies`` deduplicates repeated reports, keeping those the caller needs. It requires a
    shuffle, so it is only applied to rows in hot cells.

    With ``cell_deg``, a row is only compared with rows in the map cells of that size that its search
    window overlaps. These cells are shuffled in blocks, so a finer size adds no replication. Blocks,
    like the cells used without ``cell_deg``, are sized from the limits and the data density. With
    ``fixed_cells``, ``cell_deg`` is instead the height of the join cells regardless of density, and
    all rows in a cell are compared.
    """

    max_m: float | Sql
    max_s: int | Sql
    min_m: float | Sql = 0.0
    by: Sequence[str] = ()
    sender: str = "mmsi"
    merge_copies: RowReducer | None = None
    shard_rows: int = 2_000
    layout: GridLayout | None = None
    cell_deg: float | None = None
    fixed_cells: bool = False

    @classmethod
    def of(cls, settings: SearchSettings, **options) -> Grid:
        """Create a grid from the distance range, time tolerance and cell size in ``settings``."""
        limits = (
            settings.max_distance_m,
            settings.time_tolerance_s,
            settings.min_distance_m,
        )
        return cls(*limits, cell_deg=settings.cell_deg, **options)

    def pairs(self, fixes: DataFrame, involving: str | None = None) -> DataFrame:
        """Return each pair of nearby fixes once, with the lower sender as side a. Reads ``fixes`` several times.

        ``involving`` names a boolean column that must be true for at least one fix in each pair.
        """
        matches = self.within_distance(self.within_box(self.meetings(fixes, involving)))
        ordered_exprs = [
            f"IF({self._in_order}, {column}_{side}, {column}_{other_side}) AS {column}_{side}"
            for column in fixes.columns
            if column not in self.by
            for side, other_side in ("ab", "ba")
        ]
        return matches.selectExpr(*self.by, *ordered_exprs, "distance_m", "time_diff_s")

    def neighbours(
        self, query_points: DataFrame, fixes: DataFrame, only_later: bool = False
    ) -> DataFrame:
        """Join each query point (side a) to every nearby fix (side b). Reads ``fixes`` several times.

        The sender column is optional for query points; if present, same-sender matches are excluded.
        With ``only_later``, only fixes strictly after the query point's timestamp match.
        """
        grid, fixes = self.fitted_to(fixes)
        candidates = grid._join(query_points, fixes, look_back=not only_later)
        return self.within_distance(
            self.within_box(
                candidates.filter("ts_a < ts_b") if only_later else candidates
            )
        )

    def visits(self, fixes: DataFrame) -> DataFrame:
        """Return one row per fix and cell (``slot``, ``band``, ``sector``) that it probes for later fixes."""
        grid, fixes = self.fitted_to(fixes)
        return grid._in_touched_cells(fixes, look_back=False).selectExpr(
            *fixes.columns,
            "_slot AS slot",
            "_band AS band",
            "pmod(_sector, _around) AS sector",
        )

    def meetings(self, fixes: DataFrame, involving: str | None = None) -> DataFrame:
        """Generate each candidate pair at most once, with the probe row as side a (stage 1 of ``pairs``)."""
        grid, fixes = self.fitted_to(fixes)
        if involving:
            return grid._join(fixes.filter(involving), fixes).filter(
                f"NOT {involving}_b OR {self._in_order}"
            )
        probe_is_first = f"ts_a < ts_b OR (ts_a = ts_b AND {self._in_order})"
        return grid._join(fixes, fixes, look_back=False).filter(probe_is_first)

    def within_box(self, candidates: DataFrame) -> DataFrame:
        """Filter by time and bounding box (stage 2). Needs no trigonometry, and Spark pushes it into the join."""
        in_box = all_of(
            f"abs(unix_micros(ts_a) - unix_micros(ts_b)) <= {literal(self.max_s)} * 1000000L",
            f"abs(lat_a - lat_b) <= {self._lat_reach}",
            f"{geo.angle_between('lon_a', 'lon_b')} <= _lon_reach",
        )
        return candidates.filter(in_box).drop("_lon_reach")

    def within_distance(self, candidates: DataFrame) -> DataFrame:
        """Filter by exact distance (stage 3)."""
        return (
            with_columns_no_pushdown(
                candidates,
                distance_m=geo.distance_m("lat_a", "lon_a", "lat_b", "lon_b"),
            )
            .filter(
                f"distance_m >= {literal(self.min_m)} AND distance_m <= {literal(self.max_m)}"
            )
            .selectExpr("*", f"abs({seconds_between('ts_a', 'ts_b')}) AS time_diff_s")
        )

    def fitted_to(self, fixes: DataFrame) -> tuple[Grid, DataFrame]:
        """Return this grid with a ``layout`` tuned to the fixes (unless already set), and the fixes to join."""
        if self.layout:
            return self, fixes
        coarse_grid = replace(
            self, layout=GridLayout(enlargement=1 if self.fixed_cells else 2)
        )
        cell_counts = coarse_grid._sample(fixes).groupBy("_cell").count()
        has_hot_cells, is_dense = cell_counts.selectExpr(
            f"max(count) > {2 * _SAMPLED_ROWS_PER_SHARD}",
            f"sum(count * (count - 1D)) / sum(count) > {literal(_SPARSE_OCCUPANCY_THRESHOLD * self._sample_share)}",
        ).first()
        if not has_hot_cells:
            return (
                replace(self, layout=GridLayout()) if is_dense else coarse_grid
            ), fixes
        if self.merge_copies:
            indexed = self._in_own_cell(fixes)
            hot_cells = self._shards_of_crowded_cells(fixes)
            hot_fixes, other_fixes = (
                indexed.join(hot_cells, "_cell", how).drop("_cell")
                for how in ("left_semi", "left_anti")
            )
            fixes = other_fixes.unionByName(materialize(self.merge_copies(hot_fixes)))
        return (
            replace(
                self, layout=GridLayout(crowded=self._shards_of_crowded_cells(fixes))
            ),
            fixes,
        )

    def _shards_of_crowded_cells(self, fixes: DataFrame) -> DataFrame:
        hot_cells = (
            self._sample(fixes)
            .groupBy("_cell", self.sender)
            .agg(*exprs(f"count(*) / {_SAMPLED_ROWS_PER_SHARD} AS shards"))
            .groupBy("_cell")
            .agg(
                *exprs(
                    f"max_by({self.sender}, shards) AS _busiest",
                    "ceil(max(shards)) AS _own_shards",
                    "greatest(ceil(sum(shards) - max(shards)), 1) AS _other_shards",
                    "sum(shards) AS shards",
                )
            )
            .filter("shards > 1")
        )
        # Materialize, because both sides of the join must salt the same cells in the same way.
        # The table's measured size determines whether it is broadcast.
        return materialize(hot_cells.drop("shards"))

    def _sample(self, fixes: DataFrame) -> DataFrame:
        return self._in_own_cell(fixes.sample(self._sample_share, seed=0))

    def _join(
        self, query_points: DataFrame, fixes: DataFrame, look_back: bool = True
    ) -> DataFrame:
        probes = self._in_touched_cells(query_points, look_back)
        indexed = self._in_own_cell(fixes)
        join_keys = ["_cell"]
        if self.layout.crowded is not None:
            probes, indexed = self._sharded(probes, indexed, self.layout.crowded)
            join_keys.append("_shard")

        def select_with_suffix(
            df: DataFrame, columns: Sequence[str], suffix: str, *extra_cols: str
        ) -> DataFrame:
            renamed = (
                f"{column} AS {column}_{suffix}"
                for column in columns
                if column not in self.by
            )
            return df.selectExpr(*join_keys, *renamed, *extra_cols)

        # Size estimates ignore probe-side replication, so force a sort-merge join to prevent a broadcast.
        candidates = (
            select_with_suffix(
                probes, query_points.columns, "a", "_lon_reach", *self.by
            )
            .join(
                select_with_suffix(indexed, fixes.columns, "b").hint("merge"), join_keys
            )
            .drop("_cell", "_shard")
        )
        if self.cell_deg and not self.fixed_cells:
            candidates = candidates.filter(self._in_touched_map_cell)
        return (
            candidates.filter(f"{self.sender}_a != {self.sender}_b")
            if self.sender in query_points.columns
            else candidates
        )

    def _sharded(
        self, probes: DataFrame, indexed: DataFrame, hot_cells: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add the ``_shard`` salt: negative for a hot cell's most frequent sender, and 0 outside hot cells."""
        is_top_sender = f"{self.sender} = _busiest"
        row_hash = f"xxhash64({', '.join(indexed.columns)})"
        shard = f"IF({is_top_sender}, -1 - pmod({row_hash}, _own_shards), pmod({row_hash}, _other_shards))"
        first_shard = (
            f"IF({is_top_sender}, 0, -_own_shards)"
            if self.sender in probes.columns
            else "-_own_shards"
        )
        probe_shards = (
            f"sequence(coalesce({first_shard}, 0), coalesce(_other_shards - 1, 0))"
        )
        return (
            probes.join(hot_cells, "_cell", "left").selectExpr(
                "*", f"explode({probe_shards}) AS _shard"
            ),
            indexed.join(hot_cells, "_cell", "left").selectExpr(
                "*", f"coalesce({shard}, 0) AS _shard"
            ),
        )

    def _in_own_cell(self, df: DataFrame) -> DataFrame:
        band = self._band("lat")
        n_sectors = self._cells_around(band)
        cell = self._cell(
            time_slot("ts", self._slot_s),
            band,
            self._sector("lon", n_sectors),
            n_sectors,
        )
        return df.selectExpr("*", f"{cell} AS _cell")

    def _in_touched_cells(self, df: DataFrame, look_back: bool) -> DataFrame:
        max_s = f"greatest({literal(self.max_s)}, 0)"
        south = self._band(f"lat - {self._lat_reach}")
        north = self._band(f"lat + {self._lat_reach}")
        west = self._sector("lon - _lon_reach", "_around")
        east = self._sector("lon + _lon_reach", "_around")
        slots = time_slots(
            add_seconds("ts", f"-{max_s}") if look_back else "ts",
            add_seconds("ts", max_s),
            self._slot_s,
        )
        return (
            with_columns_no_pushdown(
                df, _lon_reach=geo.max_lon_delta("lat", literal(self.max_m))
            )
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr("*", f"{self._cells_around('_band')} AS _around")
            # Near a pole the search window can span all longitudes; cap it so no cell is probed twice.
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + _around - 1))) AS _sector",
            )
            .selectExpr("*", f"explode({slots}) AS _slot")
            .selectExpr(
                "*", f"{self._cell('_slot', '_band', '_sector', '_around')} AS _cell"
            )
        )

    @property
    def _in_touched_map_cell(self) -> str:
        """SQL predicate: side b's ``cell_deg`` cell overlaps side a's search window, unwrapped at the antimeridian."""

        def in_cell_range(origin: str, offset: str, radius: str) -> str:
            other_cell, first_cell, last_cell = (
                geo.grid_cell_index(f"({origin} + {delta})", float(self.cell_deg))
                for delta in (offset, f"-{radius}", radius)
            )
            return f"{other_cell} >= {first_cell} AND {other_cell} <= {last_cell}"

        return all_of(
            in_cell_range("lat_a", "(lat_b - lat_a)", self._lat_reach),
            in_cell_range("lon_a", geo.lon_delta("lon_a", "lon_b"), "_lon_reach"),
        )

    @property
    def _sample_share(self) -> float:
        return min(1.0, _SAMPLED_ROWS_PER_SHARD / self.shard_rows)

    @property
    def _in_order(self) -> str:
        return f"{self.sender}_a < {self.sender}_b"

    @property
    def _lat_reach(self) -> str:
        return geo.max_lat_delta(literal(self.max_m))

    @property
    def _enlargement(self) -> int:
        return self.layout.enlargement if self.layout else 1

    @property
    def _cell_deg(self) -> str:
        min_deg, max_deg = (
            f"{multiple} * {self._lat_reach}"
            for multiple in (_LEAST_CELL_PER_REACH, _MOST_CELL_PER_REACH)
        )
        adaptive_deg = f"({self._enlargement} * greatest({min_deg}, least({max_deg}, {_DEFAULT_CELL_DEG}D)))"
        if not self.cell_deg:
            return adaptive_deg
        configured_deg = literal(float(self.cell_deg))
        block_deg = (
            f"{_MIN_BLOCK_TO_RADIUS_RATIO}D * {self._lat_reach}"
            if self.fixed_cells
            else adaptive_deg
        )
        return f"({configured_deg} * greatest(rint({block_deg} / {configured_deg}), 1))"

    @property
    def _slot_s(self) -> str:
        return f"({self._enlargement} * greatest({_SLOT_TO_TOLERANCE_RATIO}L * {literal(self.max_s)}, {_MIN_SLOT_S}))"

    def _band(self, lat: str) -> str:
        return f"floor(({lat}) / {self._cell_deg})"

    def _cells_around(self, band: str) -> str:
        poleward_edge = f"least((abs({band} + 0.5D) + 0.5D) * {self._cell_deg}, 90D)"
        return f"greatest(floor(360 * cos(radians({poleward_edge})) / {self._cell_deg}), 1)"

    @staticmethod
    def _sector(lon: str, n_sectors: str) -> str:
        return f"floor(({lon} + 180) / 360 * {n_sectors})"

    def _cell(self, slot: str, band: str, sector: str, n_sectors: str) -> str:
        """Hash the group and cell into one join key, which sorts far faster than a composite key. Sectors wrap around."""
        return f"xxhash64({', '.join([*self.by, slot, band])}, pmod({sector}, {n_sectors}))"
