"""Find vessels with similar daily tracks, such as tows and convoys."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import DAY_S, time_slot, utc_date
from seatrack.functions.sql import exprs, literal
from seatrack.sources.scratch import materialize

_HASHES_PER_BAND = 3
# Target rows per salt value (``lane``) when salting a skewed LSH bucket or a large fleet.
_LANE_ROWS = 500


def find_companions(
    tracks: DataFrame,
    min_similarity: float = 0.5,
    min_cells: int = 5,
    slot_s: int = 600,
    cell_deg: float = 0.01,
    n_bands: int = 48,
) -> DataFrame:
    """Return vessel pairs per day whose space-time cell sets have a Jaccard similarity of at least ``min_similarity``.

    A self-join on shared cells would be quadratic in a harbour's traffic. Instead, MinHash
    locality-sensitive hashing (LSH) generates candidate pairs, which are then scored exactly. A pair
    with similarity s is missed with probability (1 - s ** 3) ** ``n_bands``: 0.2% at s = 0.5 by
    default, and zero for identical sets. A set has at most one cell per second of the day.

    Vessels with identical sets, such as those moored side by side, are deduplicated into one
    ``fleet`` for the search. Each candidate pair of fleets is emitted once, by its first matching band.
    """
    # Encode each cell as an integer that is unique within its day, so the sets are cheap to hash and intersect.
    base = int(360 / cell_deg) + 3
    slot_of_day = f"pmod({time_slot('ts', slot_s)}, {DAY_S})"
    cell_id = f"({slot_of_day} * {base} + {geo.grid_cell_index('lat', cell_deg)}) * {base} + {geo.grid_cell_index('lon', cell_deg)}"
    cell_sets = materialize(
        tracks.groupBy("mmsi", *exprs(f"{utc_date('ts')} AS fix_date"))
        .agg(*exprs(f"sort_array(collect_set({cell_id})) AS cells"))
        .filter(f"size(cells) >= {min_cells}")
        .selectExpr("*", "unhex(md5(concat(fix_date, string(cells)))) AS fleet")
    )
    fleets = materialize(
        cell_sets.groupBy("fleet", "fix_date", "cells")
        .agg(*exprs("count(*) AS n_vessels"))
        .selectExpr(
            "*", "size(cells) AS size", f"n_vessels DIV {_LANE_ROWS} + 1 AS lanes"
        )
    )
    threshold = literal(min_similarity)
    self_pairs = fleets.filter("n_vessels > 1").selectExpr(
        "fleet AS fleet_a", "fleet AS fleet_b"
    )
    similar_pairs = materialize(
        _find_candidate_pairs(fleets, n_bands, threshold)
        .unionByName(self_pairs)
        .join(_select_with_suffix(fleets, "a", "fleet", "cells", "size"), "fleet_a")
        .join(
            _select_with_suffix(fleets, "b", "fleet", "cells", "size", "lanes"),
            "fleet_b",
        )
        .selectExpr("*", "bigint(size(array_intersect(cells_a, cells_b))) AS n_shared")
        .selectExpr(
            "* EXCEPT (cells_a, cells_b)",
            "n_shared / (size_a + size_b - n_shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}")
    )
    vessels = cell_sets.drop("cells").join(fleets.select("fleet", "lanes"), "fleet")
    return (
        similar_pairs.join(
            _select_with_suffix(cell_sets, "a", "fleet", "mmsi", "fix_date"), "fleet_a"
        )
        .selectExpr("*", "explode(sequence(0, lanes_b - 1)) AS lane_b")
        .join(
            _select_with_suffix(
                _add_salt(vessels, "mmsi"), "b", "fleet", "lane", "mmsi"
            ).hint("merge"),
            ["fleet_b", "lane_b"],
        )
        .filter("fleet_a != fleet_b OR mmsi_a < mmsi_b")
        .selectExpr(
            "fix_date_a",
            "least(mmsi_a, mmsi_b)",
            "greatest(mmsi_a, mmsi_b)",
            "n_shared",
            "similarity",
        )
        .toDF("fix_date", "mmsi_a", "mmsi_b", "n_shared", "similarity")
    )


def _find_candidate_pairs(fleets: DataFrame, n_bands: int, threshold: str) -> DataFrame:
    """Return distinct same-day fleet pairs that share an LSH bucket and whose set size ratio meets ``threshold``."""
    minhashes = ", ".join(
        f"array_min(transform(cells, cell -> xxhash64(cell, band, {seed})))"
        for seed in range(_HASHES_PER_BAND)
    )
    signature_expr = (
        f"transform(sequence(1, {n_bands}), band -> hash({minhashes})) AS signature"
    )
    signatures = materialize(
        fleets.selectExpr(
            "monotonically_increasing_id() AS fleet_no",
            "fleet",
            "fix_date",
            "size",
            signature_expr,
        )
    )
    # Most buckets hold a single fleet. Prune them using only their keys, before joining the full signatures.
    bucket_columns = ["fix_date", "band", "key"]
    band_keys = signatures.selectExpr(
        "fleet_no", "fix_date", "posexplode(signature) AS (band, key)"
    )
    shared_buckets = materialize(
        band_keys.groupBy(*bucket_columns).count().filter("count > 1")
    )
    bucket_entries = materialize(
        band_keys.join(shared_buckets, bucket_columns)
        .join(signatures.drop("fix_date"), "fleet_no")
        .selectExpr(
            *bucket_columns,
            "fleet",
            "size",
            "slice(signature, 1, band) AS earlier",
            "count",
        )
    ).selectExpr("*", f"count DIV {_LANE_ROWS} + 1 AS lanes")
    replicated_entries = bucket_entries.selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    left, right = (
        df.selectExpr(
            *bucket_columns,
            "lane",
            *(
                f"{column} AS {column}_{suffix}"
                for column in ("fleet", "size", "earlier")
            ),
        )
        for suffix, df in [
            ("a", replicated_entries),
            ("b", _add_salt(bucket_entries, "fleet")),
        ]
    )
    return (
        left.join(right.hint("merge"), [*bucket_columns, "lane"])
        .filter(
            f"fleet_a < fleet_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}"
        )
        .filter(
            "NOT array_contains(zip_with(earlier_a, earlier_b, (a, b) -> a = b), true)"
        )
        .select("fleet_a", "fleet_b")
    )


def _add_salt(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr("*", f"pmod(xxhash64({key}), lanes) AS lane")


def _select_with_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.selectExpr(*(f"{column} AS {column}_{suffix}" for column in columns))
