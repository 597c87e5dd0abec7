"""Vessel identity: names and self-reported attributes."""

from pyspark.sql import DataFrame

from seatrack.functions.clock import DAY_S
from seatrack.functions.names import (
    display_name,
    null_if_placeholder,
    clean_vessel_name,
)
from seatrack.functions.parsing import parse_long
from seatrack.functions.sql import exprs, literal, literals
from seatrack.operators.pairs import VESSEL_PAIR, find_close_pairs, explode_by_vessel
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.operators.timeline import Timeline

# Placeholder values sent by vessels that declare no ship type.
TYPE_PLACEHOLDERS = ("", "undefined")
# MMSI ranges reserved for non-ship transmitters, keyed by the mobile type they declare.
NON_SHIP_MMSI_RANGES = {
    "base station": (2_000_000, 7_999_999),
    "sar airborne": (111_000_000, 111_999_999),
    "aton": (990_000_000, 999_999_999),
}


def resolve_display_names(reports: DataFrame) -> DataFrame:
    """Return each transmitter's latest valid name (or its MMSI), with counts of distinct names and unnamed reports.

    Reports are pre-aggregated by MMSI and raw name, so name cleaning runs only once per spelling.
    """
    return (
        reports.filter("mmsi IS NOT NULL")
        .groupBy("mmsi", "name")
        .agg(*exprs("max(struct(ts, record_id)) AS latest", "count(*) AS n_reports"))
        .selectExpr("* EXCEPT (name)", f"{clean_vessel_name('name')} AS name")
        .groupBy("mmsi")
        .agg(
            *exprs(
                "max_by(name, latest) FILTER (WHERE name IS NOT NULL) AS name",
                "count(DISTINCT name) AS n_names",
                "sum(IF(name IS NULL, n_reports, 0)) AS n_unnamed",
            )
        )
        .selectExpr(
            "mmsi",
            f"{display_name('name', 'mmsi')} AS display_name",
            "n_names",
            "n_unnamed",
        )
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse ``mmsi`` as a number and keep the static messages that have both an MMSI and a ``sent_at``."""
    return (
        with_columns_no_pushdown(messages, sender=parse_long("mmsi"))
        .filter("sender IS NOT NULL AND sent_at IS NOT NULL")
        .selectExpr("sender AS mmsi", "* EXCEPT (mmsi, sender)")
    )


def get_declared_types(messages: DataFrame) -> DataFrame:
    """Return the static messages that declare a ship type, normalized to lower case."""
    ship_type = null_if_placeholder("lower(trim(ship_type))", TYPE_PLACEHOLDERS)
    return (
        filter_valid_messages(messages)
        .selectExpr("mmsi", "sent_at", "message_id", f"{ship_type} AS ship_type")
        .filter("ship_type IS NOT NULL")
    )


def build_name_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's declared names. The current version has a null ``valid_to``."""
    declared_names = (
        filter_valid_messages(messages)
        .selectExpr(
            "mmsi",
            "sent_at",
            "~message_id AS age",
            f"{null_if_placeholder('trim(ship_name)')} AS ship_name",
        )
        .filter("ship_name IS NOT NULL")
    )
    changes = (
        Timeline(("mmsi",), ("sent_at", "age"), DAY_S)
        .with_previous(declared_names, ("ship_name",), one_per_instant=True)
        .filter("ship_name IS DISTINCT FROM prev_ship_name")
        .select("mmsi", "sent_at", "ship_name")
    )
    timeline = Timeline(("mmsi",), ("sent_at",), DAY_S)
    return timeline.numbered(
        timeline.with_next(changes, ("sent_at",)), "version_no"
    ).selectExpr(
        "mmsi",
        "version_no",
        "ship_name",
        "sent_at AS valid_from",
        "next_sent_at AS valid_to",
    )


def find_non_ship_transmitters(reports: DataFrame) -> DataFrame:
    """Find non-ship transmitters by MMSI range (``number_kind``) or by any reported type (``declared_kind``).

    If several kinds are declared, the most frequent is used, with ties broken alphabetically.
    """
    mmsi_range_cases = (
        f"WHEN mmsi BETWEEN {low} AND {high} THEN {literal(kind)}"
        for kind, (low, high) in NON_SHIP_MMSI_RANGES.items()
    )
    kinds = sorted(NON_SHIP_MMSI_RANGES)
    kind_counts = ", ".join(
        f"count_if(lower(trim(mobile_type)) = {literal(kind)})" for kind in kinds
    )
    most_frequent_kind = f"elt(int(array_position(votes, nullif(array_max(votes), 0))), {literals(kinds)})"
    return (
        reports.filter("mmsi IS NOT NULL")
        .groupBy("mmsi")
        .agg(*exprs("count(*) AS n_reports", f"array({kind_counts}) AS votes"))
        .selectExpr(
            "mmsi",
            f"CASE {' '.join(mmsi_range_cases)} END",
            most_frequent_kind,
            "n_reports",
        )
        .toDF("mmsi", "number_kind", "declared_kind", "n_reports")
        .filter("coalesce(number_kind, declared_kind) IS NOT NULL")
    )


def with_search_stats(transmitters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add each transmitter's counts of cleaned ``fixes``, close pairs and partners, and its minimum pair distance."""
    fix_counts = fixes.groupBy("mmsi").agg(*exprs("count(*) AS n_clean"))
    pair_stats = (
        find_close_pairs(fixes)
        .groupBy(*VESSEL_PAIR)
        .agg(*exprs("count(*) AS n_pairs", "min(distance_m) AS closest_m"))
    )
    vessel_stats = (
        explode_by_vessel(pair_stats)
        .groupBy("mmsi")
        .agg(
            *exprs(
                "sum(n_pairs) AS n_pairs",
                "count(*) AS n_partners",
                "min(closest_m) AS closest_m",
            )
        )
    )
    joined = transmitters.join(fix_counts, "mmsi", "left").join(
        vessel_stats, "mmsi", "left"
    )
    return joined.fillna(0, ["n_clean", "n_pairs", "n_partners"])
