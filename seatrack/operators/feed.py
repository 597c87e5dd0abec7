"""Data quality metrics for the raw feed, by arrival date."""

from pyspark.sql import DataFrame

from seatrack.functions.clock import add_seconds, utc_date
from seatrack.functions.sql import exprs
from seatrack.operators.filters import HAS_POSITION

# A report is on time if it arrives between zero and this many seconds after its event time.
MAX_DELAY_S = 600
IS_FROM_FUTURE = "received_at < ts"
IS_LATE = f"received_at > {add_seconds('ts', MAX_DELAY_S)}"

_ARRIVAL_DATE = f"{utc_date('received_at')} AS arrival_date"
_FAULT_CONDITIONS = {
    "n_bad_time": "ts IS NULL",
    "n_bad_mmsi": "mmsi IS NULL",
    "n_no_speed": "sog IS NULL",
    "n_bad_position": f"{HAS_POSITION} IS NOT TRUE",
    "n_late": IS_LATE,
    "n_future": IS_FROM_FUTURE,
}


def compute_daily_quality(reports: DataFrame) -> DataFrame:
    """Count invalid, late, future-dated and duplicate reports, and distinct transmitters, per arrival date.

    Duplicates are counted without a ranking window, as a day's reports with a non-null (mmsi, ts) key
    minus the keys first received that day. Partial aggregation therefore collapses any number of
    duplicates before the shuffle. Both counts come from a single scan of ``reports``.
    """
    has_key = "mmsi IS NOT NULL AND ts IS NOT NULL"
    metric_conditions = {
        "n_reports": "true",
        **_FAULT_CONDITIONS,
        "n_identifiable": has_key,
    }
    flagged_reports = reports.selectExpr(
        "mmsi",
        "ts",
        _ARRIVAL_DATE,
        "arrival_date AS day",
        *(f"{condition} AS {name}" for name, condition in metric_conditions.items()),
    )
    grouped_counts = flagged_reports.groupingSets(
        [("mmsi", "day"), ("mmsi", "ts")], "mmsi", "day", "ts"
    ).agg(
        *exprs(
            "grouping(day) = 0 AS is_day",
            "min(arrival_date) AS arrival_date",
            *(f"count_if({name}) AS {name}" for name in metric_conditions),
        )
    )
    return grouped_counts.groupBy("arrival_date").agg(
        *exprs(
            *(
                f"sum({name}) FILTER (WHERE is_day) AS {name}"
                for name in ("n_reports", *_FAULT_CONDITIONS)
            ),
            f"sum(n_identifiable) FILTER (WHERE is_day) - count_if(NOT is_day AND {has_key}) AS n_repeats",
            "count(mmsi) FILTER (WHERE is_day) AS n_transmitters",
        )
    )


def find_flooding_transmitters(
    reports: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return the MMSIs that sent at least ``min_percent`` of a day's reports, with ``n_reports`` and ``n_day``.

    Partial aggregation reduces the shuffle to vessels times days, so exact counts are used instead of a sketch.
    """
    transmitter_counts = (
        reports.filter("mmsi IS NOT NULL AND received_at IS NOT NULL")
        .groupBy(*exprs(_ARRIVAL_DATE), "mmsi")
        .agg(*exprs("count(*) AS n_reports"))
    )
    daily_totals = transmitter_counts.groupBy("arrival_date").agg(
        *exprs("sum(n_reports) AS n_day")
    )
    return transmitter_counts.join(daily_totals, "arrival_date").filter(
        f"100 * n_reports >= {min_percent} * n_day"
    )
