"""Row counts after each search stage, and diagnostics for empty results."""

from pyspark.sql import DataFrame

from seatrack.functions.clock import format_utc_timestamp
from seatrack.functions.sql import literal
from seatrack.operators.filters import (
    RULE_ONLY_COLUMNS,
    violates_any_rule,
    in_period,
    in_study_scope,
)
from seatrack.operators.rows import with_columns_no_pushdown, union_by_name
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

# Per stage: the count column, the display name, and the search outcome if no rows remain.
STAGES = (
    ("n_raw", "raw input", "empty_input"),
    ("n_period", "after time filter", "empty_period"),
    ("n_area", "after geographic filter", "empty_area"),
    ("n_clean", "after cleaning", "empty_after_cleaning"),
)
COUNT_COLUMNS = tuple(column for column, _, _ in STAGES)


def filter_and_count(
    reports: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the filtered reports and one row with ``n_raw``, ``n_period`` and ``n_area``, scanning the input once.

    For a rejected report, only the stage it reached is stored. Observed metrics would avoid that
    storage, but they double-count tasks that are rerun after an executor is lost.
    """
    stage_expr = f"""CASE WHEN {in_period(settings)} IS NOT TRUE THEN 1
                       WHEN {in_study_scope(settings)} IS NOT TRUE THEN 2
                       WHEN {violates_any_rule(settings)} THEN 3
                       ELSE 4 END"""
    masked_columns = (
        f"IF(reached = 4, {name}, NULL) AS {name}"
        for name in reports.columns
        if name not in RULE_ONLY_COLUMNS
    )
    tagged_reports = materialize(
        with_columns_no_pushdown(reports, reached=stage_expr).selectExpr(
            "reached", *masked_columns
        )
    )
    counts = tagged_reports.selectExpr(
        "count(*) AS n_raw",
        "count_if(reached > 1) AS n_period",
        "count_if(reached > 2) AS n_area",
    )
    return tagged_reports.filter("reached = 4").drop("reached"), counts


def with_clean_count(counts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``n_clean``, the number of cleaned ``fixes``, to the counts from ``filter_and_count``."""
    combined_counts = union_by_name(counts, fixes.selectExpr("count(*) AS n_clean"))
    return combined_counts.selectExpr(
        *(f"max({column}) AS {column}" for column in COUNT_COLUMNS)
    )


def unpivot_stage_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the counts into one row per stage with ``stage_no``, ``stage`` and ``n_rows``."""
    stack_args = ", ".join(
        f"{stage_no}, {literal(name)}, {column}"
        for stage_no, (column, name, _) in enumerate(STAGES, 1)
    )
    return counts.selectExpr(
        f"stack({len(STAGES)}, {stack_args}) AS (stage_no, stage, n_rows)"
    )


def diagnose_outcome(
    counts: DataFrame,
    found_condition: str,
    source: str,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the search ``outcome`` and, unless ``found_condition`` holds, a human-readable ``reason``."""

    def label_first_empty_stage(labels: list[str]) -> str:
        cases = (
            f"WHEN {column} = 0 THEN {literal(label)}"
            for column, label in zip(COUNT_COLUMNS, labels)
        )
        return f"CASE {' '.join(cases)} END"

    def format_message(template: str, *values) -> str:
        return f"format_string({literal(template)}, {', '.join(f'string({value})' for value in values)})"

    empty_stage = label_first_empty_stage([name for _, name, _ in STAGES])
    empty_stage_message = format_message(
        "No reports are left at stage '%s'. Input: %s. Period: %s to %s UTC. Centre: %s, %s. Radius: %s nm.",
        empty_stage,
        literal(source),
        format_utc_timestamp(literal(settings.start_ts)),
        format_utc_timestamp(literal(settings.end_ts)),
        *map(literal, (settings.center_lat, settings.center_lon, settings.radius_nm)),
    )
    no_pair_message = format_message(
        "No two vessels reported positions %s to %s m apart within %s s of each other.",
        *map(
            literal,
            (
                settings.min_distance_m,
                settings.max_distance_m,
                settings.time_tolerance_s,
            ),
        ),
    )
    outcome_expr = f"coalesce({label_first_empty_stage([outcome for _, _, outcome in STAGES])}, IF({found_condition}, 'found', 'no_pair'))"
    reason_expr = f"CASE WHEN {empty_stage} IS NOT NULL THEN {empty_stage_message} WHEN NOT ({found_condition}) THEN {no_pair_message} END"
    return counts.selectExpr(
        "*", f"{outcome_expr} AS outcome", f"{reason_expr} AS reason"
    )
