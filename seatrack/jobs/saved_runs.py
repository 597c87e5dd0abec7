"""Run the closest-encounter search for all saved configurations in one batch.

Settings are passed as columns, so the archive is parsed once and the number of Spark jobs does not grow
with the number of runs. Runs that differ only in their pairing settings share a cleaning config, and a fix
is stored and paired once for all cleaning configs that retain it and have similar search limits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from seatrack.functions.clock import DAY_S, time_slot, time_slots
from seatrack.functions.geo import on_globe
from seatrack.functions.sql import all_of, any_of, exprs, literal
from seatrack.jobs.report_text import NO_RESULT_TEXT, REPORT_TEXT
from seatrack.operators.cleaning import (
    RECORD_POSITION_COLUMNS,
    vessel_timeline,
    add_step_columns,
)
from seatrack.operators.filters import (
    in_study_area,
    in_period,
    inscribed_ellipse_params,
    latitude_bounds,
    rejection_rules,
)
from seatrack.operators.pairs import (
    to_encounter_report,
    closest_first_order,
    initial_search_radius_m,
    is_safely_within_limit,
    sample_fixes,
    build_search_grid,
)
from seatrack.operators.rows import with_columns_no_pushdown, first_per, union_by_name
from seatrack.operators.stages import diagnose_outcome
from seatrack.settings import DEFAULT_SETTINGS, COLUMN_SETTINGS, settings_from_columns
from seatrack.sources.scratch import (
    SMALL_SOURCE_BYTES,
    largest_source_bytes,
    materialize,
)

_PERIOD = ("start_ts", "end_ts")
_CLEANING = (
    *_PERIOD,
    "center_lat",
    "center_lon",
    "radius_nm",
    "exclude_rescue",
    "min_sog_kn",
    "max_sog_kn",
    "max_implied_kn",
    "max_gap_h",
)
_PAIRING = ("min_distance_m", "max_distance_m", "time_tolerance_s")
# Columns needed only in a run's report. They skip cleaning and pairing and are joined back for the closest pair.
_DETAILS = ("name", "sog")
_KEPT = (*RECORD_POSITION_COLUMNS, *_DETAILS)

# Reports are joined only to the cleaning configs whose periods overlap their time slot.
_PERIOD_SLOT_S = 32 * DAY_S
# Cleaning configs share a search if their limits round up to the same power of this base, or are below the minimum power.
_SCALE_BASE = 8
_LEAST_POWER = {"max_distance_m": 1, "time_tolerance_s": 3}


def search_runs(reports: DataFrame, saved_runs: DataFrame, source: str) -> DataFrame:
    """Return one materialized row per run with its stage counts, ``outcome``, ``reason`` and report, if any.

    ``saved_runs`` has a ``run_id`` and one column per setting, where null means the default. ``source``
    identifies the input reports in ``reason`` messages.
    """
    runs = materialize(
        saved_runs.selectExpr(
            "run_id",
            *(
                f"coalesce({name}, {literal(getattr(DEFAULT_SETTINGS, name))}) AS {name}"
                for name in _CLEANING + _PAIRING
            ),
        ).selectExpr(
            "*",
            f"min(run_id) OVER (PARTITION BY {', '.join(_CLEANING)}) AS cleaning_id",
        )
    )
    cleanings_by_slot = _group_cleanings_by_slot(
        runs.filter("run_id = cleaning_id").selectExpr("cleaning_id", *_CLEANING)
    )
    tagged_reports = _tag_reports(reports, cleanings_by_slot)
    fixes = _clean_fixes(tagged_reports)

    slot_counts = materialize(tagged_reports.groupBy("slot", "reached").count())
    filter_counts = (
        slot_counts.join(cleanings_by_slot, "slot")
        .selectExpr(
            "reached",
            "count",
            "posexplode(cleanings.cleaning_id) AS (number, cleaning_id)",
        )
        .selectExpr(
            "cleaning_id", "count", "int(substr(reached, number + 1, 1)) AS stage"
        )
        .selectExpr(
            "cleaning_id",
            "IF(stage > 0, count, 0) AS n_period",
            "IF(stage > 1, count, 0) AS n_area",
        )
    )
    count_columns = ["n_period", "n_area", "n_clean"]
    stage_counts = (
        union_by_name(
            filter_counts,
            fixes.selectExpr("explode(cleaning_ids) AS cleaning_id", "1 AS n_clean"),
        )
        .groupBy("cleaning_id")
        .agg(*exprs(*(f"sum({column}) AS {column}" for column in count_columns)))
    )
    results = (
        runs.withColumn("n_raw", slot_counts.selectExpr("sum(count)").scalar())
        .join(stage_counts, "cleaning_id", "left")
        .fillna(0, ["n_raw", *count_columns])
        .join(
            to_encounter_report(
                _add_fix_details(_find_closest_per_run(fixes, runs), tagged_reports),
                "run_id",
            ),
            "run_id",
            "left",
        )
    )
    diagnosed = diagnose_outcome(results, "mmsi_a IS NOT NULL", source, COLUMN_SETTINGS)
    return materialize(diagnosed.drop("cleaning_id", *_CLEANING, *_PAIRING))


def write_reports(results: DataFrame, output_dir: str) -> None:
    """Write each run's report, or the reason it has none, as text partitioned by ``run_id`` in a new directory."""
    texts = results.selectExpr(
        "run_id", f"IF(reason IS NULL, {REPORT_TEXT}, {NO_RESULT_TEXT}) AS text"
    )
    texts.write.partitionBy("run_id").text(output_dir)


def _group_cleanings_by_slot(cleanings: DataFrame) -> DataFrame:
    """Return one row per time ``slot`` with an array of the ``cleanings`` whose period overlaps it."""
    (south, north), (weight, bound) = latitude_bounds(
        COLUMN_SETTINGS
    ), inscribed_ellipse_params(COLUMN_SETTINGS)
    return materialize(
        cleanings.selectExpr(
            f"explode({time_slots(*_PERIOD, _PERIOD_SLOT_S)}) AS slot",
            f"struct(*, {south} AS south, {north} AS north, {weight} AS weight, {bound} AS bound) AS own",
        )
        .groupBy("slot")
        .agg(*exprs("sort_array(collect_list(own)) AS cleanings"))
    )


def _tag_reports(reports: DataFrame, cleanings_by_slot: DataFrame) -> DataFrame:
    """Return one materialized row per report, with ``tags`` for the cleaning configs that retain it.

    Each tag holds the jump detection thresholds. The values of untagged reports are set to null.
    ``reached`` has one digit per cleaning config in the report's ``slot``:
    0 = outside the period, 1 = in the period, 2 = also in the area, 3 = also passed the rejection rules.
    """
    settings = settings_from_columns("own.")
    # Only the speed limits need evaluating per config. The other rules, which read strings, are evaluated once.
    rules = rejection_rules(settings.but(exclude_rescue=True))
    is_rescue = rules.pop("rescue")
    is_invalid_speed = any_of(rules.pop("too_fast"), rules.pop("not_moving"))
    in_inscribed_ellipse = "pow(lat - own.center_lat, 2) + own.weight * pow(lon - own.center_lon, 2) < own.bound"
    in_area = all_of(
        "lat >= own.south AND lat <= own.north AND on_globe",
        any_of(in_inscribed_ellipse, in_study_area(settings)),
    )
    stage_expr = f"""CASE WHEN {in_period(settings)} IS NOT TRUE THEN '0'
                     WHEN {in_area} IS NOT TRUE THEN '1'
                     WHEN is_unusable OR (own.exclude_rescue AND is_rescue) OR {is_invalid_speed} THEN '2'
                     ELSE '3' END"""
    flagged = with_columns_no_pushdown(
        reports,
        on_globe=on_globe(),
        is_unusable=any_of(*rules.values()),
        is_rescue=is_rescue,
    )
    joined = flagged.selectExpr("*", f"{time_slot('ts', _PERIOD_SLOT_S)} AS slot").join(
        cleanings_by_slot, "slot", "left"
    )
    passed_cleanings_expr = "filter(cleanings, (own, number) -> stages[number] = '3')"
    return materialize(
        with_columns_no_pushdown(
            joined, stages=f"transform(cleanings, own -> {stage_expr})"
        ).selectExpr(
            "monotonically_increasing_id() AS report_no",
            "slot",
            "array_join(stages, '') AS reached",
            f"transform({passed_cleanings_expr}, own -> struct(own.cleaning_id, own.max_gap_h, own.max_implied_kn)) AS tags",
            *(
                f"IF(array_contains(stages, '3'), {column}, NULL) AS {column}"
                for column in _KEPT
            ),
        )
    )


def _clean_fixes(tagged_reports: DataFrame) -> DataFrame:
    """Return one materialized row per fix, with the ``cleaning_ids`` for which it passes the rules and is not a jump."""
    exploded = tagged_reports.selectExpr(
        "inline(tags)", "report_no", *RECORD_POSITION_COLUMNS
    )
    jumps = materialize(
        add_step_columns(exploded, COLUMN_SETTINGS, vessel_timeline(["cleaning_id"]))
        .filter("is_jump")
        .groupBy("report_no")
        .agg(*exprs("collect_list(cleaning_id) AS jumps"))
    )
    cleaning_ids_expr = (
        "coalesce(array_except(kept_by, jumps), kept_by) AS cleaning_ids"
    )
    valid_reports = tagged_reports.filter("size(tags) > 0").selectExpr(
        "report_no", *RECORD_POSITION_COLUMNS, "tags.cleaning_id AS kept_by"
    )
    return materialize(
        valid_reports.join(jumps, "report_no", "left").selectExpr(
            *RECORD_POSITION_COLUMNS, cleaning_ids_expr
        )
    )


def _add_fix_details(closest: DataFrame, tagged_reports: DataFrame) -> DataFrame:
    """Add the ``_DETAILS`` columns of both fixes to each run's closest pair, in one pass over the reports."""

    def build_fix_struct(suffix: str = "") -> str:
        return f"struct({', '.join(f'{column}{suffix} AS {column}' for column in RECORD_POSITION_COLUMNS)})"

    pair_fixes = materialize(
        closest.selectExpr(
            "*",
            f"stack(2, 'a', {build_fix_struct('_a')}, 'b', {build_fix_struct('_b')}) AS (side, fix)",
        )
    )
    join_condition = all_of(
        "mmsi = fix.mmsi AND ts = fix.ts AND array_contains(tags.cleaning_id, cleaning_id)",
        "record_id <=> fix.record_id AND lat = fix.lat AND lon = fix.lon",
    )
    details_struct = f"struct({', '.join(_DETAILS)})"
    detail_aggs = (
        f"min(IF(side = '{side}', {details_struct}, NULL)).{name} AS {name}_{side}"
        for side in "ab"
        for name in _DETAILS
    )
    return (
        tagged_reports.join(pair_fixes, expr(join_condition))
        .groupBy(*closest.columns)
        .agg(*exprs(*detail_aggs))
    )


def _find_closest_per_run(fixes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's closest pair. As in ``find_closest_encounters``, a smaller radius is searched first."""
    feasible_runs = runs.filter("max_distance_m >= min_distance_m").select(
        "run_id", "cleaning_id", *_PAIRING
    )
    if largest_source_bytes(fixes) <= SMALL_SOURCE_BYTES:
        runs_with_bound = feasible_runs.selectExpr("*", "NULL AS known_m")
    else:
        sample_distances = _find_closest_per_run(sample_fixes(fixes), runs).selectExpr(
            "run_id", "distance_m AS known_m"
        )
        runs_with_bound = materialize(
            feasible_runs.join(sample_distances, "run_id", "left")
        )
    narrowed_runs = runs_with_bound.withColumn(
        "max_distance_m", expr(initial_search_radius_m(COLUMN_SETTINGS, "known_m"))
    ).drop("known_m")
    first_pass_pairs = materialize(
        _find_closest_within_limits(fixes, narrowed_runs).filter(
            is_safely_within_limit("max_distance_m")
        )
    )
    remaining_runs = materialize(
        feasible_runs.join(first_pass_pairs, "run_id", "left_anti")
    )
    if (
        fixes.selectExpr("explode(cleaning_ids) AS cleaning_id")
        .join(remaining_runs, "cleaning_id", "left_semi")
        .isEmpty()
    ):
        return first_pass_pairs
    return first_pass_pairs.unionByName(
        _find_closest_within_limits(fixes, remaining_runs)
    )


def _find_closest_within_limits(fixes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's closest pair within its distance and time limits.

    Cleaning configs with limits of the same scale share one search using their widest limits.
    Each run then filters the candidate pairs by its own limits.
    """
    widest_limit_aggs = exprs(
        "min(min_distance_m) AS min_distance_m",
        "max(max_distance_m) AS max_distance_m",
        "max(time_tolerance_s) AS time_tolerance_s",
    )
    scale_keys = exprs(
        *(
            f"greatest(ceil(log({_SCALE_BASE}, {name})), {min_power})"
            for name, min_power in _LEAST_POWER.items()
        )
    )
    searches = materialize(
        runs.groupBy("cleaning_id")
        .agg(*widest_limit_aggs)
        .groupBy(*scale_keys)
        .agg(
            *widest_limit_aggs,
            *exprs(
                "min(cleaning_id) AS search_id", "collect_list(cleaning_id) AS served"
            ),
        )
        .select("search_id", *_PAIRING, "served")
    )
    # There is one search per scale, so the table is small enough to broadcast regardless of the number of runs.
    search_fixes = fixes.join(
        broadcast(searches), expr("arrays_overlap(cleaning_ids, served)")
    ).selectExpr(
        "search_id",
        *_PAIRING,
        *RECORD_POSITION_COLUMNS,
        "array_intersect(cleaning_ids, served) AS cleaning_ids",
    )
    candidates = (
        build_search_grid(
            COLUMN_SETTINGS, by=("search_id", *_PAIRING), differing_in=["cleaning_ids"]
        )
        .pairs(search_fixes)
        .selectExpr(
            "*",
            "explode(array_intersect(cleaning_ids_a, cleaning_ids_b)) AS cleaning_id",
        )
        .drop("search_id", *_PAIRING, "cleaning_ids_a", "cleaning_ids_b")
        .join(runs, "cleaning_id")
        .filter(
            "distance_m BETWEEN min_distance_m AND max_distance_m AND time_diff_s <= time_tolerance_s"
        )
    )
    return first_per(candidates, ["run_id"], closest_first_order())
