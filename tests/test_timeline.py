"""Tests that time-sliced window operations match standard Spark window functions."""

import itertools
import random

import pytest

from seatrack.operators.timeline import Timeline
from tests.compare import assert_same_rows, records
from tests.made_up import at, create_df

REFERENCE_WINDOW = "OVER (PARTITION BY key ORDER BY ts, id)"


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            at(int(rng.expovariate(1 / 90)) * rng.choice([1, 1, 400])),
            event_id,
            rng.choice([None, 0, 1, 1]),
        )
        for event_id in range(600)
    ]
    burst_rows = [
        (2, at(70), event_id, rng.choice([0, 1])) for event_id in range(600, 700)
    ]
    return create_df(
        spark,
        "key INT, ts TIMESTAMP, id INT, value INT",
        [*rows, *burst_rows, (4, at(0), 0, 1)],
    ).repartition(3)


SLICE_CONFIGS = {
    "by second": {"slice_s": 1},
    "by minute": {"slice_s": 60},
    "whole": {"slice_s": 10**9},
    "stitched by second": {"slice_s": 1, "small_source_bytes": 0},
    "floods cut": {"slice_s": 60, "max_slice_rows": 40, "small_source_bytes": 0},
}


@pytest.fixture(params=SLICE_CONFIGS)
def timeline(request):
    return Timeline(["key"], ["ts", "id"], **SLICE_CONFIGS[request.param])


def test_skewed_duplicates_are_split_across_slices_with_a_single_first_row(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "1 AS key", "timestamp_seconds(IF(id % 3 = 0, 5000, id * 60)) AS ts"
    )
    timeline = Timeline(["key"], ["ts"], max_slice_rows=5_000, small_source_bytes=0)
    assert (
        timeline.sliced(skewed_df)
        .groupBy("_slice")
        .count()
        .filter("count > 5000")
        .isEmpty()
    )
    assert (
        timeline.with_previous(skewed_df, ["ts"]).filter("ts = prev_ts").count()
        == 29_999
    )


def test_previous_and_next_match_lag_and_lead(events, timeline):
    actual_df = timeline.with_next(timeline.with_previous(events, ["value"]), ["id"])
    expected_df = events.selectExpr(
        "*",
        f"lag(value) {REFERENCE_WINDOW} AS prev_value",
        f"lead(id) {REFERENCE_WINDOW} AS next_id",
    )
    assert_same_rows(records(actual_df), records(expected_df))


def test_one_per_instant_deduplicates_by_key_and_timestamp(events, timeline):
    deduplicated_df = (
        events.selectExpr("*", "min(id) OVER (PARTITION BY key, ts) AS first")
        .filter("id = first")
        .drop("first")
    )
    expected_df = deduplicated_df.selectExpr(
        "*", f"lag(id) {REFERENCE_WINDOW} AS prev_id"
    )
    assert_same_rows(
        records(timeline.with_previous(events, ["id"], one_per_instant=True)),
        records(expected_df),
    )


@pytest.mark.parametrize(
    "tie",
    ["string(id)", "IF(id = 650, NULL, id * -10000000000000000L)"],
    ids=["text", "extreme"],
)
@pytest.mark.parametrize("one_per_instant", [False, True])
def test_sliced_result_matches_unsliced_for_any_tiebreaker(
    events, tie, one_per_instant
):
    input_df = events.selectExpr("*", f"{tie} AS tie")
    unsliced, sliced = (
        Timeline(["key"], ["ts", "tie"], 1, small_source_bytes=threshold)
        for threshold in (2**70, 0)
    )
    assert_same_rows(
        *(
            records(timeline.with_previous(input_df, ["id"], one_per_instant))
            for timeline in (sliced, unsliced)
        )
    )


def test_running_sum_and_max_match_window_aggregates(events, timeline):
    actual_df = timeline.with_running_max(
        timeline.with_running_sum(events, total="id"), top="id * value"
    )
    expected_df = events.selectExpr(
        "*",
        f"sum(id) {REFERENCE_WINDOW} AS total",
        f"max(id * value) {REFERENCE_WINDOW} AS top",
    )
    assert_same_rows(records(actual_df), records(expected_df))


def test_numbering_matches_row_number_and_count(events, timeline):
    expected_df = events.selectExpr(
        "*",
        f"row_number() {REFERENCE_WINDOW} AS seq",
        "count(*) OVER (PARTITION BY key) AS n",
    )
    actual_df = timeline.numbered(events, "seq", "n")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(records(actual_df), records(expected_df))


def test_runs_aggregate_consecutive_rows_with_equal_values(events, timeline):
    runs_df = timeline.runs(
        events,
        "earlier.value <=> later.value",
        {"way": "abs(later.id - earlier.id)"},
        {"top": "id"},
    )
    sorted_rows = sorted(
        records(events), key=lambda row: (row["key"], row["ts"], row["id"])
    )
    expected = []
    for (key, _), run in itertools.groupby(
        sorted_rows, lambda row: (row["key"], row["value"])
    ):
        ids = [row["id"] for row in run]
        abs_diff_sum = float(
            sum(abs(next_id - prev_id) for prev_id, next_id in itertools.pairwise(ids))
        )
        expected.append(
            {
                "key": key,
                "begins": ids[0],
                "ends": ids[-1],
                "n_rows": len(ids),
                "way": abs_diff_sum,
                "top": max(ids),
            }
        )
    assert_same_rows(
        records(
            runs_df.selectExpr(
                "key", "first.id AS begins", "last.id AS ends", "n_rows", "way", "top"
            )
        ),
        expected,
    )


@pytest.mark.parametrize("slice_s", [7, 3600])
def test_with_recent_returns_previous_row_only_within_lookback(events, slice_s):
    actual_df = Timeline(["key"], ["ts", "id"], slice_s).with_recent(
        events, ["id"], within_s=400
    )
    prev_id_expr = f"IF(unix_seconds(ts) - unix_seconds(lag(ts) {REFERENCE_WINDOW}) <= 400, lag(id) {REFERENCE_WINDOW}, NULL) AS prev_id"
    assert_same_rows(records(actual_df), records(events.selectExpr("*", prev_id_expr)))
