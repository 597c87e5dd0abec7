"""Tests that approximate queries stay within their documented error bounds."""

import bisect
from collections import defaultdict

import pytest

from seatrack.operators import companions
from seatrack.operators.density import estimate_distinct_transmitters
from seatrack.plans import search, traffic
from seatrack.plans.inputs_sql import STEPS
from seatrack.plans.traffic_sql import ALL_COMPANIONS_SQL, DISTINCT_VESSELS_SQL
from seatrack.settings import DEFAULT_SETTINGS
from tests.compare import assert_matches_sql, query, records
from tests.made_up import CENTRE, FIX_SCHEMA, at, create_df

WIDE_SEARCH_SETTINGS = DEFAULT_SETTINGS.but(
    max_distance_m=3_704.0, time_tolerance_s=600
)


def test_distinct_vessel_count_is_exact_at_low_cardinality(spark, awkward):
    estimates_df = traffic.approx_distinct_vessels(spark, awkward)
    assert_matches_sql(
        estimates_df.withColumnRenamed("approx_vessels", "n_vessels"),
        awkward,
        DISTINCT_VESSELS_SQL,
    )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    reports_df = spark.range(120_000).selectExpr(
        "id AS mmsi", "timestamp_seconds(id) AS ts", "id % 3 + 0.5D AS lat", "1D AS lon"
    )

    def collect_estimates(df) -> dict:
        return {
            tuple(row[:3]): (row.n_reports, row.approx_vessels)
            for row in estimate_distinct_transmitters(df).collect()
        }

    baseline = collect_estimates(reports_df)
    with_duplicates = collect_estimates(
        reports_df.union(reports_df.filter("mmsi % 7 = 0")).repartition(5)
    )
    for group, (n_vessels, estimate) in baseline.items():
        assert (
            estimate == with_duplicates[group][1] == pytest.approx(n_vessels, rel=0.05)
        )


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    values = defaultdict(list)
    for step in query(
        data_dir, f"SELECT ts::DATE AS day, sog, implied_kn, gap_s FROM ({STEPS})"
    ):
        for measure in ["sog"] * (step["sog"] is not None) + [
            "implied_kn",
            "gap_s",
        ] * bool(step["gap_s"]):
            bisect.insort(values[step["day"], measure], step[measure])
    estimates = search.approx_speed_quantiles(spark, str(data_dir)).collect()
    assert len(estimates) == 7 * len(values)
    for row in estimates:
        sorted_values = values[row.fix_date, row.measure]
        lower_rank = bisect.bisect_left(sorted_values, row.estimate - 1e-6)
        upper_rank = bisect.bisect_right(sorted_values, row.estimate + 1e-6)
        assert row.n_values == len(sorted_values) and lower_rank < upper_rank
        assert (
            100 * lower_rank / len(sorted_values) - 0.5
            <= row.percentile
            <= 100 * upper_rank / len(sorted_values) + 0.5
        )


def test_companions_have_no_false_positives_and_high_recall(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = {tuple(row.values()) for row in query(data_dir, ALL_COMPANIONS_SQL)}
    actual = [
        tuple(row.values())
        for row in records(traffic.travel_companions(spark, str(data_dir)))
    ]
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_identical_tracks_and_skewed_buckets_are_paired_once_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(companions, "_LANE_ROWS", 4)
    # Thirty vessels share a position for twelve time slots. Those with MMSI >= 20 also report in one unique slot each.
    slots = {mmsi: {*range(12), *[mmsi] * (mmsi >= 20)} for mmsi in range(30)}
    tracks_df = create_df(
        spark,
        FIX_SCHEMA,
        [(0, mmsi, at(600 * slot), *CENTRE) for mmsi in slots for slot in slots[mmsi]],
    )
    assert sorted(
        row[1:] for row in companions.find_companions(tracks_df).collect()
    ) == [
        (a, b, 12, 12 / len(slots[a] | slots[b])) for a in slots for b in slots if a < b
    ]
