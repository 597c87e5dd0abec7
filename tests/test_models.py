"""Tests that the models perform well on held-out data and that it does not leak into training."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from seatrack.models.anomalies import score_movements
from seatrack.models.forecast import forecast_positions
from seatrack.models.routes import cluster_routes
from seatrack.models.ship_types import compute_movement_features
from seatrack.models.training import classify
from seatrack.operators.lanes import build_lane_network
from seatrack.plans import learning
from seatrack.plans.inputs_sql import VOYAGE_FIXES
from seatrack.plans.traffic_sql import VOYAGE_SEGMENTS_SQL
from tests.compare import assert_matches_sql, query
from tests.made_up import CENTRE, at, create_df, great_circle_metres, offset_position

TRACK_SCHEMA = (
    "mmsi BIGINT, ts TIMESTAMP, lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE"
)
VOYAGE_SCHEMA = "mmsi BIGINT, voyage_no INT, n_fixes INT, start_lat DOUBLE, start_lon DOUBLE, end_lat DOUBLE, end_lon DOUBLE"


@pytest.mark.parametrize(
    "model", [learning.encounter_verdict_model, learning.ship_type_model]
)
def test_classifier_beats_majority_class_baseline_on_held_out_rows(
    spark, sample_data, model
):
    rows = (
        model(spark, str(sample_data / "sf0.1"))
        .toDF("key", "split", "label", "predicted")
        .collect()
    )
    train_label_counts = Counter(row.label for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.label == row.predicted for row in test_rows])
    baseline = np.mean(
        [row.label == train_label_counts.most_common(1)[0][0] for row in test_rows]
    )
    assert len(test_rows) >= 100 and all(row.key % 5 == 0 for row in test_rows)
    assert {row.predicted for row in rows} <= set(train_label_counts)
    assert accuracy >= baseline + 0.25


def test_predictions_are_independent_of_held_out_labels_and_row_order(spark):
    rng = random.Random(4)
    random_rows = [
        (key, rng.choice("abc"), [rng.random(), rng.random()]) for key in range(300)
    ]
    relabelled_rows = [
        (key, "z" if key % 5 == 0 else label, features)
        for key, label, features in reversed(random_rows)
    ]

    def predict(rows: list[tuple], n_partitions: int) -> dict:
        examples_df = create_df(
            spark, "key BIGINT, label STRING, features ARRAY<DOUBLE>", rows
        ).repartition(n_partitions)
        return {
            row.key: row.guess
            for row in classify(examples_df, "key", "label", "guess").collect()
        }

    assert predict(random_rows, 2) == predict(relabelled_rows, 7)
    assert predict([(1, "a", [0.0]), (2, None, [1.0])], 1) == {1: "a", 2: "a"}
    assert predict([(5, "a", [0.0])], 1) == {5: None}


def test_classifier_learns_every_class_of_a_high_cardinality_label(spark):
    examples_df = spark.range(2_400).selectExpr(
        "id AS key",
        "string(id DIV 20) AS label",
        "transform(sequence(0, 6), bit -> double(getbit(id DIV 20, bit))) AS features",
    )
    predictions_df = classify(examples_df, "key", "label", "guess")
    assert (
        predictions_df.filter("guess = label").select("label").distinct().count() == 120
    )


def test_movement_features_include_steps_across_hour_boundaries(spark):
    hourly_fixes = [(1, at(3_600 * hour), *CENTRE, 10.0, 90.0) for hour in range(3)]
    assert (
        -1
        not in compute_movement_features(create_df(spark, TRACK_SCHEMA, hourly_fixes))
        .first()
        .features
    )


def test_forecast_targets_match_reference_sql(spark, awkward):
    forecasts_df = learning.position_forecast_model(spark, awkward)
    assert_matches_sql(
        forecasts_df.select("mmsi", "ts", "target_ts", "actual_lat", "actual_lon"),
        awkward,
        f"""WITH fixes AS MATERIALIZED ({VOYAGE_FIXES})
            SELECT mmsi, a.ts, min(b.ts) AS target_ts, arg_min(b.lat, b.ts) AS actual_lat,
                arg_min(b.lon, b.ts) AS actual_lon
            FROM fixes a JOIN fixes b USING (mmsi, voyage_no)
            WHERE a.sog >= 0.5 AND a.cog IS NOT NULL AND a.ts >= '2021-12-24' AND epoch(b.ts - a.ts) BETWEEN 300 AND 360
            GROUP BY ALL""",
    )


def test_forecasts_beat_dead_reckoning_on_held_out_days(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    fixes = {
        (fix["mmsi"], fix["second"]): fix
        for fix in query(
            data_dir, f"SELECT *, epoch(ts) AS second FROM ({VOYAGE_FIXES})"
        )
    }
    forecasts_df = learning.position_forecast_model(spark, str(data_dir))
    model_errors = []
    dead_reckoning_errors = []
    displacements = []
    for row in forecasts_df.selectExpr(
        "*", "unix_seconds(ts) AS second", "unix_seconds(target_ts) AS target_s"
    ).collect():
        fix, actual = fixes[row.mmsi, row.second], (row.actual_lat, row.actual_lon)
        distance_m = fix["sog"] * 1852 / 3600 * (row.target_s - row.second)
        course = math.radians(fix["cog"])
        assert row.error_m == pytest.approx(
            great_circle_metres(row.predicted_lat, row.predicted_lon, *actual), abs=1e-3
        )
        model_errors.append(row.error_m)
        dead_reckoned = offset_position(
            distance_m * math.cos(course),
            distance_m * math.sin(course),
            (fix["lat"], fix["lon"]),
        )
        dead_reckoning_errors.append(great_circle_metres(*dead_reckoned, *actual))
        displacements.append(great_circle_metres(fix["lat"], fix["lon"], *actual))
    assert len(model_errors) >= 1_000
    assert np.mean(model_errors) <= min(
        np.mean(displacements) / 5, np.mean(dead_reckoning_errors)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_route_clusters_are_compact_and_converged(spark, sample_data, scale):
    lon_scale = math.cos(math.radians(CENTRE[0]))
    expected = {
        (voyage["mmsi"], voyage["voyage_no"]): [
            voyage["start_lat"],
            voyage["start_lon"] * lon_scale,
            voyage["end_lat"],
            voyage["end_lon"] * lon_scale,
        ]
        for voyage in query(sample_data / scale, VOYAGE_SEGMENTS_SQL)
        if voyage["n_fixes"] >= 2
        and all(
            great_circle_metres(*CENTRE, voyage[f"{end}_lat"], voyage[f"{end}_lon"])
            <= 92_600
            for end in ("start", "end")
        )
    }
    rows = learning.route_clusters(spark, str(sample_data / scale)).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    points = np.array([expected[row[:2]] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(12)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert [row.centre_distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert (assigned_distances**2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_distinct_voyages_than_clusters(spark):
    voyages = [
        (mmsi, 1, 2, *CENTRE, *offset_position(north_m))
        for mmsi, north_m in enumerate([0, 0, 5_000])
    ]
    first, duplicate, other = (
        cluster_routes(create_df(spark, VOYAGE_SCHEMA, voyages))
        .orderBy("mmsi")
        .collect()
    )
    assert first.cluster_id == duplicate.cluster_id != other.cluster_id
    assert first.centre_distance == other.centre_distance == 0


def test_skewed_voyage_distances_leave_no_empty_clusters(spark):
    voyages = [
        (mmsi, 1, 2, *CENTRE, *offset_position(80_000 / 4**mmsi)) for mmsi in range(13)
    ]
    assert (
        len(
            {
                row.cluster_id
                for row in cluster_routes(
                    create_df(spark, VOYAGE_SCHEMA, voyages)
                ).collect()
            }
        )
        == 12
    )


@pytest.mark.parametrize(
    ("way_m", "n_learnt"), [(0.0, 140), (1_500.0, 140), (500.0, 5)]
)
def test_forecast_model_fits_identical_training_examples(spark, way_m, n_learnt):
    fixes = [
        (mmsi, at(1_000 * mmsi + second), *offset_position(north_m), 10.0, 0.0)
        for mmsi in range(140 - n_learnt, 150)
        for second, north_m in [(0, 0.0), (300, way_m)]
    ]
    forecasts = forecast_positions(
        create_df(spark, TRACK_SCHEMA, fixes), train_before=at(140_000)
    ).collect()
    assert [row.error_m for row in forecasts] == [pytest.approx(0, abs=50)] * 10


def make_lane_track(
    mmsi: int, sog: float = 12.0, cog: float = 90.0, north_m: float = 0.0
) -> list[tuple]:
    """Generate fixes every 400 m along an east-west lane through the centre."""
    east_offsets = range(-10_000, 10_000, 400)[:: 1 if cog < 180 else -1]
    return [
        (mmsi, at(60 * i), *offset_position(north_m + mmsi, east_m), sog, cog)
        for i, east_m in enumerate(east_offsets)
    ]


def test_anomalies_are_flagged_only_where_baseline_traffic_exists(spark):
    normal = [
        fix
        for mmsi in range(60)
        for fix in make_lane_track(mmsi, sog=11.0 + mmsi % 5, cog=87.0 + mmsi % 7)
    ]
    anomalous = [
        *make_lane_track(101, cog=270.0),
        *make_lane_track(102, sog=0.8),
        *make_lane_track(103, sog=35.0),
    ]
    anomalous += [
        (*fix[:-1], 60.0 + i % 2 * 60) for i, fix in enumerate(make_lane_track(100))
    ]
    unscorable = [
        *make_lane_track(104, sog=35.0, north_m=50_000),
        (105, at(0), *CENTRE, None, None),
    ]
    scored = score_movements(
        create_df(spark, TRACK_SCHEMA, normal + anomalous + unscorable)
    ).collect()
    assert len(scored) == len(normal + anomalous + unscorable)
    assert {(row.mmsi, row.reason) for row in scored if row.score > 0} == {
        (100, "evading"),
        (101, "wrong_way"),
        (102, "drifting"),
        (103, "unusual_speed"),
    }


def test_lanes_follow_shared_traffic_and_are_connected(spark):
    fixes = [
        fix for mmsi in range(5) for fix in make_lane_track(mmsi)
    ] + make_lane_track(9, north_m=30_000)
    legs = (
        build_lane_network(create_df(spark, TRACK_SCHEMA, fixes), cell_deg=0.01)
        .orderBy("from_lon")
        .collect()
    )
    assert [leg.to_waypoint for leg in legs[:-1]] == [
        leg.from_waypoint for leg in legs[1:]
    ]
    assert sum(leg.length_nm for leg in legs) == pytest.approx(20_000 / 1852, rel=0.2)
    for leg in legs:
        assert (leg.n_passages, leg.n_vessels, leg.mean_sog) == (5, 5, 12.0)
        assert (leg.from_lat, leg.bearing_deg) == (
            pytest.approx(CENTRE[0], abs=1e-3),
            pytest.approx(90, abs=1),
        )
