"""Tests that compare multi-vessel situations with a brute-force search over all episode pairs."""

import random
from datetime import datetime, timedelta

import pytest

from seatrack.operators.network import EPISODE_TIMELINE, find_multi_vessel_situations
from seatrack.operators.timeline import Timeline
from tests.made_up import create_df

EPISODE_SCHEMA = "mmsi_a BIGINT, mmsi_b BIGINT, start_ts TIMESTAMP, end_ts TIMESTAMP, distance_m DOUBLE"
SKEWED_TIMELINE = Timeline(
    EPISODE_TIMELINE.keys,
    EPISODE_TIMELINE.order,
    max_slice_rows=20,
    small_source_bytes=0,
)


def group_linked_episodes(episodes: list[tuple]) -> list[list[tuple]]:
    def are_linked(left: tuple, right: tuple) -> bool:
        return (
            bool({*left[:2]} & {*right[:2]})
            and left[2] <= right[3]
            and right[2] <= left[3]
        )

    groups = []
    for episode in episodes:
        linked_groups = [
            group
            for group in groups
            if any(are_linked(episode, other) for other in group)
        ]
        groups = [
            *(group for group in groups if group not in linked_groups),
            sum(linked_groups, [episode]),
        ]
    return groups


@pytest.mark.parametrize(
    "timeline", [EPISODE_TIMELINE, SKEWED_TIMELINE], ids=["calm", "flooded"]
)
def test_situations_match_brute_force_with_a_skewed_mmsi(spark, timeline):
    rng = random.Random(3)
    noon = datetime(2021, 12, 5, 12)
    spans = [
        (1, 100 + i, 10 * rng.randrange(400), 10 * rng.randrange(4)) for i in range(150)
    ]
    # A long episode links two short ones that are hours apart; the second starts exactly when the long one ends.
    spans += [(2, 3, 0, 20_000), (2, 4, 50, 10), (2, 5, 20_000, 0), (2, 6, 20_001, 5)]
    episodes = [
        (
            mmsi_a,
            mmsi_b,
            noon + timedelta(seconds=start_s),
            noon + timedelta(seconds=start_s + duration_s),
            float(mmsi_b),
        )
        for mmsi_a, mmsi_b, start_s, duration_s in spans
    ]
    expected = [
        (min(episode[4] for episode in group), len(group), len(vessels))
        for group in group_linked_episodes(episodes)
        if len(vessels := {mmsi for episode in group for mmsi in episode[:2]}) >= 3
    ]
    situations_df = find_multi_vessel_situations(
        create_df(spark, EPISODE_SCHEMA, episodes), timeline=timeline
    )
    assert (3.0, 3, 4) in expected and len(expected) > 10
    assert sorted(
        situations_df.select("min_distance_m", "n_episodes", "n_vessels").collect()
    ) == sorted(expected)
