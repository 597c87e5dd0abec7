"""Tests for connected components, PageRank and medians against exact reference solutions."""

import random
import statistics

import numpy as np
import pytest

from seatrack.operators.graph import connected_components, page_rank
from seatrack.operators.medians import aggregate_with_median
from seatrack.plans.encounters import encounter_centrality
from seatrack.plans.encounters_sql import ENCOUNTER_EPISODES_SQL
from tests.compare import query
from tests.made_up import create_df


def test_components_converge_on_long_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(5).sample(range(-(10**15), 10**15), 900)
    chain = nodes[:500]
    star = nodes[500:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
        (3, 3),
    ]
    edges_df = create_df(spark, "one BIGINT, other BIGINT", edges).repartition(8)
    # AQE would otherwise coalesce this small graph into one partition, leaving the iterations untested.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        components = connected_components(edges_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, components)) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def exact_page_rank(edges: list[tuple[int, int, int]]) -> dict[int, tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weights[
            nodes.index(dst), nodes.index(src)
        ] = weight
    strength = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / strength,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return {
        node: (total_weight, pytest.approx(score, rel=5e-4))
        for node, total_weight, score in zip(nodes, strength, scores)
    }


def test_page_rank_on_slowly_converging_graphs(spark):
    star = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 200)]
    chain = [(node, node + 1, 1) for node in range(199, 260)]
    edges = [*star, *chain, (260, 261, 5_000), (300, 301, 1)]
    ranks = page_rank(
        create_df(spark, "one BIGINT, other BIGINT, weight BIGINT", edges)
    ).collect()
    assert {row.node: (row.strength, row.score) for row in ranks} == exact_page_rank(
        edges
    )
    assert sum(row.score for row in ranks) == pytest.approx(1)


def test_encounter_centrality(spark, awkward):
    edges = query(
        awkward,
        f"SELECT mmsi_a, mmsi_b, count(*) FROM ({ENCOUNTER_EPISODES_SQL}) GROUP BY ALL",
    )
    ranks = {
        row.mmsi: (row.n_episodes, row.score)
        for row in encounter_centrality(spark, awkward).collect()
    }
    assert ranks == exact_page_rank([tuple(edge.values()) for edge in edges])


def test_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        None: [3.0, 3.0, 3.0, 9.0],
        "far apart": [0.0] * 5_000 + [1e9] * 5_000,
        "large and odd": [rng.lognormvariate(0, 3) for _ in range(60_001)],
        "large and even": [rng.gauss(-5, 1e-3) for _ in range(60_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key STRING, value DOUBLE", rows).repartition(5)
    medians = aggregate_with_median(
        df, ["key"], "value", "middle", n="count(*)"
    ).collect()
    assert {row.key: (row.n, row.middle) for row in medians} == {
        key: (len(values) + 1, statistics.median(values))
        for key, values in groups.items()
    }
