"""Tests for multi-index hashing and nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from seatrack.llm import queries
from seatrack.llm.multi_index import MultiIndex
from seatrack.llm.neighbours import HashingSettings, find_nearest_neighbours
from tests.made_up import create_df

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k with every 20th vector as a query, asserting that ranks and scores are correct."""
    hits_by_query, recalls = defaultdict(list), []
    for row in sorted(rows):
        hits_by_query[row.query_id].append(row)
    assert list(hits_by_query) == list(range(0, len(vectors), 20))
    for query_id, hits in hits_by_query.items():
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -math.inf
        assert [
            hit.rank for hit in sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        ] == list(range(1, k + 1))
        assert [hit.score for hit in hits] == pytest.approx(
            [scores[hit.vec_id] for hit in hits], rel=1e-12
        )
        recalls.append(
            len(
                {hit.vec_id for hit in hits}
                & set(np.argsort(-scores.round(12), kind="stable")[:k])
            )
            / k
        )
    return np.mean(recalls)


def test_probe_finds_all_codes_within_radius_and_first_step_is_selective():
    rng = np.random.default_rng(0)
    bits = rng.random((3_000, 64)) < np.minimum(np.arange(3_000) / 300, 0.5)[:, None]
    codes = np.packbits(bits, axis=1)
    distances = (bits != bits[0]).sum(axis=1)
    candidates = []
    for step, (rows, probe_distances, radius) in enumerate(
        MultiIndex(codes).probe(codes[0])
    ):
        candidates += rows.tolist()
        assert probe_distances.tolist() == distances[rows].tolist()
        assert set(np.flatnonzero(distances <= radius)) <= set(candidates)
        assert step or len(candidates) < 300
    assert sorted(candidates) == list(range(3_000))


def test_recall_on_sample_embeddings(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.1/embeddings.parquet").sort_by("vec_id")
    rows = queries.embedding_neighbours(spark, str(sample_data / "sf0.1")).collect()
    assert recall(rows, np.array(table["embedding"].to_pylist()), k=20) >= 0.95


@pytest.mark.parametrize("dimensions", [3, 32, 300])
def test_recall_across_shards_with_clusters_varying_norms_and_duplicates(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(1, 1, (15, dimensions))[
        rng.integers(0, 15, 1_500)
    ] + rng.normal(0, 0.4, (1_500, dimensions))
    vectors = (vectors * rng.lognormal(0, 0.5, (1_500, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    settings = HashingSettings(sample_rows=500, shard_rows=600, block_queries=30)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, settings
    )
    assert recall(neighbours_df.collect(), vectors, k=10) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
        (6, [0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "0 AS draw", "0 AS score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, 0.5),
        (0, 4, 4, -1.0),
    ]
    empty_df = find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0), k=20)
    assert (empty_df.dtypes, empty_df.collect()) == (neighbours_df.dtypes, [])
