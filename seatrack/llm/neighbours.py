"""Approximate nearest neighbour search by inner product, using multi-index hashing and exact reranking."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.llm.multi_index import BinaryCoder, MultiIndex, normalise_rows
from seatrack.operators.rows import top_n_per_group
from seatrack.sources.scratch import materialize

_HITS_SCHEMA = (
    "query_no BIGINT, query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class HashingSettings:
    """Index and partitioning parameters for multi-index hashing.

    Codes have ``code_bits`` bits and are trained on at most ``sample_rows`` vectors for a target ``recall``.
    Each task searches about ``shard_rows`` vectors for up to roughly ``block_queries`` queries.
    """

    code_bits: int = 256
    recall: float = 0.97
    sample_rows: int = 4096
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if self.code_bits < 64 or self.code_bits % 64 or not 0 < self.recall < 1:
            raise ValueError(
                "Codes need a multiple of 64 bits, and the recall must lie between 0 and 1"
            )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: HashingSettings = HashingSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Vectors with the same ID as the query are excluded.
    Scores are exact, in double precision, and ties go to the smaller ID. Rows are dropped if the ID or vector
    is null, or the vector is zero or has a null or non-finite component. Shorter vectors are zero-padded.
    Identical rows are deduplicated, but different vectors with the same ID are all kept.

    All vectors are indexed in shards. Within a shard, a query's Hamming radius grows until it covers, with
    probability ``recall``, any vector that could enter the current top ``k``. All candidates within the radius
    are then reranked. Vectors and queries are hash-partitioned so that popular vectors do not cause skew.
    Empty input produces no rows, and extra columns are ignored regardless of their names.
    """
    vectors, queries = materialize(_usable(vectors, settings.seed)), materialize(
        _usable(queries, settings.seed)
    )
    (n_vectors, dim), (n_queries, query_dim) = (
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (vectors, queries)
    )
    spark = vectors.sparkSession
    if not (n_vectors and n_queries and k > 0):
        return spark.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
        )
    dim = max(dim, query_dim)
    sample = _to_matrix(
        vectors.orderBy("draw").limit(settings.sample_rows).toArrow(), dim
    )
    coder = BinaryCoder.fit(
        sample, settings.code_bits, k, settings.recall, settings.seed
    )

    n_shards = -(-n_vectors // settings.shard_rows)
    n_blocks = max(
        -(-n_queries // settings.block_queries),
        -(-spark.sparkContext.defaultParallelism // n_shards),
    )

    def replicate_to_tiles(
        df: DataFrame, first_tile: str, n_copies: int, stride: int
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {first_tile} + {(n_copies - 1) * stride}, {stride})) AS tile",
        )
        return replicated.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "tile"
        )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(query_block, shard, coder, k)

    query_blocks = replicate_to_tiles(
        queries, f"pmod(draw, {n_blocks})", n_shards, n_blocks
    ).groupBy("tile")
    shards = replicate_to_tiles(
        vectors, f"pmod(draw, {n_shards}) * {n_blocks}", n_blocks, 1
    ).groupBy("tile")
    hits = query_blocks.cogroup(shards).applyInArrow(search_tile, _HITS_SCHEMA)
    candidates = hits.selectExpr(
        "query_no", "query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    top_k = top_n_per_group(
        candidates, ["query_id", "query_no"], ["score DESC", "vec_id"], k
    )
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _usable(df: DataFrame, seed: int) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return (
        df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .distinct()
        .selectExpr("*", f"xxhash64({seed}, vec_id, embedding) AS draw")
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _search(
    query_block: pa.Table, shard: pa.Table, coder: BinaryCoder, k: int
) -> pa.Table:
    """Return the top ``k`` neighbours in one shard for each query in a block."""
    hits = []
    if query_block.num_rows and shard.num_rows:
        index = _Shard(shard, coder)
        queries = _to_matrix(query_block, len(coder.rotation))
        unit_vectors, norms = normalise_rows(queries)
        for query in zip(
            query_block["vec_id"].to_numpy(), queries, norms, coder.codes(unit_vectors)
        ):
            hits.append(index.nearest(*query, k))
    return pa.table(
        {
            "query_no": query_block["draw"][: len(hits)],
            "query_id": query_block["vec_id"][: len(hits)],
            "vec_ids": pa.array([ids for ids, _ in hits], pa.list_(pa.int64())),
            "scores": pa.array([scores for _, scores in hits], pa.list_(pa.float64())),
        }
    )


class _Shard:
    def __init__(self, table: pa.Table, coder: BinaryCoder):
        self._coder = coder
        self._ids = table["vec_id"].to_numpy()
        self._vectors = _to_matrix(table, len(coder.rotation))
        unit_vectors, norms = normalise_rows(self._vectors)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._index = MultiIndex(coder.codes(unit_vectors))

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        query_norm: float,
        query_code: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.empty(0, np.intp)
        distances = np.empty(0, np.uint16)
        radius = 8 * len(query_code)
        for new_rows, new_distances, searched_radius in self._index.probe(query_code):
            is_candidate = self._ids[new_rows] != query_id
            rows = np.append(rows, new_rows[is_candidate])
            distances = np.append(distances, new_distances[is_candidate])
            if len(rows) >= k:
                # The nearest codes give a lower bound on the top-k scores, which bounds the angle to search.
                shortlist = rows[
                    np.argpartition(distances, min(8 * k, len(rows)) - 1)[: 8 * k]
                ]
                kth_score = np.partition(self._vectors[shortlist] @ query, -k)[-k]
                min_cosine = (
                    kth_score
                    / query_norm
                    / (self._longest if kth_score > 0 else self._shortest)
                )
                radius = min(radius, self._coder.radius(min_cosine))
            if radius <= searched_radius:
                break
        rows = rows[distances <= radius]
        # Sum row by row so that identical vectors get exactly equal scores.
        ids = self._ids[rows]
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]
