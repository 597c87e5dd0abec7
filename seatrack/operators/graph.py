"""Connected components and PageRank on edge list DataFrames."""

import logging
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions.sql import exprs, literal
from seatrack.sources.scratch import materialize, release

log = logging.getLogger(__name__)

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 200
# Number of PageRank iterations between checkpoints.
_STEPS_PER_CHECKPOINT = 7


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node ID.

    ``input_edges`` has two BIGINT columns. Nodes that only have self-loops are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
    polylogarithmic number of iterations regardless of graph diameter. Each step is an aggregation
    and a join, so the adjacency list of a high-degree node is never collected. Before each
    iteration, every task contracts the components within its own partition.
    """
    edges = _contract_edges_locally(input_edges.toDF("node", "parent"))
    while not _is_star_forest(edges):
        # Materialize, because Spark splits a skewed join only when both sides come directly from a shuffle.
        iteration_inputs = edges, materialize(_get_min_parents(edges))
        edges = _contract_edges_locally(
            _small_star(_large_star(*iteration_inputs)).distinct()
        )
        release(*iteration_inputs)
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``strength`` (sum of weights) and PageRank ``score``.

    ``edges`` has two node columns and a positive weight, one row per edge. Scores sum to 1.
    Iteration stops once every score's relative error is guaranteed to be within ``tolerance``.

    Solves for each node's score per unit of strength. An unaccelerated step averages this over the
    node's neighbours, so the largest change in a step bounds the remaining error. Because the graph
    is undirected, Chebyshev acceleration applies and cuts the iteration count to about a quarter.
    """
    directed_edges = materialize(
        edges.toDF("one", "other", "weight").selectExpr(
            "stack(2, one, other, other, one) AS (node, target)", "weight"
        )
    )
    state = (
        directed_edges.groupBy("node")
        .agg(*exprs("sum(weight) AS strength"))
        .selectExpr("*", "1 / strength AS share", "1 / strength AS old_share")
    )
    # Zero-weight self-loops pass each node's own state through the iteration's single shuffle.
    edges_with_loops = materialize(
        directed_edges.unionByName(
            state.selectExpr("node", "node AS target", "0 AS weight")
        )
    )
    step_weights = _chebyshev_weights(damping)
    last_checkpoint = directed_edges
    while True:
        for step_weight in islice(step_weights, _STEPS_PER_CHECKPOINT):
            state = _page_rank_step(state, edges_with_loops, damping, step_weight)
        state = materialize(state)
        release(last_checkpoint)
        last_checkpoint = state
        max_change, min_share, total_score = state.selectExpr(
            "max(change)", "min(averaged)", "sum(averaged * strength)"
        ).first()
        # Every iteration preserves the total score, so dividing by it adds no error.
        if (
            total_score is None
            or max_change * damping / (1 - damping) <= min_share * tolerance
        ):
            return state.selectExpr(
                "node",
                "strength",
                f"averaged * strength / {literal(total_score or 1.0)} AS score",
            )
        log.info("PageRank still changes by up to %.3g", max_change)


def _page_rank_step(
    state: DataFrame, edges_with_loops: DataFrame, damping: float, step_weight: float
) -> DataFrame:
    state_aggs = [
        f"max(IF(weight = 0, {column}, NULL)) AS {column}"
        for column in ("strength", "share", "old_share")
    ]
    return (
        edges_with_loops.join(state.hint("merge"), "node")
        .groupBy("target")
        .agg(*exprs("sum(weight * share) AS inflow", *state_aggs))
        .selectExpr(
            "*",
            f"({literal(1 - damping)} + {literal(damping)} * inflow) / strength AS averaged",
        )
        .selectExpr(
            "target AS node",
            "strength",
            "averaged",
            "abs(averaged - share) AS change",
            f"old_share + {literal(step_weight)} * (averaged - old_share) AS share",
            "share AS old_share",
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(parent) AS lowest"))


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent. An edge's parent is always its smaller endpoint."""
    grandparents = min_parents.withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    return edges.join(_get_min_parents(edges), "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent occurs exactly once, so that parents identify the components."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (node, has_parent)")
        .groupBy("node")
        .agg(*exprs("bool_or(has_parent) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_contract_edge_batches, "node BIGINT, parent BIGINT")
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one edge from each non-root node to the smallest node in its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoint_indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = nodes[
            _find_component_roots(*endpoint_indices.reshape(2, -1), len(nodes))
        ]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}
        )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
