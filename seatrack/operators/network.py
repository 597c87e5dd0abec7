"""Graph analysis of vessel encounters."""

from pyspark.sql import DataFrame

from seatrack.functions.sql import exprs
from seatrack.operators.episodes import EPISODE_KEY
from seatrack.operators.graph import connected_components, page_rank
from seatrack.operators.pairs import VESSEL_PAIR, explode_by_vessel
from seatrack.operators.timeline import Timeline
from seatrack.sources.scratch import materialize

# Episodes partitioned by vessel and ordered by start time.
EPISODE_TIMELINE = Timeline(["mmsi"], ["start_ts", "node"])


def find_vessel_groups(pairs: DataFrame) -> DataFrame:
    """Assign each vessel in the close-pair graph to its connected component."""
    edges = materialize(pairs.select(*VESSEL_PAIR).distinct())
    members = connected_components(edges).toDF("mmsi", "group_id")
    # Materialize so Spark can split a skewed group in the join if this table is too large to broadcast.
    group_sizes = materialize(
        members.groupBy("group_id").agg(*exprs("count(*) AS group_size"))
    )
    partner_counts = (
        explode_by_vessel(edges).groupBy("mmsi").agg(*exprs("count(*) AS n_partners"))
    )
    return (
        members.join(partner_counts, "mmsi")
        .join(group_sizes, "group_id")
        .select("mmsi", "group_id", "group_size", "n_partners")
    )


def compute_centrality(episodes: DataFrame) -> DataFrame:
    """Compute each vessel's PageRank, weighting edges by the number of shared episodes."""
    return page_rank(episodes.groupBy(*VESSEL_PAIR).count()).toDF(
        "mmsi", "n_episodes", "score"
    )


def find_multi_vessel_situations(
    episodes: DataFrame, min_vessels: int = 3, timeline: Timeline = EPISODE_TIMELINE
) -> DataFrame:
    """Find connected components of episodes, linking those that share a vessel and overlap in time."""
    episode_nodes = materialize(
        episodes.selectExpr(
            *EPISODE_KEY,
            "end_ts",
            "distance_m",
            "monotonically_increasing_id() AS node",
        )
    )
    vessel_episodes = explode_by_vessel(episode_nodes)
    return (
        vessel_episodes.join(
            connected_components(_build_overlap_edges(vessel_episodes, timeline)),
            "node",
            "left",
        )
        .groupBy(*exprs("coalesce(component, node) AS situation"))
        .agg(
            *exprs(
                "min(struct(start_ts, mmsi_a AS first_mmsi_a, mmsi_b AS first_mmsi_b)) AS first",
                "max(end_ts) AS end_ts",
                "count_if(role = 'a') AS n_episodes",
                "count(DISTINCT mmsi) AS n_vessels",
                "min(distance_m) AS min_distance_m",
            )
        )
        .filter(f"n_vessels >= {min_vessels}")
        .selectExpr("first.*", "* EXCEPT (situation, first)")
    )


def _build_overlap_edges(vessel_episodes: DataFrame, timeline: Timeline) -> DataFrame:
    """Build at most one edge per episode and vessel, preserving the connectivity of the full overlap graph.

    An episode that starts while an earlier episode of the same vessel is still active is linked to
    its immediate predecessor by start time.
    """
    with_max_end = timeline.with_running_max(
        vessel_episodes.select("mmsi", "start_ts", "node", "end_ts"),
        busy_until="end_ts",
    )
    lagged = timeline.with_previous(with_max_end, ["node", "busy_until"])
    return lagged.filter("start_ts <= prev_busy_until").select("node", "prev_node")
