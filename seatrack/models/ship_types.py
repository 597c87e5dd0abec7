"""Ship type classification from movement features."""

from pyspark.sql import DataFrame

from seatrack.functions import geo
from seatrack.functions.clock import HOUR_S, seconds_between, time_slot
from seatrack.functions.sql import exprs
from seatrack.models.training import classify
from seatrack.operators.tracks import TRACK_TIMELINE

# Each edge defines one feature: the fraction of a vessel's fixes where the measure is below that edge.
_BIN_EDGES = {
    "sog": (0.5, 3, 5, 7, 9, 11, 13, 15, 18, 22, 26),
    "moving_sog": (5, 8, 12, 14, 16, 20),
    "gap_s": (8, 15, 25, 45, 120),
    "turn_deg_per_min": (2, 6, 15, 40),
    "sog_change": (0.15, 0.45, 1.5),
    "hours_from_noon": (4, 8),
}


def predict_ship_types(tracks: DataFrame, register: DataFrame) -> DataFrame:
    """Return each tracked vessel's ``split``, ``declared_type`` from the register, and ``predicted_type``."""
    labels = register.selectExpr("mmsi", "ship_type AS declared_type")
    return classify(
        compute_movement_features(tracks).join(labels, "mmsi", "left"),
        "mmsi",
        "declared_type",
        "predicted_type",
    )


def compute_movement_features(tracks: DataFrame) -> DataFrame:
    """Compute a ``features`` array per vessel: distributions of speed, turn rate, reporting rate and time of day.

    The distributions are ratios of counts, so they do not depend on aggregation order.
    """
    hour = time_slot("ts", HOUR_S)
    gap_s = seconds_between("prev_ts", "ts")
    # Whole hours suffice for integer bin edges, and computing them first avoids storing and shuffling positions.
    hours_from_noon = (
        f"int(floor(abs(pmod({hour} + lon / 15, 24) - 12))) AS hours_from_noon"
    )
    motion = tracks.selectExpr("mmsi", "ts", "sog", "cog", hours_from_noon)
    measures = TRACK_TIMELINE.with_previous(motion, ("ts", "sog", "cog")).selectExpr(
        "mmsi",
        "sog",
        "IF(sog >= 0.5, sog, NULL) AS moving_sog",
        f"{gap_s} AS gap_s",
        f"IF(sog >= 0.5, {geo.angle_between('cog', 'prev_cog')} * 60 / {gap_s}, NULL) AS turn_deg_per_min",
        "abs(sog - prev_sog) AS sog_change",
        "hours_from_noon",
    )
    fractions = [
        f"avg(int({measure} < {edge}))"
        for measure, edges in _BIN_EDGES.items()
        for edge in edges
    ]
    features = (
        f"coalesce(double({feature}), -1)"
        for feature in [*fractions, "max(sog)", "count(*)"]
    )
    return measures.groupBy("mmsi").agg(
        *exprs(f"array({', '.join(features)}) AS features")
    )
