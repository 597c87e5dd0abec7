"""Queries that train models and return their predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatrack.models.anomalies import score_movements
from seatrack.models.forecast import forecast_positions
from seatrack.models.routes import cluster_routes
from seatrack.models.ship_types import predict_ship_types
from seatrack.models.verdicts import predict_verdicts
from seatrack.operators.tracks import voyages
from seatrack.plans import inputs
from seatrack.sources.tables import read_table
from seatrack.stores.vessel_register import build_register


def encounter_verdict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a verdict for each watch notice encounter, training on the labelled ones with a 20% holdout."""
    return predict_verdicts(
        read_table(spark, data_dir, "watch_notices"),
        inputs.tracks(spark, data_dir, "sog", "cog"),
    )


def ship_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's type from its movement, training on declared types with a 20% holdout."""
    register_df = build_register(read_table(spark, data_dir, "static_messages"))
    return predict_ship_types(inputs.tracks(spark, data_dir, "sog", "cog"), register_df)


def position_forecast_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2021, 12, 24)
) -> DataFrame:
    """Return five-minute position forecasts and their errors from ``train_before`` onwards."""
    return forecast_positions(
        inputs.tracks(spark, data_dir, "sog", "cog"), train_before
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the voyages in the study area into typical routes."""
    return cluster_routes(voyages(inputs.tracks(spark, data_dir, "sog")))


def abnormal_movement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fix by how anomalous its speed, course and turning are for its location."""
    return score_movements(inputs.tracks(spark, data_dir, "sog", "cog"))
