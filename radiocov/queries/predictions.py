"""Queries for scoring, clustering and forecasting models trained on the measurements."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.models import cell_types, forecast, voice_loss
from radiocov.sources.tables import read_table


def voice_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's risk of uplink voice packet loss, whether or not a call is active."""
    return voice_loss.predict_voice_loss_risk(read_table(spark, data_dir, "ue_samples"))


def indoor_cell_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each cell is indoor, with its inventory label."""
    samples = read_table(spark, data_dir, "ue_samples")
    return cell_types.predict_indoor_scores(
        samples, read_table(spark, data_dir, "eutrancell_res")
    )


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into five clusters by the shape of their signal level distribution."""
    return cell_types.cluster_level_profiles(read_table(spark, data_dir, "ue_samples"))


def coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's forecast and actual coverage rates for the latest day."""
    return forecast.forecast_coverage(read_table(spark, data_dir, "cmpcounter"))
