"""Uplink voice packet loss model, trained on samples with calls and used to score all samples."""

from pyspark.sql import DataFrame

from radiocov.functions.sql import named_exprs
from radiocov.models.learning import IS_HELD_OUT, fit_logistic_sql

_RADIO_FEATURES = ("ltescrsrp", "ltescrsrq", "ltesctadv", "ltescphr", "ltescsinrul")


def predict_voice_loss_risk(samples: DataFrame) -> DataFrame:
    """Predict each sample's packet loss ``risk``, with the ``lossy`` label if it carried a call."""
    labelled = samples.select(
        "*", *named_exprs(held_out=IS_HELD_OUT, lossy="ltescplrulqci1 > 0")
    )
    risk = fit_logistic_sql(
        labelled.filter("NOT held_out"), "lossy", _RADIO_FEATURES, penalty=0.001
    )
    return labelled.select("sample_id", "held_out", "lossy", *named_exprs(risk=risk))
