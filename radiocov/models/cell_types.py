"""Classify and cluster cells based on handset measurements."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from radiocov.config import INDOOR, OUTDOOR
from radiocov.functions.radio import SERVING_DBM
from radiocov.functions.sql import literal, named_exprs
from radiocov.models.learning import format_coefficient, fit_logistic_sql
from radiocov.session import run_concurrently
from radiocov.sources.scratch import materialize

# An indoor system serves nearby handsets, is shielded from other cells, and has no antenna array
# for measuring angle of arrival.
_INDOOR_FEATURES = {
    "mean_level": "avg(ltescrsrp)",
    "mean_quality": "avg(ltescrsrq)",
    "mean_headroom": "avg(ltescphr)",
    "log_range": "log1p(avg(ltesctadv))",
    "share_without_angle": "avg(int(ltescaoa IS NULL))",
    "isolation_db": "avg(ltescrsrp - array_max(neighbours.ltencrsrp))",
}

# Serving RSRP buckets, in dBm, that make up a cell's signal level profile.
PROFILE_BANDS = {
    "share_weak": "< -110",
    "share_low": "BETWEEN -110 AND -101",
    "share_mid": "BETWEEN -100 AND -91",
    "share_good": "BETWEEN -90 AND -81",
    "share_top": ">= -80",
}


def _get_indoor_labels(inventory: DataFrame) -> DataFrame:
    """Return each cell's indoor label, or null if its cover type is unknown or conflicting."""
    any_indoor, any_outdoor = (
        f"any(trim(cover_type) <=> {literal(cover_type)})"
        for cover_type in (INDOOR, OUTDOOR)
    )
    return inventory.groupBy("eci").agg(
        *named_exprs(listed_indoor=f"nullif({any_indoor}, {any_outdoor})")
    )


def predict_indoor_scores(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Predict the probability that each cell is indoor, to impute and validate inventory labels.

    Cells are split into two folds, and each is scored by a model trained on the other, so an
    incorrect cover type cannot leak into its own prediction.
    """
    cells = materialize(
        samples.groupBy("eci")
        .agg(*named_exprs(**_INDOOR_FEATURES))
        .join(_get_indoor_labels(inventory), "eci", "left")
        .selectExpr("*", "int(pmod(eci, 2)) AS fold")
    )

    def fit_out_of_fold(fold: int) -> str:
        train_df = cells.filter(f"fold != {fold}")
        return fit_logistic_sql(
            train_df, "listed_indoor", list(_INDOOR_FEATURES), penalty=0.03
        )

    even_fold_sql, odd_fold_sql = run_concurrently(
        partial(fit_out_of_fold, 0), partial(fit_out_of_fold, 1)
    )
    score = named_exprs(indoor_score=f"IF(fold = 0, {even_fold_sql}, {odd_fold_sql})")
    return cells.select("eci", "fold", "listed_indoor", *score)


def cluster_level_profiles(
    samples: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster cells by their signal level distribution using k-means.

    Clusters are numbered from the weakest profile to the strongest.
    """
    share_exprs = {
        name: f"count_if({SERVING_DBM} {band}) / count(*)"
        for name, band in PROFILE_BANDS.items()
    }
    valid_samples = samples.filter("ltescrsrp IS NOT NULL")
    profiles = materialize(
        valid_samples.groupBy("eci").agg(*named_exprs(**share_exprs))
    )
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster")
    vectors = profiles.select(array_to_vector(array(*share_exprs)).alias("features"))
    # Only the row solver handles having fewer distinct profiles than clusters.
    k_means = KMeans(k=clusters, seed=seed, maxIter=50, tol=1e-3, solver="row")
    centroids = k_means.fit(vectors).clusterCenters()
    centroids.sort(
        key=lambda centroid: sum(band * share for band, share in enumerate(centroid))
    )

    def squared_distance_sql(centroid) -> str:
        pairs = zip(share_exprs, centroid, strict=True)
        return " + ".join(
            f"pow({name} - {format_coefficient(share)}, 2)" for name, share in pairs
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return profiles.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})).cluster AS cluster"
    )
