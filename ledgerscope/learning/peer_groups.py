"""Cluster vendors by billing behaviour for peer comparison."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from ledgerscope.functions.money import to_cents
from ledgerscope.operators.ledger import VENDOR
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize

_FEATURES = ("volume", "size", "whole_share")

# k-means can converge to a poor local optimum. Retry with a new seed, up to this many runs in
# total, while the ratio of within-cluster to total sum of squares exceeds the threshold.
_MAX_INITIALIZATIONS = 5
_EARLY_STOP_COST_RATIO = 0.35


def vendor_peer_groups(
    entries: DataFrame, num_groups: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each vendor a ``peer_group`` and compute its ``distance`` from the group's centroid.

    The standardized features are the log entry count, the mean log absolute amount, and the
    fraction of entries with a whole-number amount.
    """
    valid_entries = entries.filter(isnotnull("vendor_id") & isnotnull("amount"))
    vendors = materialize(
        valid_entries.select("entry_id", *VENDOR, "amount")
        .distinct()
        .groupBy(*VENDOR)
        .agg(
            F.count("*").alias("entries"),
            log(F.count("*")).alias("volume"),
            avg(log1p(F.abs("amount"))).alias("size"),
            avg((to_cents(col("amount")) % 100 == 0).cast("int")).alias("whole_share"),
        )
    )
    vendors, total_ss = _standardize_features(vendors)
    if total_ss:
        features_df = vendors.withColumn("features", array_to_vector(array(*_FEATURES)))
        clustered = _fit_best_kmeans(features_df, num_groups, seed, total_ss).transform(
            features_df
        )
    else:
        clustered = vendors.withColumn("peer_group", lit(0))

    # Recompute the centroids because the model's centres predate the final cluster assignment.
    centroids = clustered.groupBy("peer_group").agg(
        *[avg(n).alias(f"mean_{n}") for n in _FEATURES]
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in _FEATURES))
    return join_back(clustered, centroids, "peer_group", "inner").select(
        *VENDOR, "entries", "peer_group", distance.alias("distance")
    )


def _standardize_features(vendors: DataFrame) -> tuple[DataFrame, int]:
    """Return z-scored features (0 for constant features) and their total sum of squares."""
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in _FEATURES]
    count, *stats = vendors.agg(F.count("*"), *stat_exprs).first()
    scaled = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
        if count and stddev > 1e-12
    }
    features = {name: scaled.get(name, lit(0.0)) for name in _FEATURES}
    return vendors.withColumns(features), count * len(scaled)


def _fit_best_kmeans(
    df: DataFrame, num_groups: int, seed: int, total_ss: int
) -> KMeansModel:
    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=num_groups, seed=seed + attempt, tol=0.01, predictionCol="peer_group"
        )
        models.append(kmeans.fit(df))
        if models[-1].summary.trainingCost <= _EARLY_STOP_COST_RATIO * total_ss:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
