"""Unsupervised clustering of vessel-days by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct, when

from wakeline.models.classify import SEED
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import STATIONARY_THRESHOLD_KN, with_legs

FEATURES = ("distance_m", "sog_mean", "sog_max", "still_share")
MIN_SPEED_READINGS_PER_DAY = 10


def compute_daily_features(fixes: DataFrame) -> DataFrame:
    """Compute distance, mean and max speed, and stationary fraction per vessel-day.

    Days with too few speed readings are dropped.
    """
    return (
        with_legs(fixes)
        .groupBy("mmsi", "day")
        .agg(
            count("sog").alias("n_speeds"),
            F.sum(when(col("is_leg"), col("step_m")).otherwise(0.0)).alias(
                "distance_m"
            ),
            avg("sog").alias("sog_mean"),
            F.max("sog").alias("sog_max"),
            avg((col("sog") < STATIONARY_THRESHOLD_KN).cast("int")).alias(
                "still_share"
            ),
        )
        .filter(col("n_speeds") >= MIN_SPEED_READINGS_PER_DAY)
        .drop("n_speeds")
    )


def cluster_days(vessel_days: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Add a k-means ``cluster`` fitted on standardised features, numbered by distance travelled."""
    vessel_days = checkpoint(vessel_days)
    feature_stats = vessel_days.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return vessel_days.withColumn("cluster", lit(0))
    features_df = vessel_days.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_clusters, maxIter=40, tol=0.005, seed=SEED).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *vessel_days.columns, cluster_ranks[col("prediction")].alias("cluster")
    )
