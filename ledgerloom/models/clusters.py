"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
)

from ledgerloom.functions.period import Period
from ledgerloom.sources.scratch import materialize

NUM_CLUSTERS = 5

# The fit has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
# A standard deviation below this is floating-point summation error, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def buying_habits(sales: DataFrame, period: Period) -> DataFrame:
    """Compute each customer's RFM metrics: days from last sale to period end, number of sales and revenue."""
    return (
        sales.filter(period.holds("transaction_date") & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            datediff(lit(period.last_day), F.max("transaction_date")).alias(
                "recency_days"
            ),
            count("*").alias("sales"),
            F.sum("total_usd").alias("revenue_usd"),
        )
    )


def with_cluster(
    rfm_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Add each customer's k-means `cluster`, numbered from 0 in ascending order of spend.

    Sales and revenue are log-transformed, and all three features are standardised so that they have
    equal weight.
    """
    rfm_df = materialize(rfm_df, "buying-habits")
    features = _standardised_features(
        rfm_df, [col("recency_days"), log("sales"), log("revenue_usd")]
    )
    if features is None:
        return rfm_df.withColumn("cluster", lit(0))
    features_df = rfm_df.withColumn("features", array_to_vector(features))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=3,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=100,
        solver="row",
    ).fit(features_df)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster_rank = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, cluster_rank.cast("int").alias("cluster")
    )


def _standardised_features(df: DataFrame, features: list[Column]) -> Column | None:
    """Return an array of the features' z-scores (0 for a constant feature), or None if `df` is empty."""
    stats = df.select(
        [array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if None in stats[0]:
        return None
    return array(
        [
            (feature - mean) / stddev if stddev > _ZERO_VARIANCE_TOLERANCE else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats, strict=True)
        ]
    )
