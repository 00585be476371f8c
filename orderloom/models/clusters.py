"""Customer segmentation using k-means clustering instead of fixed thresholds."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from orderloom.analytics.customer_value import compute_rfm_metrics
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint

NUM_CLUSTERS = 4
RFM_FEATURES = ("recency_days", "frequency", "monetary")
SEED = 7
# K-means has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase behaviour, without manual thresholds."""
    return cluster_customers(inputs.order_history(spark, source_dir))


def cluster_customers(orders: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each purchasing customer's RFM metrics and k-means `cluster_id`, numbered by ascending spend.

    Features are log-transformed and standardised so that resellers do not each get their own cluster.
    """
    customers = checkpoint(compute_rfm_metrics(orders))
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_FEATURES]
    if not any(customers.agg(*[F.min(x) < F.max(x) for x in log_features]).first()):
        # K-means requires at least two distinct points.
        return customers.withColumn("cluster_id", lit(0))
    features = customers.withColumn("logarithms", array_to_vector(array(*log_features)))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=num_clusters, seed=SEED, tol=CONVERGENCE_TOLERANCE)]
    ).fit(features)
    centroids = model.stages[-1].clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][RFM_FEATURES.index("monetary")],
    )
    cluster_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, cluster_id.cast("int").alias("cluster_id")
    )
