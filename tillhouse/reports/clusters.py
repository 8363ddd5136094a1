"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.plans.star import open_star
from tillhouse.reports.customers import purchase_totals
from tillhouse.sources.scratch import keeping_only_result, materialize

# K-means converges once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.02


def cluster_customers(
    sales: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each known customer a `cluster_no` using k-means on standardised RFM features."""
    totals = materialize(
        cast_decimals_to_double(
            purchase_totals(sales).select(
                "customer_id", "last_order", "orders", "revenue"
            )
        )
    )
    (latest_order_date,) = totals.select(F.max("last_order").cast("date")).first()
    recency = F.datediff(F.lit(latest_order_date), "last_order").alias("recency_days")
    customers = totals.select("customer_id", recency, "orders", "revenue")
    # Fall back to a single cluster when there are fewer than two distinct points, which MLlib cannot fit.
    single_cluster = customers.withColumn("cluster_no", F.lit(0))
    if latest_order_date is None:
        return single_cluster

    # Log-transform orders and revenue, or one reseller would form its own cluster with everyone else in another.
    features = F.array(
        F.col("recency_days"),
        F.log1p("orders"),
        F.log1p(F.greatest("revenue", F.lit(0))),
    )
    features_df = customers.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features_df
    )
    if not scaler.std.numNonzeros():
        return single_cluster
    scaled = scaler.transform(features_df)
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=_TOLERANCE,
        predictionCol="cluster_no",
    ).fit(scaled)
    return model.transform(scaled).drop("point", "features")


@keeping_only_result
def customer_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Segment customers into four RFM clusters, a finer split than new versus returning."""
    return cluster_customers(open_star(spark, path).lines())
