"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import date_literal
from tierline.operators.aggregate import summarize
from tierline.plans.sales import IS_SALE
from tierline.session import materialize

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with sales up to ``as_of``, numbering ``segment`` by ascending mean revenue.

    The RFM features span orders of magnitude, so they are log-transformed and standardised before
    running k-means.
    """
    as_of_expr = date_literal(as_of)
    customers = materialize(
        summarize(
            orders.filter(
                f"{IS_SALE} AND customer_id IS NOT NULL AND order_date <= {as_of_expr}"
            ),
            ["customer_id"],
            recency_days=f"datediff({as_of_expr}, max(order_date))",
            order_count="count(*)",
            revenue="sum(amount)",
        )
    )
    # A sum of finite amounts can still overflow.
    log_features = [f"log1p(least({feature}, 1e308))" for feature in RFM_FEATURES]
    num_customers, *feature_stats = customers.selectExpr(
        "count(*)",
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_features),
    ).first()
    if num_customers < 2:
        return customers.selectExpr("*", "1 AS segment")

    scaled_features = F.array(
        *(
            (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
            for expr, (mean, stddev) in zip(log_features, feature_stats)
        )
    )
    features_df = customers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=1, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    clustered = model.transform(features_df)

    cluster_means = summarize(clustered, ["cluster"], revenue="avg(revenue)").collect()
    ranked_clusters = ", ".join(
        str(row.cluster) for row in sorted(cluster_means, key=lambda row: row.revenue)
    )
    return clustered.selectExpr(
        "customer_id",
        *RFM_FEATURES,
        f"int(array_position(array({ranked_clusters}), cluster)) AS segment",
    )
