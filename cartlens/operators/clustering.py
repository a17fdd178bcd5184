"""Product behaviour clusters: seven standardised sales features, k-means, labels by profile.

The product table has one row per name (catalogue-sized), so each k-means
fit is a short MLlib job.  Ten starts with different seeds run as concurrent
Spark jobs and the lowest within-cluster cost wins.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RAW = ["units", "orders", "reorder_rate", "order_share", "estimated_profit", "restock_priority", "markdown_risk"]
STAPLES, MARKDOWN, LOYALTY, NORMAL = ("High Demand Staples", "Markdown Candidates", "Loyalty / Reorder Items",
                                      "Normal Assortment")
CLUSTER_COLUMNS = ["product_name", "cluster", "cluster_label", "units", "orders", "reorder_rate", "order_share",
                   "estimated_profit", "restock_priority", "markdown_risk", "retail_action"]


def _clean(c: str):
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf")), F.lit(0.0)).otherwise(x)


def cluster_features(strategy: DataFrame) -> DataFrame:
    """z-scores of the seven features (population deviation; a constant column divides by 1)."""
    raw = strategy.select("product_name", *[_clean(c).alias(c) for c in RAW])
    stats = raw.agg(*[F.avg(c).alias(f"_mu_{c}") for c in RAW],
                    *[F.stddev_pop(c).alias(f"_sd_{c}") for c in RAW])
    sd = {c: F.when(F.coalesce(F.col(f"_sd_{c}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))
          for c in RAW}
    return raw.crossJoin(F.broadcast(stats)).select(
        "product_name", *[((F.col(c) - F.col(f"_mu_{c}")) / sd[c]).alias(f"z_{c}") for c in RAW])


def best_kmeans(features: DataFrame, k: int = 4, starts: int = 10, seed: int = 42):
    """Fit k-means from ``starts`` seeds concurrently and return the lowest-cost model."""
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in RAW], outputCol="features").transform(features)

    def fit(s):
        model = KMeans(k=k, seed=s, maxIter=300, tol=1e-12, featuresCol="features").fit(vec)
        return model.summary.trainingCost, s, model

    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        fits = list(pool.map(fit, [seed + i for i in range(starts)]))
    cost, _, model = min(fits, key=lambda t: (t[0], t[1]))
    return model, vec


def cluster_products(strategy: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster id and label per product, with the product's sales figures (no rows below k products)."""
    feats = cluster_features(strategy).persist()
    try:
        if feats.limit(k).count() < k:
            return strategy.sparkSession.createDataFrame([], _schema())
        model, vec = best_kmeans(feats, k, starts, seed)
        assigned = model.transform(vec).select("product_name", F.col("prediction").cast("int").alias("cluster"))
        # Materialise the assignment so the label step and the output agree on one clustering.
        assigned = assigned.checkpoint()
    finally:
        feats.unpersist()
    raw = strategy.select("product_name", *[_clean(c).alias(f"_{c}") for c in RAW])
    means = (assigned.join(raw, "product_name").groupBy("cluster")
             .agg(*[F.avg(f"_{c}").alias(f"m_{c}") for c in ("units", "markdown_risk", "reorder_rate")]))
    every = Window.partitionBy()
    label = (F.when(F.col("m_units") == F.max("m_units").over(every), F.lit(STAPLES))
              .when(F.col("m_markdown_risk") == F.max("m_markdown_risk").over(every), F.lit(MARKDOWN))
              .when(F.col("m_reorder_rate") == F.max("m_reorder_rate").over(every), F.lit(LOYALTY))
              .otherwise(F.lit(NORMAL)))
    labels = means.select("cluster", label.alias("cluster_label"))
    return (assigned.join(F.broadcast(labels), "cluster").join(strategy, "product_name")
            .select(*CLUSTER_COLUMNS))


def cluster_summary(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("products"), F.avg("units").alias("avg_units"),
        F.avg("reorder_rate").alias("avg_reorder_rate"), F.avg("markdown_risk").alias("avg_markdown_risk"))


def _schema() -> str:
    return ("product_name string, cluster int, cluster_label string, units bigint, orders bigint, "
            "reorder_rate double, order_share double, estimated_profit double, restock_priority double, "
            "markdown_risk double, retail_action string")
