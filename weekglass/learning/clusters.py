"""K-means customer clustering on recency, frequency and spend (RFM), for comparison with the rule-based segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.session import run_concurrently
from weekglass.sources.scratch import checkpoint

NUM_CLUSTERS = 7
NUM_KMEANS_RUNS = 3
MIN_TASKS = 8
CUSTOMERS_PER_TASK = 250_000
FEATURE_EXPRESSIONS = {
    "recency": "log1p(recency_days)",
    "orders": "log(frequency)",
    "spend": "log1p(greatest(monetary, 0))",
}


def standardise(customers: DataFrame) -> DataFrame:
    """Add the three RFM features, scaled to zero mean and unit variance. A constant feature becomes 0."""
    features = customers.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items())
    )
    stats_template = "struct(avg({0}) AS mean, if(min({0}) < max({0}), stddev_pop({0}), 0) AS spread) AS {0}"
    stats = (F.expr(stats_template.format(name)) for name in FEATURE_EXPRESSIONS)
    return features.withColumn(
        "scales", features.agg(F.struct(*stats)).scalar()
    ).selectExpr(
        *customers.columns,
        *(
            f"zeroifnull(try_divide({name} - scales.{name}.mean, scales.{name}.spread)) AS {name}"
            for name in FEATURE_EXPRESSIONS
        ),
    )


def cluster_customers(
    customers: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each customer's `cluster` and `distance` to its centroid, using the best of several k-means runs."""
    features = checkpoint(
        standardise(customers).select("user_pseudo_id", "segment", *FEATURE_EXPRESSIONS)
    )
    assigned = _assign_clusters(features, num_clusters)
    centroids = assigned.groupBy("cluster").agg(
        F.struct(*(F.avg(name).alias(name) for name in FEATURE_EXPRESSIONS)).alias(
            "centre"
        )
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in FEATURE_EXPRESSIONS
    )
    return assigned.join(F.broadcast(centroids), "cluster").selectExpr(
        "user_pseudo_id", "segment", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(features: DataFrame, num_clusters: int) -> DataFrame:
    num_rows = features.count()
    if num_rows == 0:
        return features.withColumn("cluster", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(features)
    # Initial centroids are sampled by row position, so partitioning and row order must depend only on the data.
    num_partitions = max(MIN_TASKS, num_rows // CUSTOMERS_PER_TASK)
    partitioned = vectors.repartition(
        num_partitions, "user_pseudo_id"
    ).sortWithinPartitions("user_pseudo_id")
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster")
        for seed in range(NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, partitioned) for estimator in estimators),
    )
    # Round the cost so floating-point noise doesn't break ties between runs that found the same clusters.
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 6)
    )
    return best_model.transform(vectors).drop("features")
