"""Cluster job titles into families with similar pay, remote work and seniority."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from wagemill.operators.percentiles import exact_percentiles
from wagemill.schemas import INT
from wagemill.session import materialize

_CLUSTER_FEATURES = ("median_salary", "remote_ratio_mean", "senior_share")
_SENIOR_LEVELS = ("SE", "EX")
# Stop restarting k-means once within-cluster variance is at most this fraction of the total.
_ACCEPTABLE_COST_RATIO = 0.5


def build_title_profiles(salaries: DataFrame, min_jobs: int = 10) -> DataFrame:
    """Compute exact median pay, mean remote ratio and senior share per title with enough rows."""
    medians = exact_percentiles(
        salaries, ["job_title"], "salary_in_usd", {"median_salary": 0.5}
    )
    means = salaries.groupBy("job_title").agg(
        count("*").alias("total_jobs"),
        avg("remote_ratio").alias("remote_ratio_mean"),
        avg(col("experience_level").isin(*_SENIOR_LEVELS).cast(INT)).alias(
            "senior_share"
        ),
    )
    return (
        means.filter(col("total_jobs") >= min_jobs)
        .join(medians, "job_title")
        .select("job_title", "total_jobs", *_CLUSTER_FEATURES)
    )


def assign_families(
    profiles: DataFrame, num_families: int = 5, max_attempts: int = 8
) -> DataFrame:
    """Run k-means on the standardised features and add each profile's cluster as ``family``.

    There are fewer than ``num_families`` clusters only if there are fewer distinct profiles.
    """
    materialized = materialize(profiles)
    num_clusters = (
        materialized.select(*_CLUSTER_FEATURES).distinct().limit(num_families).count()
    )
    if num_clusters < 2:
        return materialized.withColumn("family", lit(0))

    num_titles, means, stddevs = materialized.agg(
        count("*"),
        array(*map(avg, _CLUSTER_FEATURES)),
        array(*map(stddev_pop, _CLUSTER_FEATURES)),
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(_CLUSTER_FEATURES, means, stddevs, strict=True)
        if stddev > 0
    ]
    features = materialized.withColumn("features", array_to_vector(array(*z_scores)))
    model = _fit_best_kmeans(
        features,
        num_clusters,
        max_attempts,
        _ACCEPTABLE_COST_RATIO * num_titles * len(z_scores),
    )
    family = col("prediction").cast(INT).alias("family")
    return model.transform(features).select(*profiles.columns, family)


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, max_attempts: int, acceptable_cost: float
) -> KMeansModel:
    """Return the best k-means fit, restarting after an empty cluster or a poor local optimum."""
    attempts = []
    for seed in range(max_attempts):
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=200, tol=0.003
        )
        model = kmeans.fit(features)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((num_empty, model.summary.trainingCost, seed, model))
        if not num_empty and model.summary.trainingCost <= acceptable_cost:
            break
    return min(attempts)[-1]
