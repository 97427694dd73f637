"""Models of driving behaviour on each link: speed-spacing regression and speed profile clustering."""

from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, lit

from roadtick.operators.tracks import get_observations
from roadtick.sources.workspace import materialize

SPEED_BAND_EDGES = (0, 5, 10, 15, 20, float("inf"))
_K_MEANS_ATTEMPTS = 20


def fit_speed_to_spacing(
    positions: DataFrame, max_spacing: float = 100.0, min_observations: int = 30
) -> DataFrame:
    """Fit a least-squares regression of speed on spacing (the gap to the vehicle ahead) for each link."""
    observations = get_observations(positions).filter(
        f"spacing > 0 AND spacing <= {max_spacing} AND speed >= 0"
    )
    moments = observations.groupBy("link").agg(
        count("*").alias("n_obs"),
        covar_pop("speed", "spacing").alias("covariance"),
        *[avg(name).alias(f"mean_{name}") for name in ("speed", "spacing")],
        # Floating-point error can give a constant column a nonzero variance, so compare min and max instead.
        expr("if(min(speed) < max(speed), var_pop(speed), null) AS var_speed"),
        expr("if(min(spacing) < max(spacing), var_pop(spacing), null) AS var_spacing"),
    )
    slope_sql = "if(var_speed IS NULL, 0, try_divide(covariance, var_spacing))"
    return moments.filter(
        f"n_obs >= {min_observations} AND var_spacing IS NOT NULL"
    ).selectExpr(
        "link",
        "n_obs",
        f"{slope_sql} AS slope",
        f"mean_speed - {slope_sql} * mean_spacing AS intercept",
        "try_divide(covariance * covariance, var_speed * var_spacing) AS r_squared",
    )


def compute_speed_profiles(
    positions: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Compute each link's ``profile``, a normalized speed histogram with bins from ``SPEED_BAND_EDGES``."""
    band_shares_sql = ", ".join(
        f"count_if(speed >= {low} AND speed < double('{high}')) / count(*)"
        for low, high in pairwise(SPEED_BAND_EDGES)
    )
    profiles = (
        get_observations(positions)
        .filter("speed >= 0")
        .groupBy("link")
        .agg(count("*").alias("n_obs"), expr(f"array({band_shares_sql}) AS profile"))
    )
    return profiles.filter(col("n_obs") >= min_observations).drop("n_obs")


def cluster_by_speed(
    positions: DataFrame, n_clusters: int = 4, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Group links into at most ``n_clusters`` clusters using k-means on their speed profiles.

    Raises ``RuntimeError`` if k-means does not converge within ``max_steps`` or every attempt leaves a cluster empty.
    """
    link_profiles = materialize(compute_speed_profiles(positions))
    # Sparsely observed links often share a profile, so deduplicate profiles and weight them by frequency.
    weighted_profiles = materialize(
        link_profiles.groupBy("profile").agg(count("*").alias("weight"))
    )
    n_clusters = min(n_clusters, weighted_profiles.count())
    if n_clusters < 2:
        return link_profiles.withColumn("cluster", lit(0))

    features = array_to_vector(col("profile"))
    k_means = KMeans(
        k=n_clusters,
        weightCol="weight",
        predictionCol="cluster",
        maxIter=max_steps,
        tol=1e-3,
    )
    # Random initialization can leave a cluster empty; if so, retry with the next seed.
    for attempt_seed in range(seed, seed + _K_MEANS_ATTEMPTS):
        model = k_means.setSeed(attempt_seed).fit(
            weighted_profiles.withColumn("features", features)
        )
        if model.summary.numIter >= max_steps:
            raise RuntimeError(
                f"The clusters have not settled after {max_steps} steps."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(link_profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"Each of {_K_MEANS_ATTEMPTS} starts left a cluster empty; ask for fewer."
    )
