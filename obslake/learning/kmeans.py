"""K-means with multiple restarts, since a single run often converges to a poor local optimum."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.session import cached

# A standard deviation below this fraction of the mean's magnitude is floating-point noise.
_ROUNDING_TOLERANCE = 1e-12
_MAX_CONCURRENT_FITS = 8


def standardise(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale `columns` to zero mean and unit variance over `df`. Columns constant up to rounding error become 0."""
    moments = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _ROUNDING_TOLERANCE * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, moments, strict=True)
    ]


def fit_kmeans(
    df: DataFrame, features: Sequence[Column], num_clusters: int, num_runs: int = 16
) -> Column:
    """Fit k-means on the `features` of all rows in `df` and return a cluster assignment expression.

    Selects the lowest-cost fit of `num_runs` seeds. Yields fewer clusters only if there are too few distinct points.
    """
    feature_array = F.array(*features)
    if not df.agg(F.min(feature_array) < F.max(feature_array)).first()[0]:
        return F.lit(0)

    with cached(
        df.select(array_to_vector(feature_array).alias("features"))
    ) as features_df:

        @inheritable_thread_target(df.sparkSession)
        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=num_clusters, seed=seed, initSteps=num_clusters, tol=1e-2
            ).fit(features_df)

        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            best_model = min(
                pool.map(fit, range(num_runs)),
                key=lambda model: model.summary.trainingCost,
            )

    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = F.array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
