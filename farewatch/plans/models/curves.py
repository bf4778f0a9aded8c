"""Cluster routes by their advance-purchase fare curves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, log, when

from farewatch.plans.market.offers import filter_usable_offers
from farewatch.sources.workspace import materialize

# Inclusive lower bound of `advance_days` for each band.
BAND_STARTS = {"band_1": 0, "band_2": 7, "band_3": 21, "band_4": 45}

_MAX_SEED_ATTEMPTS = 20


def route_profiles(offers: DataFrame) -> DataFrame:
    """Return each route's mean log price per band, centered on the unweighted mean of its bands.

    Routes without offers in every band are dropped.
    """
    days_ahead = col("advance_days")
    bands = list(BAND_STARTS)
    band = coalesce(
        *(
            when(days_ahead >= start, name)
            for name, start in reversed(BAND_STARTS.items())
        )
    )
    band_means = (
        filter_usable_offers(offers, "route")
        .where(days_ahead >= 0)
        .select("route", band.alias("band"), log("price").alias("level"))
        .groupBy("route")
        .agg(
            *(
                avg(when(col("band") == name, col("level"))).alias(name)
                for name in bands
            )
        )
        .dropna()
    )
    route_mean = sum(map(col, bands)) / len(bands)
    return band_means.withColumns({name: col(name) - route_mean for name in bands})


def cluster_routes(offers: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return the route profiles with a k-means `cluster` column, weighting all routes equally.

    The fit runs until assignments converge, and is retried with a new seed if any cluster is empty.
    """
    profiles = materialize(route_profiles(offers), "profiles")
    effective_k = profiles.select(*BAND_STARTS).distinct().limit(n_clusters).count()
    profiles = profiles.withColumn("features", array_to_vector(array(*BAND_STARTS)))
    clustered = profiles.withColumn("cluster", lit(0))
    for seed in range(_MAX_SEED_ATTEMPTS if effective_k > 1 else 0):
        kmeans = KMeans(
            k=effective_k,
            seed=seed,
            initSteps=2 + seed,
            tol=1e-9,
            maxIter=1000,
            predictionCol="cluster",
        )
        model = kmeans.fit(profiles)
        clustered = model.transform(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            break
    return clustered.drop("features")
