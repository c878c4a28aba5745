"""Market segments: k-means over the logarithms of size and price per square metre."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from flatlake.functions.measures import price_per_m2
from flatlake.models.concurrent import fit_concurrently
from flatlake.models.price import SEED
from flatlake.sources.scratch import materialize

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("size_numeric", "price_per_m2")
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
# Lloyd's algorithm converges to a local optimum, so keep the best of several initialisations. The
# random one guarantees each point its own segment when there are no more points than segments.
_INITIALISATIONS = (("k-means||", SEED), ("k-means||", SEED + 1), ("random", SEED))


def _standardise_features(listings_df: DataFrame) -> Column | None:
    """Return a vector column of standardised log features, or None if no feature varies."""
    log_cols = [log(name) for name in _FEATURE_COLUMNS]
    moments = listings_df.agg(
        *(
            struct(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
            for col in log_cols
        )
    ).first()
    if not any(stddev for _, stddev in moments):
        return None
    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    return array_to_vector(array(*z_scores))


def assign_market_segments(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a ``segment`` to rows with a positive size, numbered from 1 by ascending mean price."""
    listings_df = features_df.filter(F.col("size_numeric") > 0).select(
        "row_id", "size_numeric", "price", price_per_m2("price").alias("price_per_m2")
    )
    feature_vector = _standardise_features(listings_df)
    if feature_vector is None:
        return listings_df.withColumn("segment", lit(1))

    # Sizes and prices are round numbers, so there are far fewer distinct points than rows.
    points_df = listings_df.groupBy(*_FEATURE_COLUMNS).agg(
        count("*").alias("weight"), F.sum("price").alias("total")
    )
    points_df = materialize(points_df, "points").withColumn("features", feature_vector)

    def fit_kmeans(init: tuple[str, int]) -> tuple[KMeansModel, list[int]]:
        kmeans = KMeans(
            k=num_segments, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = kmeans.setInitMode(init[0]).setSeed(init[1]).fit(points_df)
        means_df = (
            model.transform(points_df)
            .groupBy("prediction")
            .agg(F.sum("total") / F.sum("weight"))
        )
        return model, [
            cluster
            for cluster, _ in sorted(means_df.collect(), key=lambda row: row[::-1])
        ]

    results = fit_concurrently(listings_df.sparkSession, fit_kmeans, _INITIALISATIONS)
    model, clusters_by_price = min(
        results, key=lambda result: (-len(result[1]), result[0].summary.trainingCost)
    )
    segment = array_position(lit(clusters_by_price), F.col("prediction")).cast("int")
    clustered_df = model.transform(listings_df.withColumn("features", feature_vector))
    return clustered_df.select(*listings_df.columns, segment.alias("segment"))
