"""Title terms associated with higher or lower prices, which the price model does not capture."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    get,
    lit,
    log,
    sqrt,
    stddev_samp,
    transform,
)

from flatlake.functions.measures import has_price_and_size, price_per_m2
from flatlake.operators.lookup import join_lookup
from flatlake.plans.market import filter_known_areas
from flatlake.plans.prices import MARKET_KEY
from flatlake.plans.word_votes import tokenize_title
from flatlake.sources.scratch import materialize

MIN_TERM_LISTINGS = 10

# Z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96


def compute_price_signals(
    states: DataFrame, min_listings: int = MIN_TERM_LISTINGS
) -> DataFrame:
    """Compute the price per square metre relative to each listing's area, per listing type and
    title unigram or bigram, as a geometric mean ratio with its confidence interval."""
    log_price = log(price_per_m2()).alias("log_price")
    listings = filter_known_areas(states.filter(has_price_and_size())).select(
        *MARKET_KEY, "title", log_price
    )
    listings = materialize(listings, "homes")
    market_means = listings.groupBy(*MARKET_KEY).agg(avg("log_price").alias("level"))

    words = col("words")
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    terms = (
        join_lookup(listings, market_means, MARKET_KEY)
        .withColumn("words", tokenize_title())
        .select(
            *MARKET_KEY,
            (col("log_price") - col("level")).alias("deviation"),
            explode(array_distinct(concat(words, array_compact(bigrams)))).alias(
                "term"
            ),
        )
    )
    mean = avg("deviation")
    margin = _CONFIDENCE_Z_SCORE * stddev_samp("deviation") / sqrt(count("*"))
    signals = terms.groupBy("listing_type", "term").agg(
        count("*").alias("listing_count"),
        count_distinct("area").alias("area_count"),
        exp(mean).alias("price_ratio"),
        exp(mean - margin).alias("ratio_low"),
        exp(mean + margin).alias("ratio_high"),
    )
    return signals.filter(col("listing_count") >= min_listings)
