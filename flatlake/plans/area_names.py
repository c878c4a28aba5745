"""Learn the area name boundary in each slug, instead of always splitting after three words.

A slug is an area name followed by an optional location detail. When some listings omit the detail,
the name appears both as a full slug and as a prefix of others, which reveals the boundary. These
attested slugs provide training data on which words end a name and which start a detail, which is
used to infer the boundary in the remaining slugs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    log,
    lower,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    when,
)

from flatlake.functions import location
from flatlake.operators.dedup import keep_last_per_key
from flatlake.operators.lookup import join_lookup
from flatlake.sources.scratch import materialize

# A prefix is an area name if at least this share of the URLs that start with it end there. This
# prevents a single truncated URL from turning 'new' into an area.
MIN_ENDING_SHARE = 0.05

_SLUG_KEY = ["city", "slug"]
# Features of a candidate boundary. A known word may end a name or start a detail, and an unseen
# street name can still be detected from a known word after it.
_BOUNDARY_FEATURES = ("name_words", "last_word", "next_word", "word_after_next")


def _count_urls_by_slug(bronze_df: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Count distinct URLs per slug, so that a promoted card counts once."""
    path = regexp_replace(lower("url"), r"(?s)[?#].*", "")
    urls_df = bronze_df.select(
        concat(rtrim(path, lit("/")), lit("/")).alias("url")
    ).distinct()
    url = col("url")
    return (
        urls_df.groupBy(
            location.extract_city(url, cities).alias("city"),
            location.slug(url, cities).alias("slug"),
        )
        .agg(count("*").alias("urls"))
        .filter(col("slug") != "")
    )


def _generate_candidate_boundaries(slugs_df: DataFrame) -> DataFrame:
    """Explode each slug into one row per word, each a candidate end of the area name."""
    words = split("slug", "-")
    position = col("name_words")

    def get_word(offset: int) -> Column:
        return coalesce(get(words, position - 1 + offset), lit(""))

    candidates_df = slugs_df.withColumn(
        "name_words", explode(sequence(lit(1), size(words)))
    )
    return candidates_df.withColumns(
        {
            "area_name": array_join(F.slice(words, 1, position), "-"),
            "last_word": get_word(0),
            "next_word": get_word(1),
            "word_after_next": get_word(2),
        }
    )


def _find_attested_boundaries(candidates_df: DataFrame) -> DataFrame:
    """Select each slug's boundary from names that are both a full slug and a prefix of others.

    If several match, the longer name is a separate area (e.g. 'palm-bay-heights' vs. 'palm-bay'),
    unless its first extra word also starts a location detail in another area.
    """
    exact_match_urls = F.sum(when(col("area_name") == col("slug"), col("urls")))
    names_df = (
        candidates_df.groupBy("city", "area_name")
        .agg(
            (
                (count("*") > 1)
                & (exact_match_urls >= F.sum("urls") * MIN_ENDING_SHARE)
            ).alias("is_name")
        )
        .filter("is_name")
    )
    shortest = F.min(struct("name_words", "area_name", "next_word")).alias("shortest")
    slugs_df = join_lookup(candidates_df, names_df, ["city", "area_name"]).groupBy(
        *_SLUG_KEY
    )
    slugs_df = slugs_df.agg(shortest, F.max("name_words").alias("most_words"))
    slugs_df = materialize(
        slugs_df.select(*_SLUG_KEY, "shortest.*", "most_words"), "attested"
    )

    follows_multiple_areas = (count_distinct("area_name") > 1).alias("opens_details")
    next_words_df = slugs_df.groupBy("next_word").agg(follows_multiple_areas)
    is_detail = col("opens_details") | (location.is_compound(col("next_word")) == 1)
    word_count = when(is_detail, col("name_words")).otherwise(col("most_words"))
    return join_lookup(slugs_df, next_words_df, ["next_word"]).select(
        *_SLUG_KEY, word_count.alias("attested_words")
    )


def _compute_feature_weights(features_df: DataFrame) -> DataFrame:
    """Compute each feature's log-likelihood ratio for true boundaries versus other candidates."""
    is_boundary = col("name_words") == col("attested_words")
    training_df = features_df.filter(col("attested_words").isNotNull())
    positives, negatives = training_df.agg(
        count_if(is_boundary), count_if(~is_boundary)
    ).first()
    base_rate = (positives + 1) / (positives + negatives + 2)
    # Smooth with one pseudo-observation at the base rate to downweight rare features.
    odds = (count_if(is_boundary) + base_rate) / (
        count_if(~is_boundary) + 1 - base_rate
    )
    weight = log(odds / (base_rate / (1 - base_rate)))
    return training_df.groupBy("clue").agg(weight.alias("weight"))


def discover_area_names(
    bronze_df: DataFrame, cities: Sequence[str] = location.ALL_CITIES
) -> DataFrame:
    """Return one row per city and lowercase slug, with its learned area name.

    ``evidence`` is 'attested' if the name occurs as a full slug and 'inferred' if the boundary was
    predicted from word features. ``differs`` flags slugs where the three-word rule disagrees.
    """
    candidates_df = _generate_candidate_boundaries(
        materialize(_count_urls_by_slug(bronze_df, cities), "slugs")
    )
    candidates_df = materialize(
        candidates_df.join(_find_attested_boundaries(candidates_df), _SLUG_KEY, "left"),
        "cuts",
    )

    feature_exprs = [
        concat_ws(":", lit(feature), col(feature).cast("string"))
        for feature in _BOUNDARY_FEATURES
    ]
    features_df = candidates_df.withColumn("clue", explode(array(*feature_exprs)))
    is_attested = col("attested_words").isNotNull()
    scored_df = (
        join_lookup(
            features_df.filter(~is_attested),
            _compute_feature_weights(features_df),
            ["clue"],
            "left",
        )
        .groupBy(*_SLUG_KEY, "urls", "name_words", "area_name")
        .agg(F.sum(coalesce("weight", lit(0.0))).alias("score"))
        .withColumn("closeness", -F.abs(col("name_words") - location.AREA_WORDS))
    )
    inferred_df = keep_last_per_key(
        scored_df, _SLUG_KEY, ["score", "closeness", "name_words"]
    )
    attested_df = candidates_df.filter(col("name_words") == col("attested_words"))

    def format_output(boundaries_df: DataFrame, evidence: str) -> DataFrame:
        slug, name = col("slug"), col("area_name")
        return boundaries_df.select(
            *_SLUG_KEY,
            "urls",
            name,
            "name_words",
            location.location_detail(slug, name).alias("location_detail"),
            lit(evidence).alias("evidence"),
            (name != location.area(slug)).alias("differs"),
        )

    return format_output(attested_df, "attested").unionByName(
        format_output(inferred_df, "inferred")
    )
