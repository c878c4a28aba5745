"""Detect a title's language by counting stop word matches."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    element_at,
    explode_outer,
    greatest,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    when,
)

from flatlake.operators.lookup import join_lookup

# Vocabularies up to this size are inlined in the query plan to avoid shuffling titles.
MAX_INLINE_WORDS = 2_000


def tokenize_title() -> Column:
    """Split the lowercased title into tokens of consecutive letters."""
    return regexp_extract_all(lower("title"), lit(r"\p{L}+"), 0)


def _filter_to_vocabulary(words: Column, vocabulary: set[str]) -> Column:
    return F.filter(words, lambda word: word.isin(sorted(vocabulary)))


def _vote_inline(listings: DataFrame, entries: list[Row]) -> DataFrame:
    langs = sorted({entry.lang for entry in entries})
    match_counts = [
        size(
            _filter_to_vocabulary(
                col("listed"), {entry.word for entry in entries if entry.lang == lang}
            )
        )
        for lang in langs
    ]
    matched_words = _filter_to_vocabulary(
        tokenize_title(), {entry.word for entry in entries}
    )
    scored = listings.withColumn("listed", matched_words).withColumn(
        "points", array(*match_counts)
    )
    hits = greatest(array_max("points"), lit(0))
    best_lang = element_at(lit(langs), array_position("points", hits).cast("int"))
    return scored.select(
        "row_id",
        when(hits > 0, best_lang).alias("title_language"),
        hits.cast("bigint").alias("hits"),
    )


def _vote_by_join(listings: DataFrame, language_words: DataFrame) -> DataFrame:
    vocabulary = language_words.groupBy("word").agg(collect_set("lang").alias("langs"))
    tokens = listings.select("row_id", explode_outer(tokenize_title()).alias("word"))
    # Keep unmatched words with a null language, which preserves every row without a second join.
    votes = (
        join_lookup(tokens, vocabulary, ["word"], "left")
        .select("row_id", explode_outer("langs").alias("lang"))
        .groupBy("row_id", "lang")
        .agg(count("lang").alias("hits"))
    )
    best_lang = min_by("lang", struct(-col("hits"), "lang"))
    return votes.groupBy("row_id").agg(
        best_lang.alias("title_language"), F.max("hits").alias("hits")
    )


def detect_language_by_words(
    listings: DataFrame, language_words: DataFrame, inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Return the language matching the most title words per row_id, with the count as ``hits``.

    Ties are broken alphabetically by language code. A title with no matches gets null and 0.
    """
    entries = language_words.take(inline_words + 1)
    if 0 < len(entries) <= inline_words:
        return _vote_inline(listings, entries)
    return _vote_by_join(listings, language_words)
