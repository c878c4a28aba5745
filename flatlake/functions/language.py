"""Detect a title's language from character n-grams, without a labelled dataset.

Each language has a profile of n-gram and script frequencies, built from a sample advert in
``language_samples.txt``. A title is assigned the language under whose profile its n-grams are
most likely. To support another language, add a line to that file.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from flatlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_NGRAM_LENGTH = 4
# Smoothing frequency for n-grams that do not appear in a language's sample.
_UNSEEN_FREQUENCY = 5e-4
_WORD_CACHE_SIZE = 100_000
_WORD_SEPARATOR = r"[^\pL\pM]+"
_WORDS_AT_ONCE = 4096


@cache
def language_samples() -> dict[str, str]:
    """Load the sample advert for each language, keyed by ISO 639-1 code."""
    lines = (
        files(__package__)
        .joinpath("language_samples.txt")
        .read_text("utf-8")
        .splitlines()
    )
    return dict(
        line.split(" ", 1) for line in lines if line and not line.startswith("#")
    )


def _words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(texts), _WORD_SEPARATOR)


def _tokenize_texts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened word ids of all texts, and the word count per text.

    Splitting on whitespace is far cheaper than the regex, which then runs once per distinct token.
    """
    split_texts = pc.ascii_split_whitespace(texts)
    tokens = split_texts.flatten().dictionary_encode()
    words = _words(tokens.dictionary)
    vocabulary = words.flatten().dictionary_encode()
    word_ids = pa.ListArray.from_arrays(words.offsets, vocabulary.indices).take(
        tokens.indices
    )
    word_counts = np.diff(word_ids.offsets.take(split_texts.offsets).to_numpy())
    return vocabulary.dictionary.to_pylist(), word_ids.flatten().to_numpy(), word_counts


def _score_texts(
    table: np.ndarray, word_ids: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Sum the word scores in ``table`` for each text, batching texts with the same word count."""
    scores = np.zeros((len(word_counts), table.shape[1]), table.dtype)
    offsets = np.cumsum(word_counts) - word_counts
    for count in np.unique(word_counts).tolist():
        text_indices = np.flatnonzero(word_counts == count)
        batch_size = math.ceil(_WORDS_AT_ONCE / count)
        for batch_indices in np.split(
            text_indices, range(batch_size, len(text_indices), batch_size)
        ):
            for start in range(0, count, _WORDS_AT_ONCE):
                positions = np.arange(start, min(start + _WORDS_AT_ONCE, count))
                batch_word_ids = word_ids[positions[:, None] + offsets[batch_indices]]
                scores[batch_indices] += table.take(batch_word_ids, axis=0).sum(axis=0)
    return scores


def _extract_features(word: str) -> list[str]:
    """Return each letter's Unicode script and the character n-grams of the space-padded word."""
    scripts = [unicodedata.name(c, "").partition(" ")[0] for c in word if c.isalpha()]
    if not scripts:
        return []
    padded = f" {unicodedata.normalize('NFC', word)} "
    lengths = range(1, _MAX_NGRAM_LENGTH + 1)
    ngrams = [padded[i : i + n] for n in lengths for i in range(len(padded) - n + 1)]
    return scripts + [ngram for ngram in ngrams if ngram != " "]


def _build_language_profiles(samples: list[str]) -> dict[str, np.ndarray]:
    """Compute each feature's log-likelihood per language, relative to an unseen feature."""
    profiles: dict[str, np.ndarray] = {}
    for language_index, words in enumerate(_words(pa.array(samples)).to_pylist()):
        num_letters = sum(map(len, words))
        for feature, count in Counter(
            f for word in words for f in _extract_features(word)
        ).items():
            if feature not in profiles:
                profiles[feature] = np.zeros(len(samples), np.float32)
            profiles[feature][language_index] = math.log1p(
                count / num_letters / _UNSEEN_FREQUENCY
            )
    return profiles


def _label_batches(
    batches: Iterator[pa.Array], samples: dict[str, str]
) -> Iterator[pa.Array]:
    language_codes = pa.array(list(samples))
    profiles = _build_language_profiles(list(samples.values()))
    zero_scores = np.zeros(len(samples), np.float32)

    @lru_cache(_WORD_CACHE_SIZE)
    def score_word(word: str) -> np.ndarray:
        feature_scores = (
            profiles[feature]
            for feature in _extract_features(word)
            if feature in profiles
        )
        # Normalize for length so that one long place name cannot outweigh the shorter words.
        return sum(feature_scores, zero_scores) / math.sqrt(len(word) + 1)

    for batch in batches:
        titles = batch.fill_null("").dictionary_encode()
        vocabulary, word_ids, word_counts = _tokenize_texts(titles.dictionary)
        scores = _score_texts(
            np.array(list(map(score_word, vocabulary))), word_ids, word_counts
        )
        best_indices = pa.array(scores.argmax(axis=1), mask=scores.max(axis=1) <= 0)
        yield language_codes.take(best_indices).take(titles.indices)


def detect_language(text: Column) -> Column:
    """Return the text's ISO 639-1 language code; null if it has no letters in a known script."""
    samples = language_samples()

    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _label_batches(batches, samples)

    return arrow_udf(detect, "string")(make_valid_utf8(text))
