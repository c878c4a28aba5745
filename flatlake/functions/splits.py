"""Deterministic train, test and validation splits based only on a row's key.

A random split depends on the input partitioning and can put two prices for the same listing in
different splits. Hashing the key avoids both problems.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, conv, lit, md5, substring

TRAINING_TENTHS = 8
NUM_FOLDS = 3


def split_number(key: Column) -> Column:
    """Return the first 32 bits of the key's MD5 digest, treating null as an empty string."""
    digest = md5(coalesce(key, lit("")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(key: Column) -> Column:
    return split_number(key) % 10 < TRAINING_TENTHS


def assign_fold(key: Column) -> Column:
    return (split_number(key) % NUM_FOLDS).cast("int")
