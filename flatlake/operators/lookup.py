"""Skew-tolerant many-to-one joins against lookup tables of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flatlake.sources.files import get_size_bytes
from flatlake.sources.scratch import new_scratch_path, store

BROADCAST_LIMIT_SETTING = "spark.flatlake.lookup.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Compressed size can greatly understate in-memory size, so assume at least this many bytes per row.
_MIN_ROW_BYTES = 32

# A key is hot if it exceeds this share of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.001
NUM_SALT_BUCKETS = 1024
_SALT_COLUMN = "_salt"


class Lookup:
    """A lookup table with at most one row per ``key``, materialized once so its size is known.

    Tables within the broadcast limit are broadcast to avoid a shuffle. Otherwise both sides are
    shuffled and hot keys are salted. Adaptive query execution alone is not enough: it does not
    optimize a skewed join that is preceded or followed by an aggregation on the same key.

    Key frequencies cannot be computed in advance for a stream, so its hot keys come from the
    table's ``rows_per_key`` column, if one is given.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], rows_per_key: str | None = None
    ):
        spark = table.sparkSession
        limit_bytes = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        path = new_scratch_path(spark, "lookup")
        self.table = store(table, path)
        self.key = list(key)
        self._rows_per_key = rows_per_key
        self._fits_broadcast = (
            get_size_bytes(spark, path) <= limit_bytes
            and self.table.count() * _MIN_ROW_BYTES <= limit_bytes
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. Join key types must match on both sides."""
        if self._fits_broadcast:
            return df.join(broadcast(self.table), self.key, how)

        hot_hashes = (
            self._noted_hot_key_hashes() if df.isStreaming else self._hot_key_hashes(df)
        )
        is_hot = xxhash64(*self.key).isin(hot_hashes)
        # Null keys never match, so they can safely be salted too.
        needs_salt = reduce(Column.__or__, map(isnull, self.key), is_hot)
        # Use a row hash rather than a random number so salts are deterministic across task retries.
        salt = when(
            needs_salt, pmod(F.hash(*df.columns), lit(NUM_SALT_BUCKETS))
        ).otherwise(0)
        salt_values = sequence(lit(0), when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        replicated_df = self.table.withColumn(_SALT_COLUMN, explode(salt_values))
        return (
            df.withColumn(_SALT_COLUMN, salt)
            .join(replicated_df, [*self.key, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    def _noted_hot_key_hashes(self) -> list[int]:
        if self._rows_per_key is None:
            return []
        total_rows = self.table.agg(F.sum(self._rows_per_key)).scalar()
        hot_keys_df = self.table.filter(
            col(self._rows_per_key) > total_rows * HOT_KEY_SHARE
        )
        return [
            key_hash
            for (key_hash,) in hot_keys_df.select(xxhash64(*self.key)).collect()
        ]

    def _hot_key_hashes(self, df: DataFrame) -> list[int]:
        top_k_expr = expr(f"approx_top_k(key_hash, {round(1 / HOT_KEY_SHARE)})")
        hashes_df = df.select(xxhash64(*self.key).alias("key_hash"))
        total_rows, top_k = hashes_df.agg(F.count("*"), top_k_expr).first()
        return [
            key_hash
            for key_hash, count in top_k or ()
            if count > max(1, total_rows * HOT_KEY_SHARE)
        ]


def join_lookup(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table; see ``Lookup``."""
    return Lookup(table, key).join(df, how)
