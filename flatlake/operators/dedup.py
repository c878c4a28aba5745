"""Deduplication by key, with an explicit ordering to select the retained row.

Each task reduces its rows map-side, so even a hot key covering a third of the input shuffles at
most one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

_KEY_HASH_COLUMN = "_key_hash"
_POSITION_COLUMN = "_place"


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str, Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    # One aggregate per column lets Spark prune the columns that a query does not use.
    column_aggs = {
        name: agg_func(name, sort_key) for name in df.columns if name not in key_cols
    }
    agg_exprs = [expr.alias(name) for name, expr in (column_aggs | extra_aggs).items()]
    # String aggregation sorts by key. URLs share long prefixes, so a leading hash sorts faster.
    return (
        df.groupBy(xxhash64(*key_cols).alias(_KEY_HASH_COLUMN), *key_cols)
        .agg(*agg_exprs)
        .drop(_KEY_HASH_COLUMN)
    )


def keep_first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``. Null keys compare equal.

    ``extra_aggs`` are computed over all rows for the key and add or replace columns.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, min_by, extra_aggs)


def deduplicate_whole_rows(
    df: DataFrame, key_cols: Sequence[str], order_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``keep_first_per_key``, but cheaper for rows with strings when all columns are needed.

    Rows are shuffled intact, rather than as one aggregate per column, each with a copy of
    ``order_col``. Spark applies the one-row group limit both before and after the shuffle.

    Columns in ``sum_cols`` are replaced by their per-key sums. Sums need every row, which disables
    the group limit, so the caller must pre-aggregate hot keys.
    """
    window = Window.partitionBy(_KEY_HASH_COLUMN, *key_cols).orderBy(
        asc_nulls_last(order_col)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {name: F.sum(name).over(unbounded_window) for name in sum_cols}
    hashed_df = df.withColumn(_KEY_HASH_COLUMN, xxhash64(*key_cols))
    ranked_df = hashed_df.withColumns(
        {_POSITION_COLUMN: row_number().over(window), **totals}
    )
    return ranked_df.filter(col(_POSITION_COLUMN) == 1).drop(
        _KEY_HASH_COLUMN, _POSITION_COLUMN
    )


def keep_last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Like ``keep_first_per_key``, but return the last row per key."""
    return _deduplicate_by_key(df, key_cols, order_cols, max_by, extra_aggs)


def exclude_known_keys(
    df: DataFrame, known_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known_df``, using a null-safe anti join."""
    known_keys_df = known_df.select(
        *(col(name).alias(f"known_{name}") for name in key_cols)
    )
    join_condition = [col(name).eqNullSafe(col(f"known_{name}")) for name in key_cols]
    return df.join(known_keys_df, join_condition, "left_anti")
