"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from flatlake.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row number, below the partition ID.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column], output_col: str, first: int = 1
) -> DataFrame:
    """Add a global row number as the int column ``output_col``. ``order_cols`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "ranked"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate(
            (partition_sizes.get(idx, 0) for idx in partition_ids), initial=first
        )
    )
    row_number = get(lit(offsets), partition_id) + col(output_col) % (1 << _ROW_BITS)
    return indexed_df.withColumn(output_col, row_number.cast("int"))


def get_top_rows(
    df: DataFrame, order_cols: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, with a 1-based row number in ``output_col``."""
    top_df = df.orderBy(*order_cols).limit(n)
    return top_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_cols))
    )
