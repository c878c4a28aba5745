"""Deduplicate and repartition rows for a partitioned write in a single shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod

from flatlake.operators.dedup import deduplicate_whole_rows
from flatlake.sources.tables import create_literal_table
from flatlake.streaming.thinning import deduplicate_within_arrow_batches

# Bounds on the target rows per task. A task can receive 2x the target, or 3x with a hot key.
MIN_ROWS_PER_TASK = 10_000
MOST_TASK_ROWS = 250_000

_TASK, _TASKS = "_task", "_tasks"


def deduplicate_for_partitioned_write(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    partition_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Like ``keep_first_per_key``, but a write by ``partition_cols`` needs no further shuffle.

    ``partition_cols`` must be a subset of ``key``, with few enough values for a directory each. A
    small partition goes to one task, while a large one is split across as many as it needs. The
    bigint columns in ``sum_cols`` are replaced by their per-key sums.

    Pass precomputed ``sizes`` to skip a counting pass: each partition's values followed by its row
    count. These only affect which task a row is assigned to.
    """
    if sizes is None:
        sizes = rows.groupBy(*partition_cols).count()
    spark = rows.sparkSession
    partition_counts = sizes.collect()
    rows_per_core = (
        sum(row[-1] for row in partition_counts)
        // spark.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), MOST_TASK_ROWS)
    assignments, offset = [], 0
    for *values, count in partition_counts:
        # Start at the next task if this partition would overflow the current one.
        if offset % rows_per_task + count > rows_per_task:
            offset = math.ceil(offset / rows_per_task) * rows_per_task
        assignments.append(
            (*values, offset // rows_per_task, math.ceil(count / rows_per_task))
        )
        offset += count
    schema = f"{rows.select(*partition_cols).schema.toDDL()}, {_TASK} int, {_TASKS} int"
    assignments = broadcast(create_literal_table(spark, assignments, schema))

    # Pre-shuffle deduplication sends every row through Python, so it is only worthwhile when a hot
    # key could overload a task. A key's row count is bounded by the size of its partition.
    if any(count > 2 * MOST_TASK_ROWS for *_, count in partition_counts):
        rows = deduplicate_within_arrow_batches(rows, key, order, sum_cols)
    task_id = coalesce(col(_TASK) + pmod(F.hash(*key), _TASKS), lit(0))
    assigned_df = (
        rows.join(assignments, list(partition_cols), "left")
        .withColumn(_TASK, task_id)
        .drop(_TASKS)
    )
    repartitioned_df = assigned_df.repartitionById(offset // rows_per_task + 1, _TASK)
    return deduplicate_whole_rows(
        repartitioned_df, [_TASK, *key], order, sum_cols
    ).select(*rows.columns)
