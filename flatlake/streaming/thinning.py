"""A map-side combine for deduplication that lacks one, such as streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_within_arrow_batches(
    df: DataFrame,
    key: Sequence[str],
    order_by: str | None = None,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch, ordered by ``order_by``.

    Without this, a promoted card becomes a hot key that overloads a single task. In ``sum_columns``,
    the retained row holds the total over all rows with its key in the batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(order_by) if order_by else batch
            indexed_rows = pa.table(batch.select([*key, *sum_columns]))
            indexed_rows = indexed_rows.append_column("place", [range(len(batch))])
            groups = indexed_rows.group_by(key, use_threads=False).aggregate(
                aggregations
            )
            batch = batch.take(groups["place_min"].combine_chunks())
            for name in sum_columns:
                field_index = batch.schema.get_field_index(name)
                totals = groups[f"{name}_sum"]
                batch = batch.set_column(
                    field_index, batch.field(field_index), totals.combine_chunks()
                )
            yield batch

    key, aggregations = list(key), [
        ("place", "min"),
        *((name, "sum") for name in sum_columns),
    ]
    return df.mapInArrow(deduplicate_batches, df.schema)
