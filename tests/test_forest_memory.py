"""Tests for the forest's memory usage in Python workers, using synthetic data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from flatlake.models import forest

CELLS = 20_000
ROWS = 400_000


def test_block_parts_stream_to_python_one_per_batch_in_order(spark, monkeypatch):
    apply_in_arrow = GroupedData.applyInArrow
    part_count = spark.sparkContext.accumulator(0)

    def apply_in_arrow_spy(grouped, merge, schema):
        def checked_merge(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def validate_batches():
                for part, batch in enumerate(batches):
                    if batch["part"].to_pylist() != [part]:
                        raise RuntimeError(
                            f"got the parts {batch['part']} in place of {part}"
                        )
                    part_count.add(1)
                    yield batch

            yield from merge(validate_batches())

        return apply_in_arrow(
            grouped, checked_merge if "roots" in schema else merge, schema
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    df = spark.range(ROWS).selectExpr(
        "id AS row_id", f"id % {CELLS} AS area", "id AS price"
    )
    learner = forest.SparseForestLearner(
        10, 0, seed=0, bootstrap=False, block_cells=2 * CELLS
    )
    fitted = learner.fit(
        df.selectExpr("*", "90 AS size"), {"area": CELLS, "size": None}, "price"
    )
    assert fitted.nodes["mean"].tolist() == [(ROWS - 1) / 2] * 10
    assert part_count.value >= 3


def test_traversal_arrays_use_ten_bytes_per_node():
    nodes = forest._build_leaf_nodes(np.zeros(1000), 0)
    assert sum(
        column.nbytes for column in forest._build_traversal_arrays(nodes)
    ) == 10 * len(nodes)
