"""Group records that are too small and numerous to shuffle as individual rows.

There is a record for nearly every word or byte of a corpus, so as Spark rows they would be many
times larger than the text. Instead, tasks serialize each hash bucket's records into a compressed
payload (the ``parcel`` column), and Spark shuffles the payloads. The bucket count scales with the
input so that a bucket's distinct records always fit in one task. Duplicates of a hot key can still
arrive from every task, so an oversized bucket is compacted incrementally: results for the
duplicates are emitted as they arrive and the records are discarded.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from flatlake.llm.arrays import rebatch_tables, drain_tables, runs

BUCKET_BYTES = 16 * 1024 * 1024

_COMBINED_BYTES = BUCKET_BYTES // 4
_OVERFULL_BYTES = 2 * BUCKET_BYTES
_MAX_TASKS = 2**17
_PAYLOAD_SCHEMA = "bucket long, parcel binary"

ProduceFn = Callable[[pa.RecordBatch], Iterable[pa.Table]]
CombineFn = Callable[[pa.Table], Iterable[pa.Table]]
CompactFn = Callable[[pa.Table], tuple[pa.RecordBatch, pa.Table]]
ConsumeFn = Callable[[pa.Table], pa.RecordBatch]


def _serialize_records(records: pa.Table) -> bytes:
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_integer(field.type)
            else "DELTA_LENGTH_BYTE_ARRAY"
        )
        for field in records.schema
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the bucket id and deserialized records of each payload."""
    for batch in batches:
        for bucket, payload in zip(batch["bucket"].to_pylist(), batch["parcel"]):
            yield bucket, pq.ParquetFile(payload.as_buffer()).read(use_threads=False)


def reduce_bucket(
    tables: Iterable[pa.Table], compact: CompactFn, consume: ConsumeFn
) -> Iterator[pa.RecordBatch]:
    """Yield the results for one bucket. When the buffer exceeds its size limit, ``compact`` returns
    the results that are already final and the records to retain; ``consume`` gets the last buffer.
    """
    buffer = []
    buffer_bytes = 0
    max_bytes = _OVERFULL_BYTES
    for records in tables:
        if buffer_bytes > max_bytes:
            results, retained = compact(drain_tables(buffer))
            buffer = [retained]
            buffer_bytes = retained.nbytes
            max_bytes = max(max_bytes, 2 * retained.nbytes)
            yield results
        buffer.append(records)
        buffer_bytes += records.nbytes
    yield consume(drain_tables(buffer))


@dataclass(frozen=True)
class Buckets:
    """Hash buckets for records of integers and bytes, with the unsigned hash in column ``key``.

    A task splits each buffer into at most ``fan_out`` payloads, which keeps them large enough to
    compress well. With more buckets than that, records are routed through multiple shuffle stages.
    """

    count: int
    fan_out: int = 1024

    @classmethod
    def holding(cls, spark: SparkSession, total_bytes: float) -> "Buckets":
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(max(num_partitions, math.ceil(total_bytes / BUCKET_BYTES)))

    def keys(self, hashes: np.ndarray, extra_bits: int) -> np.ndarray:
        """Truncate ``hashes`` to the bits needed to select a bucket, plus ``extra_bits``."""
        return hashes >> max(0, 64 - self.count.bit_length() - extra_bits)

    def exchange(
        self,
        rows: DataFrame,
        produce: ProduceFn,
        combine: CombineFn,
        compact: CompactFn,
        consume: ConsumeFn,
        schema: str,
    ) -> DataFrame:
        """Map ``rows`` to records with ``produce``, shuffle, and reduce buckets with ``consume``.

        ``combine`` is a map-side combiner applied to each buffer before the shuffle. A retried task
        must rebuild the same buffers, so ``rows`` must have a deterministic order, as a stored
        table or sorted partitions do. For ``compact``, see ``reduce_bucket``.
        """

        def map_and_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            records = chain.from_iterable(map(produce, batches))
            return chain.from_iterable(
                map(combine, rebatch_tables(records, _COMBINED_BYTES))
            )

        def forward_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            return (records for _, records in _deserialize_records(batches))

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in groupby(_deserialize_records(batches), itemgetter(0)):
                yield from reduce_bucket(
                    (records for _, records in group), compact, consume
                )

        bucket_span = 1
        while bucket_span * self.fan_out < self.count:
            bucket_span *= self.fan_out
        payloads = self._send(rows, map_and_combine, bucket_span)
        while bucket_span > 1:
            bucket_span //= self.fan_out
            payloads = self._send(payloads, forward_records, bucket_span)
        return payloads.mapInArrow(reduce_partition, schema)

    def _send(
        self, rows: DataFrame, read_records: Callable, bucket_span: int
    ) -> DataFrame:
        """Shuffle a payload per ``bucket_span`` adjacent buckets to its first record's bucket."""

        def build_payloads(records: pa.Table) -> pa.RecordBatch:
            buckets = (records["key"].to_numpy() % self.count).view(np.int64)
            group_ids = (buckets // bucket_span).astype(np.min_scalar_type(self.count))
            order = np.argsort(group_ids, kind="stable")
            starts, _ = runs(group_ids[order])
            payloads = [
                _serialize_records(records.take(indices))
                for indices in np.split(order, starts[1:])
            ]
            return pa.record_batch(
                {"bucket": buckets[order[starts]], "parcel": payloads}
            )

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                build_payloads,
                rebatch_tables(read_records(batches), BUCKET_BYTES - _COMBINED_BYTES),
            )

        num_partitions = min(self.count, _MAX_TASKS)
        partition_id = floor(col("bucket") * num_partitions / self.count).cast("int")
        payloads = rows.mapInArrow(
            serialize_partition, _PAYLOAD_SCHEMA
        ).repartitionById(num_partitions, partition_id)
        return payloads.sortWithinPartitions("bucket", "parcel")
