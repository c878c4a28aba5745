"""Co-locate identical windows across documents for the two substring deduplication operators.

Each window contains an anchor that depends only on the window's content. Consecutive windows
usually share an anchor and are shuffled to its bucket as one text segment. This co-locates
identical windows, including their bytes, while shuffling a few times the text size instead of 50x.

Three steps prevent bucket skew when many documents share a passage. First, each task deduplicates
its segments and sends only the first to the anchor's bucket. The others are marked as repeats if
their id is greater, or inherit the first one's result if they are in the same document. Second,
segments whose anchor is frequent across the corpus are split into single windows, which are
partitioned by the hash of the whole window. Third, a bucket that receives the same segment from
many tasks retains only the one with the smallest id.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, lit, struct, when

from flatlake.llm.arrays import (
    columns,
    mix_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_weight,
    runs,
)
from flatlake.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize,
    count_text_bytes,
)
from flatlake.llm.key_matching import hashes_isin
from flatlake.llm.parcels import Buckets
from flatlake.llm.spans import (
    SPANS_SCHEMA,
    Spans,
    flatten_spans,
    merge_spans,
    propagate_spans,
    nest_spans,
)
from flatlake.llm.units import CHUNK_BYTES, Units, iter_text_chunks
from flatlake.sources.tables import spread

# Approximate size of the shuffle records per byte of input text.
_RECORD_BYTES_PER_BYTE = 6
_SPARE_BITS = 24
_SEGMENT_BATCH_SIZE = 4096
_MAX_FREQUENT_ANCHORS = 2**20
_FEWEST_FREQUENT = 1000
_COUNT_STEP = 64
# Windows starting in [start, end) are repeats. If ``shift`` is nonzero, they instead inherit the
# result of the identical windows ``shift`` positions earlier in the same document.
_WINDOW_RUN_SCHEMA = "doc_id long, variant long, start long, end long, shift long"


class Segments(NamedTuple):
    """Contiguous ranges of a batch's ``Units`` whose windows share an anchor."""

    rows: np.ndarray
    positions: np.ndarray
    widths: np.ndarray
    anchor_hashes: np.ndarray
    anchor_offsets: np.ndarray


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Strategy for anchoring windows of ``window`` units and comparing them after the shuffle."""

    window: int

    @abstractmethod
    def units(self, texts: pa.Array) -> Units:
        """Split documents, or segments extracted from them, into units."""

    @abstractmethod
    def segments(self, units: Units, docs: pa.RecordBatch) -> Segments:
        """Return segments covering every window of ``docs`` that may occur elsewhere."""

    @abstractmethod
    def repeated_windows(
        self,
        units: Units,
        groups: np.ndarray,
        doc_ids: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment and offset of windows also found in their group with a smaller id.

        ``groups`` holds the group index of each segment's key, in ascending order.
        """


def select_comparable_texts(docs: DataFrame) -> DataFrame:
    """Select the key and text of rows with a non-null id, in deterministic order.

    ``variant`` is 0 unless the id is duplicated, to avoid adding overhead to every segment.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        texts = spread(texts).withColumn("variant", lit(0).cast("long"))
    else:
        variant = (
            when(col("count").isNull(), 0).otherwise(col("variant")).alias("variant")
        )
        texts = (
            texts.distinct()
            .join(duplicate_ids, "doc_id", "left")
            .select("doc_id", variant, "text")
        )
        texts = materialize(texts, "distinct-texts")
    return texts.sortWithinPartitions(*DOCUMENT_KEY)


def _iter_segments(
    finder: RepeatFinder, batch: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, Units, Segments]]:
    for chunk in iter_text_chunks(batch["text"]):
        docs = batch[chunk]
        units = finder.units(docs["text"])
        yield docs, units, finder.segments(units, docs)


def _frequent_anchors(
    texts: DataFrame, finder: RepeatFinder, buckets: int
) -> np.ndarray:
    """Return the hashes of anchors that have more segments than an average bucket.

    These hot keys only affect partitioning, so it is safe to cap their number. Each batch
    stochastically rounds its counts to a multiple of ``_COUNT_STEP``. Most round to zero and are
    not shuffled, but the sums remain unbiased even for an anchor spread across many batches.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_chunks = [
                segments.anchor_hashes
                for _, _, segments in _iter_segments(finder, batch)
            ]
            hashes = np.sort(np.concatenate(hash_chunks)).view(np.int64)
            starts, counts = runs(hashes)
            jitter = mix_hash(hashes[starts] ^ batch["doc_id"][0].as_py()) % _COUNT_STEP
            counts = (counts + jitter.view(np.int64)) // _COUNT_STEP * _COUNT_STEP
            is_nonzero = counts > 0
            # Emit the total segment count under a null hash.
            anchors = pa.concat_arrays(
                [pa.array(hashes[starts[is_nonzero]]), pa.nulls(1, pa.int64())]
            )
            yield pa.record_batch(
                {"hash": anchors, "n": np.append(counts[is_nonzero], len(hashes))}
            )

    counts = texts.mapInArrow(count_anchors, "hash long, n long").groupBy("hash")
    counts = materialize(
        counts.agg(F.sum("n").alias("n")).filter(f"n >= {_FEWEST_FREQUENT}"), "anchors"
    )
    total = counts.agg(F.max("n")).first()[0] or 0
    frequent = counts.filter(col("hash").isNotNull() & (col("n") > total / buckets))
    most_frequent = frequent.orderBy(desc("n")).limit(_MAX_FREQUENT_ANCHORS)
    return most_frequent.toArrow()["hash"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _AnchorPass:
    """A shuffle pass over one of ``waves`` equal hash partitions of the anchors."""

    finder: RepeatFinder
    buckets: Buckets
    frequent_anchors: Broadcast
    waves: int
    number: int

    def window_runs(self, texts: DataFrame) -> DataFrame:
        steps = self._cut, self._thin_out, self._settle, self._compare
        return self.buckets.exchange(texts, *steps, _WINDOW_RUN_SCHEMA)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return self.buckets.keys(mix_hash(hashes), _SPARE_BITS)

    def _cut(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for docs, units, segments in _iter_segments(self.finder, batch):
            pass_indices = np.flatnonzero(
                segments.anchor_hashes % self.waves == self.number
            )
            for chunk in slice_by_weight(segments.widths[pass_indices], CHUNK_BYTES):
                rows, positions, widths, hashes, offsets = (
                    field[pass_indices[chunk]] for field in segments
                )
                yield pa.table(
                    {
                        "key": self._keys(hashes),
                        "doc_id": docs["doc_id"].take(rows),
                        "variant": docs["variant"].take(rows),
                        "start": (positions - units.offsets[rows]).astype(np.int32),
                        "width": widths.astype(np.int32),
                        "anchor": offsets.astype(np.int32),
                        "shift": np.zeros(len(rows), np.int32),
                        "text": units.cut(positions, widths),
                    }
                )

    def _thin_out(self, records: pa.Table) -> Iterator[pa.Table]:
        originals, duplicates = self._separate_copies(records)
        yield duplicates
        is_frequent = hashes_isin(
            originals["key"].to_numpy(), self._keys(self.frequent_anchors.value)
        )
        frequent = originals.filter(is_frequent).sort_by("key")
        for chunk in slice_by_weight(
            frequent["width"].to_numpy() * self.finder.window, 8 * CHUNK_BYTES
        ):
            yield from self._separate_copies(self._single_windows(frequent[chunk]))
        yield originals.filter(~is_frequent)

    def _separate_copies(self, records: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Split into originals and duplicates. Duplicates need no text and can go to any bucket."""
        doc_ids, variants, starts = columns(records, *DOCUMENT_KEY, "start")
        first_rows = _find_first_with_same_text(records)
        is_same_doc = (doc_ids == doc_ids[first_rows]) & (
            variants == variants[first_rows]
        )
        shifts = np.where(is_same_doc, starts - starts[first_rows], 0)
        is_duplicate = (doc_ids > doc_ids[first_rows]) | (shifts != 0)
        duplicates = _replace(
            records.filter(is_duplicate),
            key=self._keys(
                mix_hash(doc_ids[is_duplicate]) ^ mix_hash(starts[is_duplicate])
            ),
            shift=shifts[is_duplicate],
            text=pa.nulls(is_duplicate.sum(), pa.large_binary()),
        )
        return records.filter(~is_duplicate), duplicates

    def _single_windows(self, records: pa.Table) -> pa.Table:
        width = self.finder.window
        units = self.finder.units(records["text"].combine_chunks())
        rows, positions = units.windows(width)
        offsets = (positions - units.offsets[rows]).astype(np.int32)
        starts, anchors = columns(records, "start", "anchor")
        return _replace(
            records.drop_columns("text").take(rows),
            key=self._keys(units.hashes(positions, width)),
            start=starts[rows] + offsets,
            width=np.full_like(offsets, width),
            anchor=anchors[rows] - offsets,
            text=units.cut(positions, width),
        )

    def _settle(self, records: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Emit results for a bucket's duplicates and retain each text for its smallest id so far."""
        doc_ids = records["doc_id"].to_numpy()
        has_text = records["text"].is_valid().to_numpy()
        is_retained = has_text & (
            doc_ids == doc_ids[_find_first_with_same_text(records)]
        )
        duplicates = records.filter(~is_retained)
        duplicates = _replace(duplicates, text=pa.nulls(len(duplicates), pa.binary()))
        return self._compare(duplicates), records.filter(is_retained)

    def _compare(self, records: pa.Table) -> pa.RecordBatch:
        keys, doc_ids, starts, widths, anchors = columns(
            records, "key", "doc_id", "start", "width", "anchor"
        )
        texts = records["text"].combine_chunks()
        is_duplicate = texts.is_null().to_numpy(zero_copy_only=False)
        duplicates = np.flatnonzero(is_duplicate)
        order = np.flatnonzero(~is_duplicate)
        results = [
            (
                duplicates,
                starts[duplicates],
                starts[duplicates] + widths[duplicates] - self.finder.window + 1,
            )
        ]

        order = order[np.argsort(keys[order])]
        is_shared, sizes = find_multi_document_groups(keys[order], doc_ids[order])
        order = order[is_shared]
        bounds = lengths_to_offsets(sizes)
        for chunk in slice_by_weight(sizes, _SEGMENT_BATCH_SIZE):
            candidates = order[bounds[chunk.start] : bounds[chunk.stop]]
            units = self.finder.units(texts.take(candidates))
            groups = lengths_to_parent_indices(sizes[chunk])
            rows, offsets = self.finder.repeated_windows(
                units, groups, doc_ids[candidates], anchors[candidates]
            )
            offsets = offsets + starts[candidates[rows]]
            results.append(merge_spans(candidates[rows], offsets, offsets + 1))

        rows, starts, ends = (
            np.concatenate(arrays, dtype=np.int64) for arrays in zip(*results)
        )
        doc_keys = {
            name: records[name].take(rows).combine_chunks() for name in DOCUMENT_KEY
        }
        shifts = records["shift"].to_numpy()[rows].astype(np.int64)
        return pa.record_batch(
            doc_keys | {"start": starts, "end": ends, "shift": shifts}
        )


def _find_first_with_same_text(records: pa.Table) -> np.ndarray:
    """For each record, return the index of the first record with the same text, ordered by id."""
    texts = records["text"].combine_chunks()
    text_ids = texts.dictionary_encode(null_encoding="encode").indices.to_numpy()
    doc_order = np.argsort(records["doc_id"].to_numpy(), kind="stable")
    return doc_order[np.unique(text_ids[doc_order], return_index=True)[1]][text_ids]


def _covered_spans(window: int, window_runs: pa.Array) -> pa.Array:
    run_spans = flatten_spans(window_runs)
    shifts = window_runs.flatten().field("shift").to_numpy()
    repeats = merge_spans(*(field[shifts == 0] for field in run_spans))
    back_references = Spans(*(field[shifts != 0] for field in run_spans))
    # Propagate twice: a segment can refer to one whose single windows are back-references too.
    for _ in range(2):
        repeats = propagate_spans(repeats, back_references, shifts[shifts != 0])
    covered = merge_spans(repeats.rows, repeats.starts, repeats.ends + window - 1)
    return nest_spans(covered, len(window_runs))


def _replace(table: pa.Table, **replacements: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | replacements)


def find_multi_document_groups(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row mask and lengths of runs of equal ``keys`` with more than one distinct id."""
    starts, sizes = runs(keys)
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    return np.repeat(is_shared, sizes), sizes[is_shared]


def find_repeated_spans(
    docs: DataFrame, texts: DataFrame, finder: RepeatFinder, waves: int
) -> DataFrame:
    """Return the maximal ``spans`` of windows also found under a smaller id, per key of ``docs``.

    ``texts`` is the subset of ``select_comparable_texts(docs)`` that may contain such windows or
    their originals. It is scanned once per wave, and each wave shuffles its share of the segments.
    """
    spark = texts.sparkSession
    buckets = Buckets.holding(
        spark, count_text_bytes(texts) * _RECORD_BYTES_PER_BYTE / waves
    )
    frequent_anchors = spark.sparkContext.broadcast(
        _frequent_anchors(texts, finder, buckets.count * waves)
    )
    make_pass = partial(_AnchorPass, finder, buckets, frequent_anchors, waves)
    wave_results = [
        materialize(make_pass(wave).window_runs(texts), "wave") for wave in range(waves)
    ]
    spans = reduce(DataFrame.union, wave_results).groupBy(
        "doc_id", col("variant").alias("short")
    )
    covered_spans_udf = arrow_udf(
        lambda window_runs: _covered_spans(finder.window, window_runs), SPANS_SCHEMA
    )
    spans = spans.agg(
        covered_spans_udf(collect_list(struct("start", "end", "shift"))).alias("spans")
    )
    doc_keys = select_keyed_texts(docs).select(*DOCUMENT_KEY).distinct()
    return spans.join(doc_keys, "doc_id").filter("short in (0, variant)").drop("short")
