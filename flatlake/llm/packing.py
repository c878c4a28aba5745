"""Pack tokenised documents into training sequences using online bounded-space bin packing.

Each task keeps a fixed number of open windows (bins) and assigns each piece by best fit. If the
piece fits in none, the fullest is emitted and a new one opened (Csirik and Johnson, "Bounded Space
On-Line Bin Packing: Best is Better than First", 2001). Windows that are still open when the tasks
finish are merged in a second, much smaller pass.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from flatlake.llm.frames import select_keyed_texts, materialize
from flatlake.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    SegmentEncoder,
    broadcast_tokenizer,
)
from flatlake.llm.units import iter_text_chunks
from flatlake.sources.tables import spread

_ID_BYTES = 4
_TASKS_PER_MERGE = 8
_SEQUENCES_PER_PACKER = 2**32
_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    token_ids: bytes

    def cut(self, start: int, end: int) -> "Piece":
        ids = self.token_ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, len(ids) // _ID_BYTES, ids
        )


class _Window(NamedTuple):
    room: int
    sequence_id: int
    pieces: list[Piece]


class WindowPacker:
    """Best-fit packing into at most ``open_windows`` windows of ``capacity`` tokens.

    A window that would be emitted with more than ``max_padding`` padding tokens is first filled
    with a prefix of the piece that did not fit. Each ``number`` has its own range of sequence ids.
    """

    def __init__(self, capacity: int, open_windows: int, max_padding: int, number: int):
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._sequence_ids = count(number * _SEQUENCES_PER_PACKER)
        self._open: list[_Window] = []  # Sorted by remaining capacity, fullest first
        self._rows: list[tuple] = []

    def add(self, document: Piece) -> None:
        for start in range(0, document.length, self._capacity):
            self._place(document.cut(start, start + self._capacity))

    def hand_over(self) -> None:
        """Flush the pieces in open windows as rows with a null sequence id, for the merge pass."""
        self._rows += [
            (*piece, None, None) for window in self._open for piece in window.pieces
        ]
        self._open = []

    def finish(self) -> None:
        """Repack the emptiest window into the others until at most one remains, then emit it."""
        while len(self._open) > 1:
            emptiest = self._open.pop()
            self._open_windows = len(self._open)
            for piece in emptiest.pieces:
                self._place(piece)
        if self._open:
            self._emit(self._open.pop())

    def take_rows(self) -> pa.RecordBatch:
        """Drain the buffer of pieces emitted or flushed since the last call."""
        rows, self._rows = self._rows, []
        return pa.record_batch(
            list(zip(*rows)) or [[]] * len(_PIECE_SCHEMA), schema=_PIECE_SCHEMA
        )

    def _place(self, piece: Piece) -> None:
        while (best_fit := bisect_left(self._open, (piece.length,))) == len(self._open):
            if len(self._open) < self._open_windows or piece.length == self._capacity:
                self._open.append(_Window(self._capacity, next(self._sequence_ids), []))
                continue
            fullest = self._open.pop(0)
            if fullest.room > self._max_padding:
                fullest.pieces.append(piece.cut(0, fullest.room))
                piece = piece.cut(fullest.room, piece.length)
            self._emit(fullest)
        window = self._open.pop(best_fit)
        window.pieces.append(piece)
        if window.room == piece.length:
            self._emit(window)
        else:
            insort(self._open, window._replace(room=window.room - piece.length))

    def _emit(self, window: _Window) -> None:
        offset = 0
        for piece in window.pieces:
            self._rows.append((*piece, window.sequence_id, offset))
            offset += piece.length


def _tokenize_documents(
    encoder: SegmentEncoder, docs: pa.RecordBatch, eos_id: int
) -> Iterator[Piece]:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    bounds = (offsets + np.arange(len(offsets))).tolist()
    for doc_id, (start, end) in zip(docs["doc_id"].to_pylist(), pairwise(bounds)):
        yield Piece(doc_id, end - start, 0, end - start, ids[start:end].tobytes())


def pack_sequences(
    docs: DataFrame,
    capacity: int = 1024,
    open_windows: int = 64,
    max_padding: int = 8,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` in the document,
    its ``length``, its ``token_ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``
    and its ``offset`` in that sequence. Sequence ids are unique but not consecutive.

    Documents are split at multiples of ``capacity``, and otherwise only to keep a sequence's
    padding within ``max_padding`` tokens. Only the last sequence of each merge group (one per eight
    tasks) may exceed that. If ``max_padding`` equals ``capacity``, documents that fit are not split.

    A null or empty text produces only ``eos_id``. Every row is packed, even if its id is null or
    duplicated, and other columns are ignored. Ties between equally full windows go to the oldest.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be at least 1, and max_padding at least 0"
        )
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    limits = capacity, open_windows, max_padding

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(tokenizer_broadcast.value)
        packer = WindowPacker(*limits, number=2 * TaskContext.get().partitionId())
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], ENCODE_BATCH_BYTES):
                for document in _tokenize_documents(encoder, batch[chunk], eos_id):
                    packer.add(document)
                yield packer.take_rows()
        packer.hand_over()
        yield packer.take_rows()

    def merge_unassigned(key: tuple[pa.Scalar, ...], unassigned: pa.Table) -> pa.Table:
        packer = WindowPacker(*limits, number=2 * key[0].as_py() + 1)
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        for piece in unassigned.select(Piece._fields).sort_by(sort_keys).to_pylist():
            packer.add(Piece(**piece))
        packer.finish()
        return pa.table(packer.take_rows())

    schema = from_arrow_schema(_PIECE_SCHEMA)
    pieces = spread(select_keyed_texts(docs).select("doc_id", "text")).mapInArrow(
        pack_partition, schema
    )
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
    pieces = materialize(pieces.withColumn("merge_group", merge_group), "pieces")
    is_unassigned = col("sequence_id").isNull()
    merged = (
        pieces.where(is_unassigned)
        .groupBy("merge_group")
        .applyInArrow(merge_unassigned, schema)
    )
    return (
        pieces.where(~is_unassigned)
        .drop("merge_group")
        .union(materialize(merged, "merged-pieces"))
    )
