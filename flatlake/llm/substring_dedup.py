"""Word-level substring deduplication using fixed-block anchors.

Each document is indexed by non-overlapping blocks of half the window size. Every window contains
a complete block, so a later duplicate can be found by probing the index with each of its rolling
blocks. Only the words around hits are shuffled. After the shuffle, hits are extended left and right
by exact word comparison, and overlapping extensions are merged into maximal repeats.

All hits of a block are extended together by refining them into equivalence classes. The cost for a
passage is therefore linear rather than quadratic in its number of occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list

from flatlake.llm.arrays import (
    MAX_HASH,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
    struct_array,
)
from flatlake.llm.frames import (
    apply_arrow_kernel,
    materialize,
    stored_step,
    count_text_bytes,
    sanitized_text,
    join_document_results,
)
from flatlake.llm.key_matching import KeyOccurrences, KeyMatcher, hashes_isin
from flatlake.llm.repeats import (
    RepeatFinder,
    Segments,
    select_comparable_texts,
    find_repeated_spans,
)
from flatlake.llm.spans import SPANS_SCHEMA, flatten_spans, coalesce_spans
from flatlake.llm.units import (
    SPACE,
    WHITE_SPACE,
    Units,
    to_binary_array,
    iter_text_chunks,
    to_utf8_buffer,
    build_word_translation_table,
)

_ALPHABET = build_word_translation_table(WHITE_SPACE, lower_case=False)
_BYTES_PER_WORD = 5
_POSITION_BITS = np.uint64(2**32 - 1)


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct (class, value) pair."""
    pairs = classes.astype(np.int64) << 32 | values
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class BlockAnchors(RepeatFinder):
    index: KeyMatcher

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def units(self, texts: pa.Array) -> Units:
        return Units.words(texts, _ALPHABET)

    def probes(self, batch: pa.RecordBatch) -> Iterator[KeyOccurrences]:
        """Yield all rolling blocks, indexing those that start at a multiple of the block size."""
        for chunk in iter_text_chunks(batch["text"]):
            units = self.units(batch["text"][chunk])
            rows, positions = units.windows(self.block)
            yield KeyOccurrences(
                hashes=units.rolling_hashes(self.block)[positions],
                owners=batch["doc_id"][chunk].to_numpy()[rows],
                is_indexed=(positions - units.offsets[rows]) % self.block == 0,
            )

    def segments(self, units: Units, docs: pa.RecordBatch) -> Segments:
        """Anchor each window at its minimum-hash hit. Identical windows have the same hits."""
        hashes = units.rolling_hashes(self.block)
        hits = docs["hits"].flatten().to_numpy().view(np.uint64)
        ranks = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        ranks[~hashes_isin(self.index.keys(hashes), hits)] = MAX_HASH
        min_ranks = sliding_min(ranks, self.window - self.block + 1)
        anchor_runs = units.stretches(self.window, min_ranks)
        has_hit = min_ranks[anchor_runs[1]] != MAX_HASH
        rows, positions, widths = (field[has_hit] for field in anchor_runs)
        anchors = (min_ranks[positions] & _POSITION_BITS).astype(np.int64)
        return Segments(rows, positions, widths, hashes[anchors], anchors - positions)

    def repeated_windows(
        self,
        units: Units,
        groups: np.ndarray,
        doc_ids: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        context_size = self.window - self.block
        word_matrix = self._words_around_anchors(units, anchor_offsets)
        for word_ids in word_matrix[context_size : self.window]:
            groups = _refine_classes(groups, word_ids)
        # Hits share a class in ``left[n]`` if they match on the block and the n preceding words.
        left, right = [groups], [groups]
        for step in range(context_size):
            left.append(_refine_classes(left[-1], word_matrix[context_size - 1 - step]))
            right.append(_refine_classes(right[-1], word_matrix[self.window + step]))

        is_repeat = np.empty((context_size + 1, len(groups)), bool)
        for n_before in range(context_size + 1):
            classes = _refine_classes(left[n_before], right[context_size - n_before])
            min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, classes, doc_ids)
            is_repeat[n_before] = doc_ids > min_doc_ids[classes]
        n_before, rows = np.nonzero(is_repeat)
        return rows, anchor_offsets[rows] - n_before

    def _words_around_anchors(
        self, units: Units, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a matrix of word ids with one column per hit, aligned on the anchor blocks. Each
        column is padded with a unique sentinel that stops extension at the segment boundary.
        """
        context_size = self.window - self.block
        word_ids = units.values().dictionary_encode().indices.to_numpy()
        sentinels = len(word_ids) + np.arange(len(anchor_offsets), dtype=np.int32)
        word_matrix = np.tile(sentinels, (self.window + context_size, 1))
        word_matrix[
            concat_ranges(context_size - anchor_offsets, units.counts),
            lengths_to_parent_indices(units.counts),
        ] = word_ids
        return word_matrix


@stored_step
def _repeated_passages(docs: DataFrame, window: int, waves: int) -> DataFrame:
    texts = select_comparable_texts(docs)
    index = KeyMatcher(docs.sparkSession, count_text_bytes(texts) / _BYTES_PER_WORD)
    finder = BlockAnchors(window, index)
    hits = index.matches(texts, finder.probes).groupBy(col("owner").alias("doc_id"))
    hits = materialize(hits.agg(collect_list("key").alias("hits")), "hits")
    texts = materialize(texts.join(hits.hint("merge"), "doc_id"), "hit-texts")
    return find_repeated_spans(docs, texts, finder, waves)


def _strip_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(data.tobytes().translate(_ALPHABET), np.uint8) != SPACE
    follows_word = np.append(False, in_word)
    follows_word[offsets] = False
    word_starts = np.append(np.flatnonzero(in_word & ~follows_word[:-1]), len(data))
    first_words = np.searchsorted(word_starts, offsets)

    rows, starts, ends = flatten_spans(spans)
    starts = word_starts[first_words[rows] + starts]
    ends = np.minimum(word_starts[first_words[rows] + ends], offsets[rows + 1])
    sizes = np.diff(offsets)
    np.subtract.at(sizes, rows, ends - starts)
    kept_bytes = to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)), lengths_to_offsets(sizes)
    )
    return struct_array(
        n_words=np.diff(first_words),
        removed_spans=spans,
        kept_text=kept_bytes.cast(pa.string()),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, waves: int = 1
) -> DataFrame:
    """Remove each ``window``-word sequence also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``removed_spans`` (maximal runs of removed words) and ``kept_text`` (the remaining words with
    their trailing whitespace). Windows are matched against the original input. Nothing is removed
    from texts that are null, empty or shorter than a window. Repeats within a text or between rows
    with the same id are ignored, so duplicate rows get identical results. Rows with a null id are
    excluded from matching on both sides.

    Increasing ``waves`` reduces shuffle disk usage at the cost of more scans of the texts with hits.
    """
    if window < 1 or waves < 1:
        raise ValueError("window and waves must be at least 1")

    def remove_spans(matches: Column) -> Column:
        result_schema = f"n_words long, removed_spans {SPANS_SCHEMA}, kept_text string"
        return apply_arrow_kernel(
            _strip_passages,
            result_schema,
            sanitized_text(),
            coalesce_spans(matches["spans"]),
        )

    return join_document_results(
        docs, _repeated_passages(docs, window, waves), remove_spans
    )
