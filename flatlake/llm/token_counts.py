"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and each node stores
its subtree's character and token counts. The character counts locate the leaves an edit affects.
Only those leaves are re-encoded and their ancestors updated, so the root holds the new token count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flatlake.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    struct_array,
)
from flatlake.llm.frames import sanitized_text, with_struct_fields
from flatlake.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    SegmentEncoder,
    broadcast_tokenizer,
)
from flatlake.llm.units import iter_text_chunks
from flatlake.sources.tables import spread

EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"
SEGMENTS_PER_LEAF = 16

_CHARACTERS, _TOKENS = range(2)
# A leaf's start boundary stays valid only while this many leading characters are unchanged.
_BOUNDARY_CONTEXT_CHARS = 2
_TOKEN_COUNT_SCHEMA = "n_tokens long, token_tree array<int>"


def _sum_segments_by_leaf(
    segment_sizes: np.ndarray, segments_per_leaf: int = SEGMENTS_PER_LEAF
) -> np.ndarray:
    return np.add.reduceat(
        segment_sizes, np.arange(0, len(segment_sizes), segments_per_leaf)
    )


class SegmentTree:
    """Array-backed tree of character and token counts. Node 1 is the root; n has children 2n, 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._assign(0, width, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.nodes) // 2

    @property
    def tokens(self) -> int:
        return self.nodes.item(1, _TOKENS)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at ``position``, clamped to the text."""
        get_count, width = self.nodes.item, self.width
        position = min(max(position, 0), get_count(1, _CHARACTERS) - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= (middle := start + get_count(node, _CHARACTERS)):
                node, start = node + 1, middle
        return node - width, start, start + get_count(node, _CHARACTERS)

    def replace(
        self, first_leaf: int, stop_leaf: int, segment_sizes: np.ndarray
    ) -> None:
        """Replace the leaves in ``[first_leaf, stop_leaf)`` with the given segments.

        Segments are spread across those leaves. On overflow, subsequent leaves are shifted.
        """
        segments_per_leaf = max(1, -(-len(segment_sizes) // (stop_leaf - first_leaf)))
        if segments_per_leaf <= 2 * SEGMENTS_PER_LEAF:
            self._assign(
                first_leaf,
                stop_leaf,
                _sum_segments_by_leaf(segment_sizes, segments_per_leaf),
            )
        else:
            before, after = np.split(self.nodes[self.width :], [first_leaf, stop_leaf])[
                ::2
            ]
            leaves = np.concatenate(
                [before, _sum_segments_by_leaf(segment_sizes), after[after.any(axis=1)]]
            )
            self.nodes = SegmentTree.over(leaves).nodes

    def _assign(self, first_leaf: int, stop_leaf: int, leaves: np.ndarray) -> None:
        nodes = self.nodes
        low = self.width + first_leaf
        high = self.width + stop_leaf
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A contiguous range of leaves affected by edits, with its original character range."""

    first_leaf: int
    start: int
    stop_leaf: int = 0
    end: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _validate_edits(
    edits: list[dict | None] | None, text_length: int
) -> list[tuple[int, int, str]]:
    non_null_edits = [
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits or ()
        if edit and None not in (edit["start"], edit["end"])
    ]
    valid_edits, last_end = [], 0
    for start, end, replacement in sorted(non_null_edits, key=lambda edit: edit[:2]):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        valid_edits.append((start, last_end, replacement))
    return valid_edits


def _find_edit_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    regions = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit[0] - _BOUNDARY_CONTEXT_CHARS)
        if not regions or first_leaf >= regions[-1].stop_leaf:
            regions.append(_EditRegion(first_leaf, start))
        last_leaf, _, regions[-1].end = tree.locate(edit[1])
        regions[-1].stop_leaf = last_leaf + 1
        regions[-1].edits.append(edit)
    return regions


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _measure_segments(encoder: SegmentEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the per-segment character and token counts for each text."""
    for chunk in iter_text_chunks(texts, ENCODE_BATCH_BYTES):
        segments = encoder.segments(texts[chunk])
        char_counts = pc.utf8_length(segments.values().view(pa.large_string()))
        segment_sizes = np.column_stack([char_counts, encoder.count(segments)])
        yield from (
            segment_sizes[start:end]
            for start, end in pairwise(segments.offsets.tolist())
        )


def _build_count_arrays(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    flat_trees = [tree.nodes.ravel() for tree in trees]
    return {
        "n_tokens": pa.array([tree.tokens for tree in trees], pa.int64()),
        "token_tree": list_array(
            np.array([len(nodes) for nodes in flat_trees]), np.concatenate(flat_trees)
        ),
    }


def _apply_edits_to_batch(
    encoder: SegmentEncoder, texts: pa.Array, trees: pa.Array, edits: pa.Array
) -> pa.Array:
    nodes = trees.flatten().to_numpy().reshape(-1, 2).copy()
    tree_offsets = (lengths_to_offsets(list_lengths(trees)) // 2).tolist()
    trees = [SegmentTree(nodes[start:end]) for start, end in pairwise(tree_offsets)]
    new_texts = []
    edited_regions = []
    region_texts = []
    for row, (text, raw_edits) in enumerate(zip(texts.to_pylist(), edits.to_pylist())):
        valid_edits = _validate_edits(raw_edits, len(text))
        new_texts.append(_apply_text_edits(text, 0, len(text), valid_edits))
        # Process regions in reverse, since an overflow shifts only subsequent leaves.
        for region in reversed(_find_edit_regions(trees[row], valid_edits)):
            edited_regions.append((row, region))
            region_texts.append(
                _apply_text_edits(text, region.start, region.end, region.edits)
            )

    reencoded_chars = np.zeros(len(texts), np.int64)
    sizes_by_region = _measure_segments(
        encoder, pa.array(region_texts, pa.large_string())
    )
    for (row, region), text, segment_sizes in zip(
        edited_regions, region_texts, sizes_by_region
    ):
        trees[row].replace(region.first_leaf, region.stop_leaf, segment_sizes)
        reencoded_chars[row] += len(text)
    return struct_array(
        text=pa.array(new_texts),
        **_build_count_arrays(trees),
        n_reencoded_chars=reencoded_chars,
    )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` (without special tokens) and the ``token_tree`` required by ``apply_edits``.

    Rows are counted independently. Null and empty texts have zero tokens.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SegmentEncoder(tokenizer_broadcast.value)
        for texts in batches:
            trees = [
                SegmentTree.over(_sum_segments_by_leaf(sizes))
                for sizes in _measure_segments(encoder, texts)
            ]
            yield struct_array(**_build_count_arrays(trees))

    return with_struct_fields(
        spread(docs),
        arrow_udf(count_batch_tokens, _TOKEN_COUNT_SCHEMA).asNondeterministic()(
            sanitized_text()
        ),
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply ``edits`` to ``text`` and incrementally update ``n_tokens`` and ``token_tree``.

    ``counted_docs`` must come from ``count_tokens`` or this function, using the same tokenizer.
    ``edits`` has type ``EDITS_SCHEMA``: each edit replaces the code points ``[start, end)`` of the
    original text. Edits are applied by position, with ties in input order. Ranges are clamped to
    the text and trimmed where they overlap earlier edits. A null replacement deletes the range;
    a null list, edit or position is a no-op; and a null text is treated as empty.

    Adds ``n_reencoded_chars``, the number of characters in the new text that were re-encoded.
    """
    tokenizer_broadcast = broadcast_tokenizer(counted_docs.sparkSession, tokenizer_path)

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = SegmentEncoder(tokenizer_broadcast.value)
        for arrays in batches:
            for chunk in iter_text_chunks(arrays[0], ENCODE_BATCH_BYTES):
                yield _apply_edits_to_batch(
                    encoder, *(array[chunk] for array in arrays)
                )

    edit_udf = arrow_udf(
        edit_batches, f"text string, {_TOKEN_COUNT_SCHEMA}, n_reencoded_chars long"
    )
    edit_result = edit_udf.asNondeterministic()(
        sanitized_text(), "token_tree", edits.cast(EDITS_SCHEMA)
    )
    return with_struct_fields(counted_docs, edit_result)
