"""Byte-level BPE tokenization with a cache to avoid re-encoding repeated words.

A byte-level tokenizer starts a new pre-token at every space followed by a visible character, and
never merges across pre-tokens. Text can therefore be split at those spaces into segments (usually
a word and its punctuation) whose token IDs are independent of context.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flatlake.llm.arrays import lengths_to_offsets, concat_ranges
from flatlake.llm.units import (
    SPACE,
    Units,
    to_binary_array,
    iter_text_chunks,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The cost of each lookup grows with the cache size, so amortize it over large batches.
ENCODE_BATCH_BYTES = 2_500_000

_CACHED_SEGMENTS = 420_000
_SEGMENTS_PER_STRING = 512
# UTF-8 lead bytes of control characters and all whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a local ``tokenizers`` file, by default from ``$TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = tokenizer_file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    supports_segmentation = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not supports_segmentation:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


class SegmentEncoder:
    """Per-task tokenizer with a bounded cache of encoded segments."""

    def __init__(self, tokenizer_json: str):
        # A task has one core, and each extra thread would allocate its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._may_lead = np.ones(256, bool)
        self._may_lead[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._may_lead[content_bytes[0]] = False

        self._known = pa.array([], pa.large_binary())
        self._ids = np.empty(0, "<u4")
        self._id_offsets = np.zeros(1, np.int64)

    def segments(self, texts: pa.Array) -> Units:
        """Split ``texts`` into segments. A boundary depends only on the next two characters."""
        data, offsets = to_utf8_buffer(texts)
        return Units.starting_at(self._is_cut(data, offsets), data, offsets)

    def count(self, segments: Units) -> np.ndarray:
        """Return the token count of each segment."""
        cache_indices = self._look_up(segments)
        return np.diff(self._id_offsets)[cache_indices]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's offset into them."""
        segments = self.segments(texts)
        cache_indices = self._look_up(segments)
        token_counts = np.diff(self._id_offsets)[cache_indices]
        token_ids = self._ids[
            concat_ranges(self._id_offsets[cache_indices], token_counts)
        ]
        return token_ids, lengths_to_offsets(token_counts)[segments.offsets]

    def _is_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        can_start_word = np.append(self._may_lead[data], False)
        can_start_word[offsets] = False
        return (data == SPACE) & can_start_word[1:]

    def _look_up(self, segments: Units) -> np.ndarray:
        if len(self._known) > _CACHED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newer entries.
            self._known = self._known[: _CACHED_SEGMENTS // 2]
            self._id_offsets = self._id_offsets[: len(self._known) + 1]
            self._ids = self._ids[: self._id_offsets[-1]]
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, segments.values()]
        ).dictionary_encode()
        # Otherwise Arrow retains the memory from every resize of its hash table.
        pa.default_memory_pool().release_unused()
        self._known = dict_encoded.dictionary
        self._learn(self._known[num_cached:])
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache new segments, concatenating many into each tokenizer input.

        Only a segment that started a text may need to start a new input string.
        """
        data, offsets = to_utf8_buffer(segments)
        is_string_start = np.append(~self._is_cut(data, offsets)[offsets[:-1]], True)
        is_string_start[::_SEGMENTS_PER_STRING] = True
        strings = to_binary_array(data, offsets[is_string_start]).cast(
            pa.large_string()
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
            for chunk in iter_text_chunks(strings)
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._ids.dtype
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets[1:]
        )
        self._id_offsets = np.append(self._id_offsets, len(self._ids) + end_offsets)
        self._ids = np.append(self._ids, token_ids)
