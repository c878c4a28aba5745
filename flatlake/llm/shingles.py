"""Text shingling, with exact set overlaps, MinHash signatures and LSH banding."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlake.llm.arrays import (
    MAX_HASH,
    distinct,
    mix_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from flatlake.llm.units import (
    WHITE_SPACE,
    Units,
    to_utf8_buffer,
    build_word_translation_table,
)

_ALPHABET = build_word_translation_table(WHITE_SPACE, lower_case=True)
_HASH_BASE = 0xD6E8FEB86659FD93
_MATRIX_CELLS = 2**21
_ATTEMPTS_PER_BATCH = 24


@dataclass(frozen=True)
class Shingling(ABC):
    """Represents a text as a set of ``width``-unit shingles. A shorter text forms one shingle."""

    width: int

    @abstractmethod
    def _unit_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's hash, stable across calls, and each text's unit count."""

    @abstractmethod
    def _unit_numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_unit_hashes``, but return small, positive, collision-free ids."""

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle, including duplicates."""
        rows, window_columns, is_shingle = self._shingles(*self._unit_hashes(texts))
        hashes = window_columns[0] * np.uint64(_HASH_BASE)
        for units in window_columns[1:]:
            hashes += units
            hashes *= _HASH_BASE
        return rows, mix_hash(hashes[is_shingle])

    def sizes(self, texts: pa.Array) -> np.ndarray:
        rows, shingle_ids, bits = self._numbered(texts)
        return _count_per_row(distinct(rows << bits | shingle_ids), bits, len(texts))

    def pair_overlaps(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the two shingle sets in each row."""
        rows, shingle_ids, bits = self._numbered(pa.concat_arrays([left, right]))
        is_right = rows >= len(left)
        rows[is_right] -= len(left)
        keys = distinct((rows << bits | shingle_ids) << 1 | is_right) >> 1
        intersections = _count_per_row(keys[1:][keys[1:] == keys[:-1]], bits, len(left))
        return intersections, _count_per_row(keys, bits, len(left)) - intersections

    def all_overlaps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes for a small batch of ``texts``, as square
        matrices. Only off-diagonal entries are meaningful."""
        rows, shingle_ids, _ = self._numbered(texts)
        row_bits = len(texts).bit_length()
        keys = distinct(shingle_ids << row_bits | rows)
        rows, (_, doc_freqs) = keys & (2**row_bits - 1), runs(keys >> row_bits)
        sizes = np.bincount(rows, minlength=len(texts))

        rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        intersections = np.zeros((len(texts), len(texts)))
        batch_size = max(1, _MATRIX_CELLS // len(texts))
        for start in range(0, len(doc_freqs), batch_size):
            shingle_indices = lengths_to_parent_indices(
                doc_freqs[start : start + batch_size]
            )
            incidence = np.zeros((shingle_indices[-1] + 1, len(texts)), np.float32)
            incidence[shingle_indices, rows[: len(shingle_indices)]] = 1
            rows = rows[len(shingle_indices) :]
            intersections += incidence.T @ incidence
        return intersections, sizes[:, None] + sizes - intersections

    def minima(self, texts: pa.Array, n_buckets: int) -> np.ndarray:
        """Compute a one-permutation MinHash signature per text. Empty buckets hold ``MAX_HASH``."""
        rows, hashes = self.hashes(texts)
        flat_indices = (hashes & 0xFFFFFF).view(np.int64)
        flat_indices *= n_buckets
        flat_indices >>= 24
        rows *= n_buckets
        flat_indices += rows
        signatures = np.full(len(texts) * n_buckets, MAX_HASH)
        np.minimum.at(signatures, flat_indices, hashes)
        return signatures.reshape(-1, n_buckets)

    def _shingles(
        self, units: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return each shingle's row index, one array of units per window position, and a mask of
        the windows that are valid shingles. Short texts are zero-padded."""
        padding = np.maximum(self.width - counts, 0)
        if padding.any():
            units = np.insert(units, np.repeat(np.cumsum(counts), padding), 0)
        n_shingles = np.where(counts > 0, counts + padding - self.width + 1, 0)
        n_invalid = counts + padding - n_shingles
        is_shingle = np.ones(len(units), bool)
        is_shingle[
            concat_ranges(
                lengths_to_offsets(counts + padding)[:-1] + n_shingles, n_invalid
            )
        ] = False
        n_windows = len(units) - self.width + 1
        window_columns = [
            units[offset : offset + n_windows] for offset in range(self.width)
        ]
        return (
            lengths_to_parent_indices(n_shingles),
            window_columns,
            is_shingle[:n_windows],
        )

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each shingle's row index and collision-free id, and the bit width of the ids."""
        units, counts = self._unit_numbers(texts)
        rows, window_columns, is_shingle = self._shingles(units, counts)
        unit_bits = int(units.max(initial=0)).bit_length()
        max_bits = 62 - len(texts).bit_length()
        shingle_ids = np.zeros(len(is_shingle), np.int64)
        bits = 0
        for units in window_columns:
            if bits + unit_bits > max_bits:
                encoded = pa.array(shingle_ids).dictionary_encode()
                shingle_ids = encoded.indices.to_numpy().astype(np.int64)
                bits = len(encoded.dictionary).bit_length()
            shingle_ids <<= unit_bits
            shingle_ids |= units
            bits += unit_bits
        return rows, shingle_ids[is_shingle], bits


def _count_per_row(keys: np.ndarray, bits: int, n_rows: int) -> np.ndarray:
    """Count sorted ``keys`` by the row index packed above their lowest ``bits`` bits."""
    return np.diff(np.searchsorted(keys, np.arange(n_rows + 1) << bits))


class WordShingling(Shingling):
    """Shingles of words, split on ASCII whitespace, with A to Z lowercased."""

    def _unit_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Units.words(texts, _ALPHABET)
        return words.rolling_hashes(1), words.counts

    def _unit_numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Units.words(texts, _ALPHABET)
        return (
            words.values().dictionary_encode().indices.to_numpy() + np.int64(1),
            words.counts,
        )


class CharacterShingling(Shingling):
    """Shingles of code points, taken from the trimmed and lowercased text."""

    def _unit_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = pc.utf8_lower(pc.ascii_trim_whitespace(texts))
        code_points = np.frombuffer(
            str(to_utf8_buffer(normalized)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        return code_points + np.uint64(1), pc.utf8_length(normalized).to_numpy()

    def _unit_numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values, counts = self._unit_hashes(texts)
        values = values.view(np.int64)
        return np.cumsum(np.bincount(values) > 0)[values], counts


@dataclass(frozen=True)
class Banding:
    """LSH banding: texts are candidates if signatures match in all ``rows`` buckets of any band."""

    bands: int
    rows: int

    @property
    def buckets(self) -> int:
        return self.bands * self.rows

    def hashes(self, signatures: np.ndarray, is_filled: np.ndarray) -> np.ndarray:
        """Return one hash per text and band. Every text must have at least one filled bucket."""
        banded = self._densified(signatures, is_filled).reshape(
            -1, self.rows, self.bands
        )
        hashes = mix_hash(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            hashes = mix_hash(hashes + banded[:, row])
        return hashes

    @cached_property
    def _lenders(self) -> np.ndarray:
        """The bucket to probe for each attempt and bucket. Each bucket probes itself first."""
        sort_keys = mix_hash(np.arange(1, self.buckets**2 + 1)).reshape(
            self.buckets, self.buckets
        )
        return np.vstack([np.arange(self.buckets), np.argsort(sort_keys, axis=0)])

    def _densified(self, signatures: np.ndarray, is_filled: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first filled one in its own probe sequence, so that short
        and long texts have the same per-bucket collision probability (Shrivastava, 2017).
        """
        dtype = np.min_scalar_type(self.buckets + 1)
        sentinel = np.iinfo(dtype).max
        # With one row per bucket and one byte per text, each attempt takes a few whole-row passes.
        empty_mask = np.ascontiguousarray(~is_filled.T) * dtype.type(sentinel)
        attempts = empty_mask.copy()
        for start in range(1, self.buckets + 1, _ATTEMPTS_PER_BATCH):
            pending = np.flatnonzero(attempts.max(axis=0) == sentinel)
            if not len(pending):
                break
            pending_empty = empty_mask.take(pending, axis=1)
            first_hits = attempts.take(pending, axis=1)
            for attempt, probes in enumerate(
                self._lenders[start : start + _ATTEMPTS_PER_BATCH], start
            ):
                np.minimum(
                    first_hits,
                    pending_empty[probes] | dtype.type(attempt),
                    out=first_hits,
                )
            attempts[:, pending] = first_hits
        probe_indices = attempts.T.astype(
            np.intp, order="C"
        ) * self.buckets + np.arange(self.buckets)
        source_indices = self._lenders.take(probe_indices, mode="wrap")
        source_indices += np.arange(len(signatures))[:, None] * self.buckets
        return signatures.take(source_indices)
