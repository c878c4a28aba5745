"""Find hashes shared by multiple owners without generating owner pairs."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flatlake.llm.arrays import columns, distinct, mix_hash, runs
from flatlake.llm.parcels import Buckets

_RECORD_BYTES = 17
_SPARE_BITS = 32
_HOT_KEY_THRESHOLD = 8
_PREFILTER_SIZE = 2**20

# Record roles. A witness record tells a key's bucket that the key was detected as hot. Occurrences
# of a hot key are marked as settled (already matched) and salted by owner to spread them across
# buckets.
_PROBE, _INDEXED, _WITNESS, _SETTLED = np.arange(4, dtype=np.int8)


class KeyOccurrences(NamedTuple):
    hashes: np.ndarray
    owners: np.ndarray
    is_indexed: np.ndarray


def hashes_isin(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``hashes`` that occur in ``lookup_hashes``."""
    # Most lookups miss, and a prefilter on a subset of bits rejects them faster than a hash table.
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[(lookup_hashes >> 8).view(np.int64) & (_PREFILTER_SIZE - 1)] = True
    mask = prefilter[(hashes >> 8).view(np.int64) & (_PREFILTER_SIZE - 1)]
    candidates = np.flatnonzero(mask)
    mask[candidates] = pc.is_in(hashes[candidates], pa.array(lookup_hashes)).to_numpy(
        zero_copy_only=False
    )
    return mask


def _find_frequent_keys(min_count: int, keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[min_count - 1 :]
    return distinct(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])


def _build_records(keys: np.ndarray, owners: np.ndarray, role: np.int8) -> pa.Table:
    return pa.table({"key": keys, "owner": owners, "role": np.full(len(keys), role)})


def _build_witness_records(keys: np.ndarray) -> pa.Table:
    return _build_records(keys, np.zeros(len(keys), np.int64), _WITNESS)


class KeyMatcher:
    """Find keys that are indexed by one owner and also occur in an owner with a greater id.

    There are no false negatives, but a few false positives are possible: keys are truncated hashes,
    and a key that is hot within a task or an oversized bucket is treated as a match without
    verification, so that its occurrences never have to be collected in one place.
    """

    def __init__(self, spark: SparkSession, expected_occurrences: float):
        self._buckets = Buckets.holding(spark, expected_occurrences * _RECORD_BYTES)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return self._buckets.keys(hashes, _SPARE_BITS)

    def matches(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], Iterable[KeyOccurrences]],
    ) -> DataFrame:
        """Return a (``key``, ``owner``) row for every occurrence of a matching key."""

        def to_records(batch: pa.RecordBatch) -> Iterator[pa.Table]:
            for hashes, owners, is_indexed in extract_keys(batch):
                roles = np.where(is_indexed, _INDEXED, _PROBE)
                yield pa.table(
                    {"key": self.keys(hashes), "owner": owners, "role": roles}
                )

        return self._buckets.exchange(
            df,
            to_records,
            self._scatter_crowds,
            self._settle,
            self._match,
            "key long, owner long",
        )

    def _toggle_salt(self, keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return keys ^ self.keys(mix_hash(owners))

    def _scatter_crowds(self, records: pa.Table) -> Iterator[pa.Table]:
        keys, owners = columns(records, "key", "owner")
        hot_keys = _find_frequent_keys(_HOT_KEY_THRESHOLD, keys)
        is_hot = hashes_isin(keys, hot_keys)
        salted_keys = self._toggle_salt(keys[is_hot], owners[is_hot])
        yield _build_witness_records(hot_keys)
        yield _build_records(salted_keys, owners[is_hot], _SETTLED)
        yield records.filter(~is_hot)

    def _settle(self, records: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Return a bucket's hot-key matches, and its pending records plus a witness per hot key."""
        keys, roles = columns(records, "key", "role")
        hot_keys = _find_frequent_keys(_HOT_KEY_THRESHOLD, keys[roles != _SETTLED])
        is_resolved = (roles == _SETTLED) | hashes_isin(keys, hot_keys)
        resolved, pending = (
            pa.concat_tables([_build_witness_records(hot_keys), records.filter(mask)])
            for mask in (is_resolved, ~is_resolved)
        )
        return self._match(resolved), pending

    def _match(self, records: pa.Table) -> pa.RecordBatch:
        keys, owners, roles = columns(records, "key", "owner", "role")
        settled = np.flatnonzero(roles == _SETTLED)
        pending = np.flatnonzero(roles != _SETTLED)
        pending = pending[
            hashes_isin(keys[pending], _find_frequent_keys(2, keys[pending]))
        ]
        order = pending[np.argsort(keys[pending])]
        starts, sizes = runs(keys[order])
        sorted_owners = owners[order]
        sorted_roles = roles[order]
        indexed_owners = np.where(
            sorted_roles == _INDEXED, sorted_owners, np.iinfo(np.int64).max
        )
        is_match = np.minimum.reduceat(indexed_owners, starts) < np.maximum.reduceat(
            sorted_owners, starts
        )
        is_match |= np.maximum.reduceat(sorted_roles, starts) == _WITNESS
        matched = order[np.repeat(is_match, sizes) & (sorted_roles != _WITNESS)]
        matched_keys = np.append(
            keys[matched], self._toggle_salt(keys[settled], owners[settled])
        )
        matched_owners = owners[np.append(matched, settled)]
        return pa.record_batch(
            {"key": matched_keys.view(np.int64), "owner": matched_owners}
        )
