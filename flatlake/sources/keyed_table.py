"""Upserts on plain Parquet, for tables that have no date partitions to overwrite."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatlake.operators.dedup import keep_last_per_key
from flatlake.schemas import column_names
from flatlake.sources import files
from flatlake.sources.run_log import CommitLog
from flatlake.sources.tables import create_literal_table


class _Layer(NamedTuple):
    slot: int
    size: int


def keep_latest_by_key(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a last-write-wins merge function that keeps each key's row from the newest layer."""
    return lambda df: keep_last_per_key(df, key_cols, ["layer"])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where each upsert appends a delta layer.

    A day's listings are spread across any key-based layout, so copy-on-write would rewrite the
    whole table every day. Instead, an upsert writes its rows without reading existing data, and
    readers merge the rows for each key with ``combine``. Each row is tagged with its ``layer`` index.

    A layer is compacted with newer ones only once their total size reaches its own, so old data is
    rarely rewritten. Later writes reuse the directories of compacted layers, which bounds storage.
    A layer becomes visible only once it is recorded in the commit log, so an interrupted upsert
    does not affect readers and is safe to retry.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    fewest_merged: int = 4

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_layers")

    def _layers(self) -> list[_Layer]:
        return [_Layer(*layer) for layer in (self._log.last() or {}).get("layers", ())]

    def has_version(self, version: int) -> bool:
        return (self._log.last() or {}).get("version", -1) >= version

    def read(self) -> DataFrame:
        return self._combined(self._layers())

    def upsert(self, version: int, updates_df: DataFrame) -> None:
        """Commit ``updates_df`` (one row per key) as a new version. Versions must strictly increase."""
        if self.has_version(version):
            raise ValueError(f"{self.path} already has version {version}")
        layers = self._layers()
        layers.append(self._write(updates_df, layers))
        sizes = [layer.size for layer in layers]
        for start in range(len(layers) - self.fewest_merged + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                layers[start:] = [self._write(self._combined(layers[start:]), layers)]
                break
        self._log.append({"version": version, "layers": layers})

    def _combined(self, layers: Sequence[_Layer]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        layer_dfs = [
            reader.parquet(f"{self.path}/slot={layer.slot}") for layer in layers
        ]
        if len(layer_dfs) < 2:
            return (
                layer_dfs[0]
                if layer_dfs
                else create_literal_table(self.spark, [], self.schema)
            )
        indexed_dfs = (
            df.withColumn("layer", lit(index)) for index, df in enumerate(layer_dfs)
        )
        return self.combine(reduce(DataFrame.union, indexed_dfs)).select(*self.columns)

    def _write(self, df: DataFrame, active_layers: Sequence[_Layer]) -> _Layer:
        used_slots = {layer.slot for layer in active_layers}
        slot = next(slot for slot in count() if slot not in used_slots)
        slot_dir = f"{self.path}/slot={slot}"
        df.select(*self.columns).write.parquet(slot_dir, mode="overwrite")
        return _Layer(slot, files.get_size_bytes(self.spark, slot_dir))
