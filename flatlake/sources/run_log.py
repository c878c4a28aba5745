"""Job progress persisted between runs, so that an interrupted run can resume.

Each log is an append-only folder of small JSON entries and supports one writer at a time.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatlake.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered commits. Appends are atomic, so the last one defines the current version."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        return len(files.list_names(self.spark, self.folder))

    def read(self, number: int) -> dict:
        return files.read_json(self.spark, f"{self.folder}/{number}")

    def newest_first(self) -> Iterator[dict]:
        return map(self.read, reversed(range(len(self))))

    def last(self) -> dict | None:
        return next(self.newest_first(), None)

    def append(self, entry: dict) -> None:
        files.write_json_atomic(self.spark, f"{self.folder}/{len(self)}", entry)


@dataclass(frozen=True)
class StageLog:
    """Tracks the completed stages of one run of a multi-stage job."""

    spark: SparkSession
    folder: str

    def finished(self) -> list[str]:
        return [
            name.removesuffix(".done")
            for name in files.list_names(self.spark, self.folder)
        ]

    def run(self, stage: str, run_stage: Callable[[], object]) -> bool:
        """Run the stage unless it already completed, and return whether it ran. Errors propagate."""
        marker_path = f"{self.folder}/{stage}.done"
        if files.exists(self.spark, marker_path):
            log.info("stage %s had finished and is skipped", stage)
            return False
        run_stage()
        files.write_json_atomic(self.spark, marker_path, {})
        return True


@dataclass(frozen=True)
class LoadWindow:
    """A landed_at range from ``since`` (inclusive; None is unbounded) to ``until`` (exclusive)."""

    number: int
    since: datetime | None
    until: datetime

    def select(self, df: DataFrame) -> DataFrame:
        def to_timestamp_literal(value: datetime):
            return lit(value.isoformat()).cast(df.schema["landed_at"].dataType)

        df = df.filter(col("landed_at") < to_timestamp_literal(self.until))
        return (
            df
            if self.since is None
            else df.filter(col("landed_at") >= to_timestamp_literal(self.since))
        )


@dataclass(frozen=True)
class LoadLog:
    """Tracks the high-water mark of an incremental job.

    A load's bounds are recorded before it starts, so an interrupted load is retried with exactly
    the same rows, even if the next run requests a later end time.
    """

    spark: SparkSession
    folder: str

    def _note(self, number: int, status: str) -> str:
        return f"{self.folder}/{number:08d}.{status}"

    def _count(self, status: str) -> int:
        return sum(
            name.endswith(f".{status}")
            for name in files.list_names(self.spark, self.folder)
        )

    def _load(self, number: int) -> LoadWindow:
        bounds = files.read_json(self.spark, self._note(number, "planned"))
        since = bounds["since"] and datetime.fromisoformat(bounds["since"])
        return LoadWindow(number, since, datetime.fromisoformat(bounds["until"]))

    def loaded_until(self) -> datetime | None:
        done_count = self._count("done")
        return self._load(done_count - 1).until if done_count else None

    def due(self, until: datetime) -> Iterator[LoadWindow]:
        """Yield the pending loads up to ``until``. Finish each before requesting the next."""
        planned_count = self._count("planned")
        if planned_count > self._count("done"):
            yield self._load(planned_count - 1)
        since = self.loaded_until()
        if since is None or since < until:
            bounds = {"since": since and since.isoformat(), "until": until.isoformat()}
            files.write_json_atomic(
                self.spark, self._note(planned_count, "planned"), bounds
            )
            yield LoadWindow(planned_count, since, until)

    def finish(self, load: LoadWindow, **outcome: object) -> None:
        files.write_json_atomic(self.spark, self._note(load.number, "done"), outcome)

    def finished(self, start: int = 0) -> Iterator[tuple[LoadWindow, dict]]:
        """Yield each completed load and its recorded outcome, from load number ``start`` onward."""
        for number in range(start, self._count("done")):
            yield self._load(number), files.read_json(
                self.spark, self._note(number, "done")
            )
