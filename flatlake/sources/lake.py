"""Directory layout of the lake under a single storage root."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from flatlake.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Storage paths for a lake. ``root`` is any path or URI that Spark can write to."""

    root: str

    def _path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    @property
    def bronze(self) -> str:
        """Path to the raw JSON Lines files, with one file name per listing type and day."""
        return self._path("bronze")

    @property
    def silver(self) -> str:
        """Path to the Silver Parquet tables, one per ``listing_type=<type>``, partitioned by day."""
        return self._path("silver")

    @property
    def dashboard(self) -> str:
        """Path to the published releases, each a directory of three CSV exports."""
        return self._path("dashboard")

    def gold(self, name: str) -> str:
        return self._path("gold", name)

    def export(self, name: str) -> str:
        return self._path("exports", name)

    def model(self, name: str) -> str:
        return self._path("models", name)

    def quarantine(self, name: str) -> str:
        """Return the path where rejected rows are kept for inspection."""
        return self._path("quarantine", name)

    def state(self, job: str, name: str) -> str:
        """Return the path for job state kept between runs: logs, checkpoints and working tables."""
        return self._path("state", job, name)

    def run(self, job: str, run_id: str) -> str:
        """Return a run's log path. ``run_id`` may be any string, such as a scheduler timestamp."""
        return self.state(job, f"run={quote(run_id, safe='')}")


def get_scratch_lake_root(spark: SparkSession) -> str:
    """Return the root of a new, empty lake scoped to the Spark application's lifetime."""
    return new_scratch_path(spark, "lake")
