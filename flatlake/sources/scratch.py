"""Intermediate tables in the cluster's shared folder.

Materializing a result there truncates its lineage, lets several consumers read it without
recomputation, gives the planner its actual size, and protects it from executor loss. A table lasts
until the ``scratch_scope`` that created it exits or, outside any scope, until the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flatlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatlake-"))
    return sc.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> str:
    if scope_path := _scope_folder.get():
        return scope_path
    shared_path = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_path)
    if cache_key not in _app_scratch_folders:
        folder = files.OwnFolder.create(spark, f"{shared_path}/flatlake")
        folder.remove_at_exit()
        _app_scratch_folders[cache_key] = folder.path
    return _app_scratch_folders[cache_key]


@contextmanager
def _scratch_scope(spark: SparkSession) -> Iterator[files.OwnFolder]:
    folder = files.OwnFolder.create(spark, f"{_get_current_folder(spark)}/scope")
    token = _scope_folder.set(folder.path)
    try:
        yield folder
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    with _scratch_scope(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


class RotatingScratch:
    """Scratch space for iterative jobs in which each step reads only the previous step's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: files.OwnFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Keep the tables created inside the block, then delete those of the previous step."""
        with _scratch_scope(self._spark) as folder:
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside a scratch folder that this application owns and cleans up."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return that table."""
    return store(df, new_scratch_path(df.sparkSession, label))
