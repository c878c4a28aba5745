"""Hadoop FileSystem helpers for directory listings and small JSON metadata files."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flatlake.sources.tables import create_literal_table


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names directly under ``directory``, or ``[]`` if it is missing."""
    file_system, hadoop_path = _open(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    parent_dir, _, file_name = path.rpartition("/")
    file_system, target_path = _open(spark, path)
    _, temp_path = _open(spark, f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(
            f"{path} could not be created; is another run writing here?"
        )


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist yet."""
    if not exists(spark, path):
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class OwnFolder:
    """A directory owned by the current run. A run may only delete directories it created."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str) -> "OwnFolder":
        """Create a directory whose path is ``prefix`` plus a random suffix."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, path)
        return cls(spark, path)

    def remove(self) -> None:
        file_system, hadoop_path = _open(self.spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        file_system, hadoop_path = _open(self.spark, self.path)
        file_system.deleteOnExit(hadoop_path)
