"""CSV exports that round-trip through Spark and are compatible with spreadsheets and pandas.

Spark's defaults escape quotes with backslashes, trim surrounding whitespace and end a record at
any line break. Empty strings are the only values that do not round-trip: they read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the export directory. Use ``single_file`` only for summaries, not listing-level data."""
    output_df = df.coalesce(1) if single_file else df
    output_df.write.options(quoteAll="true", **_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an export, failing on a malformed row or a header that does not match ``schema``."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**strict_options, **_CSV_OPTIONS).csv(path)
