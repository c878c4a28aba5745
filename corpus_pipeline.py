"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input schema. Stages inherit their operators' handling of nulls, ties and
empty tables; any additional behaviour is documented on the stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from flatlake.llm.decontamination import find_contamination
from flatlake.llm.frames import materialize
from flatlake.llm.language_id import fit_language_model, has_letter
from flatlake.llm.line_dedup import remove_repeated_lines
from flatlake.llm.near_dedup import find_near_duplicates
from flatlake.llm.packing import pack_sequences
from flatlake.sources.scratch import RotatingScratch
from flatlake.sources.tables import read_table

# Low enough to keep documents that quote at length from a second language.
MIN_LANGUAGE_SCORE = 0.4


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the labelled languages.

    ``lang`` is only used as the training label and is not modified. If there are no labels, every
    document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    return (
        model.predict(_wrap_rows(docs))
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, recompute ``n_chars``, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(_wrap_rows(docs))
    is_unchanged = col("n_removed_lines") == 0
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.withColumn(
        "row", when(is_unchanged, col("row")).otherwise(updated_row)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, then deduplicate on id and text."""
    deduped_df = find_near_duplicates(_wrap_rows(docs)).filter("kept").select("row.*")
    return deduped_df.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning chunks with token ids and a checksum."""
    return pack_sequences(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = RotatingScratch(spark)
    for name, stage in STAGES:
        with scratch.step():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
