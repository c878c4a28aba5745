"""Queries that run the operators on a data directory's tables, with digests replacing long texts."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from flatlake.llm.decontamination import find_contamination
from flatlake.llm.language_id import fit_language_model
from flatlake.llm.line_dedup import remove_repeated_lines
from flatlake.llm.main_text import extract_main_text
from flatlake.llm.near_dedup import find_near_duplicates
from flatlake.llm.neighbours import build_index, search_index
from flatlake.llm.packing import pack_sequences
from flatlake.llm.spans import total_length
from flatlake.llm.substring_dedup import remove_repeated_passages
from flatlake.llm.suffix_dedup import remove_repeated_bytes
from flatlake.sources.tables import read_table


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the query ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _count(array_col: str) -> Column:
    return size(array_col).cast("long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_length(col("hit_spans")).alias("n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte windows found in an earlier document."""
    n_removed = total_length(col("removed_spans"))
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each raw web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    docs = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_lines", "n_removed_lines", col("kept_text").alias("text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token training sequences."""
    chunks = pack_sequences(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-word windows found in an earlier document."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_length(col("removed_spans")).alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
