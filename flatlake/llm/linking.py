"""Build connected components of similar texts from LSH buckets, using exact Jaccard similarity.

The result is the same as verifying every pair in every bucket, but no bucket is expanded into all
of its pairs:

1. Select each bucket's most central text as its pivot and verify the others against it. For a
   cluster of duplicates of any size, this takes one comparison per text and does nearly all the work.
2. Group candidates by pivot. A group is resolved if all its members are already in one component.
3. In large groups, prune texts with too many unique shingles to meet the threshold with any other
   member. This eliminates large groups that only share a passage or a template.
4. Compare the remaining texts exactly, in tiles of two bounded-size blocks, and emit only spanning
   links. Blocks from the pivot's own component are not compared with each other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from flatlake.llm.arrays import columns, iter_sorted_groups, slice_by_weight, runs
from flatlake.llm.frames import apply_arrow_kernel, materialize, stored_step
from flatlake.llm.key_matching import KeyOccurrences, KeyMatcher
from flatlake.llm.shingles import Shingling
from flatlake.llm.union_find import LINK_SCHEMA, find_roots, build_spanning_links
from flatlake.llm.units import CHUNK_BYTES, iter_text_chunks

_BLOCK_BYTES = 512 * 1024
_SIEVE_WORDS = 2**17


@dataclass(frozen=True)
class Similarity:
    """Links two texts if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``block_texts`` is the mean number of texts in each block that a task compares.
    """

    shingling: Shingling
    percent: int
    block_texts: int = 256

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * union

    def links(self, left: Column, right: Column) -> Column:
        def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            overlaps = (
                self.shingling.pair_overlaps(left_texts[chunk], right_texts[chunk])
                for chunk in iter_text_chunks(right_texts)
            )
            return pa.array(
                np.concatenate([self.is_reached(*overlap) for overlap in overlaps])
            )

        return apply_arrow_kernel(verify, "boolean", left, right)


@stored_step
def candidate_pairs(
    items: DataFrame, bands: int, band_hash_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Pair each ``item`` with the ``pivot`` of every LSH bucket that it shares with another item.

    ``items`` is a materialized table of ``item`` and the string or binary input to ``band_hash_fn``.
    The pivot is the member with the largest total bucket size, which among edited copies is the
    original.
    """

    def extract_keys(batch: pa.RecordBatch) -> Iterator[KeyOccurrences]:
        ids, values = batch.columns
        row_bytes = pc.binary_length(values).to_numpy() + 8 * bands
        for chunk in slice_by_weight(row_bytes, 4 * CHUNK_BYTES):
            hashes = band_hash_fn(values[chunk]).ravel()
            yield KeyOccurrences(
                hashes, np.repeat(ids[chunk], bands), np.ones(len(hashes), bool)
            )

    matcher = KeyMatcher(items.sparkSession, items.count() * bands)
    members = materialize(
        matcher.matches(items, extract_keys).toDF("key", "item"), "members"
    )
    bucket_sizes = materialize(members.groupBy("key").count(), "bucket-sizes")
    scored = members.join(bucket_sizes, "key").groupBy("item")
    scored = scored.agg(
        F.sum("count").alias("company"), collect_list("key").alias("keys")
    )
    scored = scored.select("item", "company", explode("keys").alias("key"))
    pivots = scored.groupBy("key").agg(
        max_by("item", struct("company", "item")).alias("pivot")
    )
    pairs = members.join(materialize(pivots, "pivots"), "key")
    return pairs.filter("item != pivot").select("item", "pivot").distinct()


def join_pair_values(pairs: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Join column ``name`` onto ``pairs`` for both the item and, as ``pivot_<name>``, the pivot."""
    values = items.select("item", name).hint("merge")
    return pairs.join(values, "item").join(
        values.toDF("pivot", f"pivot_{name}"), "pivot"
    )


def filter_by_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given items, prefiltering with a bounded-size bitset before the join."""
    word_index = pmod(xxhash64(shiftright("item", 6)), lit(_SIEVE_WORDS))
    bit_mask = expr("shiftleft(1L, int(item & 63))")
    bitset = items.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    prefiltered = rows.withColumn("word", word_index).join(broadcast(bitset), "word")
    prefiltered = prefiltered.filter(col("bits").bitwiseAND(bit_mask) != 0).select(
        *rows.columns
    )
    # Use an inner join because the optimiser would push a semi join below the bitset filter.
    return prefiltered.join(items.distinct().hint("merge"), "item")


def _with_component(
    rows: DataFrame, roots: DataFrame, node: str, output_col: str
) -> DataFrame:
    joined = rows.join(roots.toDF(node, output_col), node, "left")
    return joined.withColumn(output_col, coalesce(output_col, node))


def _find_unresolved_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of pivot groups that span multiple components, with their block counts.

    ``inner`` is the number of blocks for members of the pivot's component, ``outer`` for the rest.
    """

    def count_blocks(condition: Column) -> Column:
        block_fraction = greatest(
            lit(1 / similarity.block_texts), col("bytes") / _BLOCK_BYTES
        )
        return ceil(F.sum(when(condition, least(block_fraction, lit(1))).otherwise(0)))

    members = members.select("pivot", "item", "component", "is_inner", "bytes")
    groups = members.groupBy("pivot").agg(
        (F.min("component") < F.max("component")).alias("is_open"),
        count_blocks(col("is_inner")).alias("inner"),
        count_blocks(~col("is_inner")).alias("outer"),
    )
    groups = materialize(groups.filter("is_open").drop("is_open"), "circles")
    return materialize(members.join(groups, "pivot"), "open-members")


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the ``members`` whose similarity upper bound meets the threshold. The bound assumes that
    the group's smallest set contains every shingle the member shares with any other member.
    """
    shingling = similarity.shingling

    def aggregate_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                row_indices, hashes = shingling.hashes(batch["text"][chunk])
                order = np.argsort(hashes, kind="stable")
                pivots, items = columns(batch[chunk], "pivot", "item")
                pivots = pivots[row_indices[order]]
                items = items[row_indices[order]]
                starts, _ = runs(hashes[order], pivots)
                yield pa.record_batch(
                    {
                        "pivot": pivots[starts],
                        "shingle": hashes[order[starts]].view(np.int64),
                        "first": np.minimum.reduceat(items, starts),
                        "last": np.maximum.reduceat(items, starts),
                    }
                )

    set_size = apply_arrow_kernel(
        lambda chunk: pa.array(shingling.sizes(chunk)), "long", col("text")
    )
    candidates = members.join(texts, "item").withColumn("size", set_size)
    candidates = materialize(
        candidates.sortWithinPartitions("pivot"), "crowded-members"
    )
    shingles = candidates.select("pivot", "item", "text")
    shingles = shingles.mapInArrow(
        aggregate_shingle_owners, "pivot long, shingle long, first long, last long"
    )
    shingles = shingles.groupBy("pivot", "shingle").agg(
        F.min("first").alias("item"), F.max("last").alias("last")
    )
    unique_counts = (
        shingles.filter("item = last")
        .groupBy("pivot", "item")
        .agg(count("*").alias("private"))
    )
    candidates = candidates.drop("text").join(unique_counts, ["pivot", "item"], "left")
    candidates = candidates.withColumn(
        "shared", col("size") - coalesce("private", lit(0))
    )
    candidates = materialize(
        candidates.filter(f"100 * shared >= {similarity.percent} * size"),
        "hopeful-members",
    )

    min_sizes = materialize(
        candidates.groupBy("pivot").agg(F.min("size").alias("smallest")), "smallest"
    )
    min_union = col("size") + col("smallest") - col("shared")
    can_meet_threshold = 100 * col("shared") >= similarity.percent * min_union
    return candidates.join(min_sizes, "pivot").filter(can_meet_threshold)


def _find_links_blockwise(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links between components that contain similar members of the same pivot group."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, *tile_key):
            components = tile["component"].to_numpy()
            overlaps = similarity.shingling.all_overlaps(tile["text"].combine_chunks())
            is_new_link = similarity.is_reached(*overlaps) & (
                components[:, None] < components
            )
            if is_new_link.any():
                yield build_spanning_links(
                    *(components[indices] for indices in np.nonzero(is_new_link))
                )

    # Outer blocks are numbered first. Each is paired with every block, including itself.
    inner = col("inner")
    outer = col("outer")
    item_hash = xxhash64("item")
    block = when(col("is_inner"), outer + pmod(item_hash, inner)).otherwise(
        pmod(item_hash, outer)
    )
    num_partners = when(col("is_inner"), outer).otherwise(outer + inner)
    replicated = members.join(texts, "item").withColumn("block", block)
    replicated = replicated.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    # Tiles also compare texts within each block, so only single-block groups need a diagonal tile.
    tiles = replicated.filter(
        (col("block") != col("partner")) | (inner + outer == 1)
    ).select(
        "pivot",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "component",
        "text",
    )
    tile_key = ["pivot", "low", "high"]
    return (
        tiles.repartition(*tile_key)
        .sortWithinPartitions(*tile_key)
        .mapInArrow(compare_tiles, LINK_SCHEMA)
    )


@stored_step
def _links_within_circles(
    pairs: DataFrame, texts: DataFrame, roots: DataFrame, similarity: Similarity
) -> DataFrame:
    members = pairs.join(texts.select("item", "bytes"), "item")
    members = _with_component(members, roots, "item", "component")
    members = _with_component(members, roots, "pivot", "home")
    members = materialize(
        members.withColumn("is_inner", col("component") == col("home")), "members"
    )
    members = _find_unresolved_groups(members, similarity)

    texts = texts.select("item", "text").hint("merge")
    is_large_group = col("inner") + col("outer") > 2
    if not members.filter(is_large_group).isEmpty():
        remaining = _prune_by_similarity_bound(
            members.filter(is_large_group), texts, similarity
        )
        members = members.filter(~is_large_group).unionByName(
            _find_unresolved_groups(remaining, similarity)
        )
    return _find_links_blockwise(members, texts, similarity)


@stored_step
def similar_components(
    items: DataFrame,
    pairs: DataFrame,
    pairs_to_verify: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return each linked ``item`` with the ``root`` of its connected component.

    ``items`` has columns ``item`` and ``text``, ``pairs`` comes from ``candidate_pairs``, and
    ``pairs_to_verify`` is the subset of ``pairs`` worth verifying against the pivot.
    """
    paired_items = pairs.select(explode(array("item", "pivot")).alias("item"))
    texts = items.select("item", "text", octet_length("text").alias("bytes"))
    texts = materialize(filter_by_items(texts, paired_items), "paired-texts")

    is_link = similarity.links(col("text"), col("pivot_text"))
    links = join_pair_values(pairs_to_verify, texts, "text").filter(is_link)
    roots = find_roots(materialize(links.select("item", "pivot"), "links"))
    group_links = _links_within_circles(pairs, texts, roots, similarity)
    if not group_links.isEmpty():
        roots = find_roots(roots.union(group_links))
    return roots.toDF("item", "root")
