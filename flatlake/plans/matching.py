"""Entity resolution for reposted listings and area name spelling variants.

Both avoid pairwise comparison. Each member gets a few match keys, two members are linked if and
only if they share one, and ``group_by_shared_keys`` finds the connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    unhex,
    when,
)

from flatlake.operators.components import group_by_shared_keys
from flatlake.operators.lookup import join_lookup
from flatlake.plans.history import has_listing_id
from flatlake.schemas import LISTING_KEY
from flatlake.sources.scratch import materialize

_PROPERTY_KEY = (
    "listing_type",
    "area",
    "location_detail",
    "size_numeric",
    "bedrooms_numeric",
)


def _hash_key(*cols: str | Column) -> Column:
    """Hash the columns into a compact, null-safe SHA-256 key."""
    return unhex(sha2(to_json(struct(*cols)), 256))


def _with_roots(members: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Add ``root``: the connected component's smallest member, or the member itself if unlinked."""
    components = members.join(group_by_shared_keys(member_keys), "member", "left")
    return materialize(
        components.withColumn("root", coalesce("root", "member")), "groups"
    )


def find_repost_groups(silver: DataFrame) -> DataFrame:
    """Return each listing with the smallest listing id and the size of its repost group.

    Two listings are linked if they were ever seen with the same location, size and bedroom count,
    plus either the same title or the same price.
    """
    can_link = (col("area") != "") & (col("size_numeric") > 0)
    match_keys = array(
        when(can_link & (col("title") != ""), _hash_key(*_PROPERTY_KEY, "title")),
        when(
            can_link & (col("price_numeric") > 0),
            _hash_key(*_PROPERTY_KEY, "price_numeric"),
        ),
    )
    member = struct(*LISTING_KEY).alias("member")
    member_keys = silver.filter(has_listing_id()).select(
        member, explode(match_keys).alias("link_key")
    )
    member_keys = materialize(member_keys.distinct(), "holdings")

    listings = _with_roots(
        member_keys.select("member").distinct(),
        member_keys.filter(col("link_key").isNotNull()),
    )
    group_sizes = listings.groupBy("root").agg(count("*").alias("group_size"))
    return join_lookup(
        listings, group_sizes.filter(col("group_size") > 1), ["root"], "left"
    ).select(
        "member.*",
        col("root.listing_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_spelling_groups(silver: DataFrame) -> DataFrame:
    """Cluster area names linked by edit distance 1 and map each to the most frequent spelling.

    Match keys are built by replacing one character with a wildcard or inserting one at any
    position. Two names share a key if and only if they are one edit apart. The key also includes
    the name's digits, because 'zone-1' and 'zone-2' are different areas.
    """
    name = col("member")
    area_counts = silver.filter(col("area") != "").groupBy(col("area").alias("member"))
    area_counts = materialize(area_counts.agg(count("*").alias("row_count")), "areas")

    edit_positions = area_counts.select(
        name, explode(sequence(lit(0), length(name))).alias("at")
    )
    edit_positions = edit_positions.withColumn("width", explode(lit([0, 1])))
    match_key = _hash_key(
        regexp_replace(name, "[^0-9]+", "").alias("digits"),
        left(name, col("at")).alias("before"),
        substr(name, col("at") + col("width") + 1).alias("after"),
    )
    areas = _with_roots(
        area_counts, edit_positions.select(name, match_key.alias("link_key"))
    )

    groups = areas.groupBy("root").agg(
        min_by(name, struct(-col("row_count"), name)).alias("canonical_area"),
        count("*").alias("group_size"),
        F.sum("row_count").alias("group_rows"),
    )
    return join_lookup(areas, groups, ["root"]).select(
        name.alias("area"), "row_count", "canonical_area", "group_size", "group_rows"
    )


def with_canonical_area(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each area with its ``canonical_area`` from ``find_spelling_groups``."""
    corrections = groups.filter(col("area") != col("canonical_area")).select(
        "area", "canonical_area"
    )
    joined = join_lookup(df, corrections, ["area"], "left")
    return joined.withColumn("area", coalesce("canonical_area", "area")).select(
        *df.columns
    )
