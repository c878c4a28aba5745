"""Test deduplication by listing and price using synthetic rows."""

from flatlake.operators.dedup import keep_first_per_key, deduplicate_whole_rows
from tests.support import assert_same_rows, collect_rows


def test_dedup_prunes_before_shuffle_and_keeps_first_row_per_key(spark):
    df = spark.range(0, 600, 1, 4).selectExpr(
        "pmod(id * 7, 600) AS row_id",
        "nullif(string(id % 5), '0') AS listing_id",
        "double(nullif(id % 3, 0)) AS price",
        "if(id % 2 = 0, string(id), NULL) AS url",
    )
    key_columns = ["listing_id", "price"]
    deduplicated_df = deduplicate_whole_rows(df.union(df), key_columns, "row_id")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
    assert_same_rows(
        deduplicated_df, collect_rows(keep_first_per_key(df, key_columns, ["row_id"]))
    )
