"""Tests for bucket exchange, key matching and union-find."""

import random

import numpy as np
import pyarrow as pa

from flatlake.llm.arrays import mix_hash
from flatlake.llm.key_matching import KeyOccurrences, KeyMatcher
from flatlake.llm.parcels import Buckets
from flatlake.llm.union_find import find_roots


def test_multi_stage_shuffle_routes_each_record_to_its_bucket_once(spark):
    def emit_keys(batch):
        yield pa.table({"key": batch["id"].cast(pa.uint64())})

    def summarize_bucket(records):
        keys = records["key"].to_numpy().astype(np.int64)
        return pa.record_batch(
            {"buckets": [np.unique(keys % 20)], "total": [keys.sum()]}
        )

    def fail_on_overflow(records):
        raise AssertionError("no bucket is overfull")

    schema = "buckets array<long>, total long"
    input_df = spark.range(5000, numPartitions=3)
    callbacks = emit_keys, lambda records: [records], fail_on_overflow, summarize_bucket
    result_df = Buckets(20, fan_out=3).exchange(input_df, *callbacks, schema)
    assert sorted(result_df.collect()) == [
        ([n], sum(range(n, 5000, 20))) for n in range(20)
    ]


def test_hot_key_matches_all_owners_without_partition_skew(spark):
    def emit_occurrences(batch):
        owners = batch["id"].to_numpy()
        keys = np.where(owners % 3 == 0, 0, owners)
        # Owners 1 and 2 share an indexed key. Owners 4 and 5 share one indexed only for the larger ID.
        keys[np.isin(owners, [2, 5])] -= 1
        yield KeyOccurrences(
            mix_hash(keys), owners, np.isin(owners, [1, 5]) | (keys == 0)
        )

    matches_df = KeyMatcher(spark, 6000).matches(
        spark.range(6000, numPartitions=2), emit_occurrences
    )
    rows = matches_df.selectExpr(
        "owner", "key", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.owner for row in rows) == sorted([1, 2, *range(0, 6000, 3)])
    assert len({row.key for row in rows}) == 2
    assert np.bincount([row.task for row in rows]).max() < 0.3 * len(rows)


def test_union_find_resolves_chain_and_star_across_partitions(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["a", "b"])
    ).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        roots = dict(find_roots(edges_df, links_per_task=100).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(1000, 3000), 5000], 1000
    )
