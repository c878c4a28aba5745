"""Test generic operators against brute force on skewed data (a third or more of rows share a key)."""

import random
import statistics
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from flatlake.operators import dedup, lookup
from flatlake.operators.components import connected_components, group_by_shared_keys
from flatlake.operators.effects import fit_fixed_effects
from flatlake.operators.medians import SKETCH_ACCURACY, compute_exact_medians
from flatlake.operators.ranking import with_row_number, get_top_rows
from flatlake.sources import scratch
from tests.support import assert_same_rows, group_rows, collect_rows


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


def make_skewed_rows(count: int) -> list[dict]:
    rng = random.Random(2)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(50)}"]) for _ in range(count)]
    notes = rng.choices(["a", "b", None], k=count)
    return [
        dict(key=key, at=i, note=note) for i, (key, note) in enumerate(zip(keys, notes))
    ]


def test_dedup_keeps_one_complete_row_per_key(table):
    rows = make_skewed_rows(600)
    groups = group_rows(rows, "key").values()
    shuffled_df = table(rows).repartition(3)
    first_df = dedup.keep_first_per_key(
        shuffled_df, ["key"], ["at"], copies=F.count("*")
    )
    assert_same_rows(first_df, [group[0] | {"copies": len(group)} for group in groups])
    assert_same_rows(
        dedup.keep_last_per_key(shuffled_df, ["key"], ["at"]),
        [group[-1] for group in groups],
    )


def test_exclude_known_keys_uses_null_safe_equality(table):
    rows = make_skewed_rows(60)
    remaining_df = dedup.exclude_known_keys(
        table(rows), table([{"key": "hot"}, {"key": None}]), ["key"]
    )
    assert_same_rows(
        remaining_df, [row for row in rows if row["key"] not in ("hot", None)]
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_regular_join_above_and_below_broadcast_limit(
    table, settings, limit, how
):
    settings(lookup.BROADCAST_LIMIT_SETTING, limit)
    df = table(make_skewed_rows(600))
    lookup_df = table(
        [{"key": key, "fact": len(key)} for key in ("hot", "k1", "k2", "unused")]
    )
    assert_same_rows(
        lookup.join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_large_lookup_salts_hot_key_across_partitions(table, settings):
    settings(lookup.BROADCAST_LIMIT_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_table = lookup.Lookup(table([{"key": "hot", "fact": 1}]), ["key"])
    df = table(make_skewed_rows(3000))
    partition_sizes = [
        size
        for _, size in lookup_table.join(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) * 0.4
    assert lookup_table.join(df.limit(0)).count() == 0


def test_connected_components_resolves_long_shuffled_chain(table):
    chain = random.Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (200, 201), (200, 201), (201, 202), (200, 202)]
    components_df = connected_components(
        table([{"high": max(edge), "low": min(edge)} for edge in edges])
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [200, 201, 202], 200
    )


def test_connected_components_keeps_only_last_iteration_scratch_tables(spark, table):
    with scratch.scratch_scope(spark):
        scratch_dir = Path(scratch.new_scratch_path(spark, "probe")).parent
        connected_components(table([{"high": n + 1, "low": n} for n in range(8)]))
        assert len(list(scratch_dir.rglob("edges-*"))) == 1
    assert not scratch_dir.exists()


def test_lookup_with_many_small_rows_is_not_broadcast(spark, settings):
    settings(lookup.BROADCAST_LIMIT_SETTING, "100000")
    keys_df = spark.range(10_000)
    joined_df = lookup.join_lookup(keys_df, keys_df, ["id"])
    assert "_salt" in joined_df._jdf.queryExecution().analyzed().toString()


def test_group_by_shared_keys_links_all_members_of_hot_key(table):
    memberships = [(member, "hot") for member in range(1, 5000)]
    memberships += [(4999, "bridge"), (7000, "bridge"), (8000, "alone")]
    groups_df = group_by_shared_keys(
        table([dict(member=m, link_key=key) for m, key in memberships])
    )
    assert dict(groups_df.collect()) == dict.fromkeys([*range(1, 5000), 7000], 1)


def test_medians_are_exact_when_group_size_exceeds_sketch_accuracy(table):
    rng = random.Random(4)
    group_size = 3 * SKETCH_ACCURACY
    groups = {
        "even": [rng.random() for _ in range(group_size)],
        "odd": [rng.lognormvariate(0, 3) for _ in range(group_size + 1)],
        "two values": [1.0, 2.0] * SKETCH_ACCURACY,
        "pair": [1.0, 4.0],
        "one": [5.0],
    }
    df = table([dict(key=key, x=x) for key, values in groups.items() for x in values])
    expected = [
        dict(key=key, row_count=len(values), median=statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(compute_exact_medians(df.repartition(3), ["key"], "x"), expected)


def test_row_numbers_are_consecutive_across_range_partitions(table, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_skewed_rows(500)
    order_by = [asc("key"), desc("at")]
    sorted_rows = sorted(rows, key=lambda row: (row["key"] or "", -row["at"]))
    expected = [
        row | {"place": row_number} for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert_same_rows(with_row_number(table(rows), order_by, "place"), expected)
    assert collect_rows(get_top_rows(table(rows), order_by, 5, "place")) == expected[:5]


def test_fixed_effects_match_dense_least_squares_fit(table):
    rng = random.Random(5)
    rows = [
        dict(week=rng.randrange(4), kind=rng.randrange(3), area=rng.choice([0, n % 9]))
        for n in range(300)
    ]
    for row in rows:
        row["y"] = row["week"] * 0.1 + row["kind"] + row["area"] ** 2 + rng.gauss(0, 1)
    levels = [("week", 4), ("kind", 3), ("area", 9)]
    design_matrix = [
        [row[name] == n for name, count in levels for n in range(count)] for row in rows
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float), [row["y"] for row in rows]
    )[0]

    week_effects = fit_fixed_effects(table(rows), "y", ["week", "kind"], "area")["week"]
    assert [week_effects[n] - week_effects[0] for n in range(4)] == pytest.approx(
        coefficients[:4] - coefficients[0]
    )
