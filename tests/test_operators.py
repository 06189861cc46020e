"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starledger.operators import key_ranges
from starledger.operators.components import connected_components
from starledger.operators.distinct import (
    count_distinct,
    find_bitmap_words_with_duplicates,
)
from starledger.operators.frames import create_local_table
from starledger.operators.numbering import IdNumbering, add_row_numbers
from starledger.operators.skew import ManyToOne, salted_join
from tests.support import collect_sorted

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.mark.parametrize(
    ("ids", "block_bits"),
    [
        ([*EXTREME_IDS, *range(65_000, 66_000, 3)], 16),
        (range(-900, 900, 7), 3),
        ([], 16),
    ],
    ids=["one level", "blocks of blocks", "no rows"],
)
def test_ids_are_numbered_without_gaps(spark, ids, block_bits):
    df = create_local_table(
        spark, [(id_, str(id_)) for id_ in ids], "id long, text string"
    )
    numbered_df = IdNumbering(df.select("id"), block_bits).apply(
        df.repartition(5), "key"
    )
    assert collect_sorted(numbered_df) == [
        (key, id_, str(id_)) for key, id_ in enumerate(sorted(ids), 1)
    ]


@pytest.mark.parametrize("max_group_rows", [10, 10_000], ids=["split", "whole"])
@pytest.mark.parametrize("within", ["owner", None])
def test_row_numbers_are_independent_of_group_splitting(
    fine_grained, within, max_group_rows
):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([0, 0, 1, rng.randrange(200)]), rng.choice([0, 0, n % 17]))
        for n in range(600)
    ]
    df = create_local_table(fine_grained, rows, "id long, owner long, score long")
    orderings = {"by_score": [F.desc("score"), "id"], "by_id": ["id"]}

    def row_number(row, key):
        group_rows = [other for other in rows if within is None or other[1] == row[1]]
        return sorted(group_rows, key=key).index(row) + 1

    expected = [
        (*row, row_number(row, lambda r: (-r[2], r[0])), row_number(row, None))
        for row in rows
    ]
    assert (
        collect_sorted(add_row_numbers(df, orderings, within, max_group_rows))
        == expected
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_distinct_counts_and_sums_are_exact(spark, kind):
    rng = random.Random(5)
    members = [*EXTREME_IDS, None, *range(100, 300)]
    rows = [
        (rng.randrange(4), rng.choice(members), rng.randrange(9)) for _ in range(1500)
    ]
    rows.append((9, None, 1))
    df = create_local_table(spark, rows, "shop int, member long, units long")
    df = df.withColumn("member", F.col("member").cast(kind))

    members_by_shop = defaultdict(set)
    units_by_shop = Counter()
    for shop, member, units in rows:
        members_by_shop[shop].add(member)
        units_by_shop[shop] += units
    counts_df = count_distinct(df, ["shop"], "member", "members", {"units": "units"})
    assert collect_sorted(counts_df) == [
        (shop, len(members_by_shop[shop] - {None}), units_by_shop[shop])
        for shop in sorted(members_by_shop)
    ]


def test_flags_only_bitmap_words_with_duplicate_ids(spark):
    ids_df = create_local_table(
        spark,
        [(id_,) for id_ in (1, 2, 63, 64, 64, -1, -1, 640, None, None)],
        "id long",
    )
    assert collect_sorted(find_bitmap_words_with_duplicates(ids_df, [], "id")) == [
        (-1,),
        (1,),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(fine_grained, counts_every_row, how):
    keys = [7] * 90 + [-8] * 50 + [None] * 40 + list(range(30))
    child_df = create_local_table(fine_grained, enumerate(keys), "id long, key long")
    parent_df = create_local_table(
        fine_grained, [(key, str(key)) for key in range(20)], "key long, name string"
    )
    relationship = ManyToOne(child_df, "key", row_id="id")
    assert sorted(relationship.hot_keys.values()) == [17, 31]
    assert collect_sorted(
        relationship.join(child_df, parent_df, how)
    ) == collect_sorted(child_df.join(parent_df, "key", how))


def test_all_hot_keys_are_salted(fine_grained, counts_every_row):
    fine_grained.conf.set("spark.sql.shuffle.partitions", "128")
    df = fine_grained.range(3000).withColumn("key", F.col("id") % 150)
    assert len(ManyToOne(df, "key", row_id="id").hot_keys) == 150


def test_salted_join_matches_int_and_long_keys(fine_grained, counts_every_row):
    child_df = fine_grained.range(100).withColumn("key", F.lit(7).cast("long"))
    parent_df = create_local_table(fine_grained, [(7, "seven")], "key int, name string")
    assert salted_join(child_df, parent_df, "key", row_id="id").count() == 100


def test_key_ranges_cover_all_keys_and_exclude_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 3)
    monkeypatch.setattr(key_ranges, "MAX_BLOCKS", 5)
    keys = [-(2**63), *range(0, 50_000, 5000), 2**63 - 1]
    df = create_local_table(
        spark, [(key,) for key in (*keys, -7, 2500, 10**9, None)], "id long"
    )
    keys_df = create_local_table(spark, [(key,) for key in (*keys, None)], "id long")
    assert collect_sorted(key_ranges.filter_by_key_ranges(df, keys_df, "id")) == [
        (n,) for n in sorted([*keys, 2500])
    ]
    assert (
        collect_sorted(key_ranges.filter_by_key_ranges(df, keys_df.limit(0), "id"))
        == []
    )


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = {min(unvisited)}
        while (
            frontier := {
                neighbour for node in component for neighbour in neighbours[node]
            }
            - component
        ):
            component |= frontier
        rows += [(node, min(component), len(component)) for node in component]
        unvisited -= component
    return sorted(rows)


def build_pathological_graph():
    rng = random.Random(11)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    return [
        *((n, n + 1) for n in range(150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, spoke) for spoke in range(4800, 5200)),
        *((rng.randrange(-300, -100), rng.randrange(-300, -100)) for _ in range(120)),
        *[(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1), (7777, 7777)],
    ]


@pytest.mark.parametrize(
    "pairs",
    [build_pathological_graph(), [(1, 3), (2, 3)], []],
    ids=["mixed", "fork", "empty"],
)
def test_connected_components_handles_chains_hubs_and_self_loops(spark, pairs):
    components_df = connected_components(
        create_local_table(spark, pairs, "one long, other long")
    )
    assert collect_sorted(components_df) == reference_connected_components(pairs)
