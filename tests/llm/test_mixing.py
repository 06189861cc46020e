from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from starledger.llm.mixing import apply_mix, plan_mix
from starledger.operators.frames import create_local_table
from tests.llm.support import docs_with_edge_case_ids, corpus
from tests.support import collect_sorted


def make_docs_by_source(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (i, "w " * size if size else None, source)
        for i, (source, size) in enumerate(pairs)
    ]
    return create_local_table(spark, rows, "doc_id long, text string, source string")


def make_skewed_docs(spark):
    rng = random.Random(5)
    counts = {"hot": 900, "mid": 200, None: 60}
    sizes = {
        s: [int(rng.paretovariate(1.2) * 9) for _ in range(n)]
        for s, n in counts.items()
    }
    return make_docs_by_source(spark, sizes | {"long": [200_000, 3]})


def test_caps_targets_at_max_epochs_and_redistributes_excess_by_weight(spark):
    # 1,500 words are allocated by weights 3, 1, 2, 3, 1. Z, b and the empty é are capped at 40, 360 and 0.
    documents_df = make_docs_by_source(
        spark, {"Z": [20], "a": [500], "b": [90, 90], "é": [0], None: [300]}
    )
    plan = plan_mix(documents_df, (3, 1, 2), scale=1.5, max_epochs=2).collect()
    targets = {row.source: (row.source_size, row.target) for row in plan}
    assert targets == {
        "Z": (20, 40.0),
        "a": (500, 550.0),
        "b": (180, 360.0),
        "é": (0, 0.0),
        None: (300, 550.0),
    }
    assert {row.copies for row in plan if row.source in ("Z", "b")} == {2}


def test_copy_counts_round_sampling_rate_and_meet_source_targets(spark):
    rows_by_source = defaultdict(list)
    for row in plan_mix(
        make_skewed_docs(spark), {"hot": 2, "mid": 1, None: 0.1}, scale=0.15
    ).collect():
        rows_by_source[row.source].append(row)
    assert [row.copies for row in rows_by_source["long"]] == [0, 0]
    for rows in rows_by_source.values():
        target = rows[0].target
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - target) < max(
            r.size for r in rows
        )


def test_sampling_depends_on_seed_not_partitioning(spark, fine_grained):
    plan = collect_sorted(plan_mix(make_skewed_docs(spark), (1,), scale=0.1))
    assert (
        collect_sorted(
            plan_mix(make_skewed_docs(fine_grained).repartition(7), (1,), scale=0.1)
        )
        == plan
    )
    assert (
        collect_sorted(plan_mix(make_skewed_docs(spark), (1,), scale=0.1, seed=1))
        != plan
    )


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    documents_df = docs_with_edge_case_ids(spark)
    mixed_df = apply_mix(documents_df, plan_mix(documents_df, (1,), scale=2))
    assert mixed_df.dtypes == documents_df.dtypes
    assert (
        collect_sorted(mixed_df, "doc_id", "copies")
        == [(1, "extra")] * 2 + [(2, "extra")] * 2
    )


def test_empty_input(spark):
    assert collect_sorted(plan_mix(corpus(spark, []), (1, 2))) == []


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(corpus(spark, ["a"]), weights)
