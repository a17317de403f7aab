"""Tests that rows are sharded in proportion to weight and that rebalancing moves rows only where necessary."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import queries
from touchline.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_new_shard,
    write_shards,
)

WEIGHTED_LAYOUT = [
    replace(shard, weight=shard.number % 4) for shard in build_uniform_layout(14, 3, 2)
]


def compute_shard_assignments(spark, *layouts, num_rows=40_000):
    shard_columns = (
        shard_for_key(col("id"), layout).alias(f"s{n}")
        for n, layout in enumerate(layouts)
    )
    return collect_rows(spark.range(num_rows).select(*shard_columns))


def reference_shard_for_key(key, layout):
    """Return the shard for one key using hierarchical weighted rendezvous hashing in plain Python."""
    shards = [shard for shard in layout if shard.weight]
    for depth in (1, 2, 3):
        children = defaultdict(list)
        for shard in shards:
            children[
                "/".join([shard.region, shard.rack, str(shard.number)][:depth])
            ].append(shard)
        scores = {}
        for name, leaves in children.items():
            key_hash = xxhash.xxh64_intdigest(
                key.to_bytes(8, "little"), xxhash.xxh64_intdigest(name.encode(), 42)
            )
            scores[name] = -math.log(((key_hash >> 12) + 0.5) / 2**52) / sum(
                leaf.weight for leaf in leaves
            )
        shards = children[min(scores, key=scores.get)]
    return shards[0].number


def assert_contiguous_slots(sharded_df):
    slots = collect_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in slots)
    assert sorted(slots) == sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


def test_assignments_match_reference_and_are_proportional_to_weights(spark):
    assignments = [
        shard for (shard,) in compute_shard_assignments(spark, WEIGHTED_LAYOUT)
    ]
    assert assignments[:500] == [
        reference_shard_for_key(key, WEIGHTED_LAYOUT) for key in range(500)
    ]
    total_weight = sum(shard.weight for shard in WEIGHTED_LAYOUT)
    expected_counts = {
        shard.number: len(assignments) * shard.weight / total_weight
        for shard in WEIGHTED_LAYOUT
        if shard.weight
    }
    assert Counter(assignments) == pytest.approx(expected_counts, rel=0.08)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    layout = build_uniform_layout(24)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    moves = {
        (old, new)
        for old, new in compute_shard_assignments(spark, layout, reweighted_layout)
        if old != new
    }
    for old, new in moves:
        assert new == 0 if old < 4 else new < 4 if old < 8 else new < 8
    assert len(moves) > 24


def test_adding_seventeenth_shard_moves_proportional_share_only_to_new_shard(spark):
    destinations = [
        new
        for old, new in compute_shard_assignments(
            spark, build_uniform_layout(16), build_uniform_layout(17)
        )
        if old != new
    ]
    assert set(destinations) == {16} and len(destinations) == pytest.approx(
        40_000 / 17, rel=0.08
    )


@pytest.mark.parametrize(
    "layout",
    [
        build_uniform_layout(1),
        build_uniform_layout(13),
        WEIGHTED_LAYOUT,
        with_new_shard(build_uniform_layout(10)[8:]),
    ],
)
def test_expanding_any_layout_moves_proportional_share_only_to_new_shard(spark, layout):
    expanded_layout = with_new_shard(layout)
    destinations = [
        new
        for old, new in compute_shard_assignments(spark, layout, expanded_layout)
        if old != new
    ]
    assert set(destinations) == {expanded_layout[-1].number}
    assert len(destinations) == pytest.approx(
        40_000 / sum(shard.weight for shard in expanded_layout), rel=0.08
    )


def test_adding_shard_to_full_regions_gives_next_uniform_layout():
    assert with_new_shard(build_uniform_layout(16)) == build_uniform_layout(17)


@pytest.mark.parametrize(
    "layout",
    [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0)] * 2],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_edge_case_rows_get_unique_slots_and_are_written_by_shard(
    spark, tmp_path, many_partitions
):
    rows = EDGE_CASE_ROWS + [(n % 50, "same") for n in range(300)]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)).withColumn("Slot", lit("old")),
        build_uniform_layout(4),
    )
    assert_contiguous_slots(sharded_df)
    assert_extra_columns_preserved(sharded_df)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(assign_shards(documents(spark, []), build_uniform_layout(4))) == []
    )


def test_document_shards_query_on_sample_data(spark, sample_feeds):
    sharded_df = queries.document_shards(spark, sample_feeds)
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter("grown_shard NOT IN (shard, 16)").isEmpty()
    assert sharded_df.count() == queries.read_table(spark, sample_feeds).count()
