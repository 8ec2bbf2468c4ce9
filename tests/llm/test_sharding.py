"""Tests for load balancing, rebalancing and slot assignment in the weighted hash tree."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest

from shelfcast.llm import plans
from shelfcast.llm.sharding import Shard, ShardTree, assign_slots, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import to_sorted_rows

KEYS = 60_000


def moves(spark, old_tree, new_tree):
    counts_df = (
        spark.range(KEYS)
        .groupBy(old_tree.shard_of("id"), new_tree.shard_of("id"))
        .count()
    )
    return {(old, new): count / KEYS for old, new, count in counts_df.collect()}


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        (Shard(0, 0, 0, 1), Shard(1, 0, 0, 2), Shard(2, 0, 1, 3), Shard(3, 1, 0, 4))
    )
    expected = {(i, i): (i + 1) / 10 for i in range(4)}
    assert moves(spark, tree, tree) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("count", [5, 8])
def test_adding_shard_moves_only_its_fraction_of_keys(spark, count):
    tree = ShardTree.regular(count)
    fractions = moves(spark, tree, tree.grown())
    moved = {
        (old, new): fraction for (old, new), fraction in fractions.items() if old != new
    }
    assert {new for _, new in moved} == {count}
    assert sum(moved.values()) == pytest.approx(1 / (count + 1), abs=0.01)


def test_reweighting_within_region_does_not_affect_other_regions(spark):
    tree = ShardTree.regular(12)
    weights = {0: 1.5, 3: 0.5}
    reweighted = [
        replace(shard, weight=weights.get(shard.number, 1)) for shard in tree.shards
    ]
    moved = {
        (old, new)
        for old, new in moves(spark, tree, ShardTree(tuple(reweighted)))
        if old != new
    }
    assert (3, 0) in moved and max(map(max, moved)) == 3


def test_slots_are_contiguous_with_skewed_keys(spark):
    rows = [(None if i % 50 == 1 else i * bool(i % 3), str(i % 7)) for i in range(900)]
    docs_df = documents(spark, rows, "shard string, slot string")
    tree = ShardTree.regular(8)
    assigned_df = assign_slots(docs_df, tree)
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    actual = to_sorted_rows(assigned_df.select("shard", "slot", "doc_id", "text"))
    assert Counter(row[2:] for row in actual) == Counter(rows)
    shard_sizes = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    reassigned_df = assign_slots(docs_df.repartition(7), tree)
    assert (
        to_sorted_rows(reassigned_df.select("shard", "slot", "doc_id", "text"))
        == actual
    )


def test_assign_slots_handles_empty_input(spark):
    assert (
        to_sorted_rows(assign_slots(documents(spark, []), ShardTree.regular(2))) == []
    )


def test_written_shards_match_manifest(spark, tmp_path):
    docs_df = documents(
        spark, enumerate(EDGE_CASE_TEXTS), "lang string, source string, n_chars bigint"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    write_shards(docs_df, ShardTree.regular(8), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "shard"
    )
    encoded_rows = [
        (doc_id, (text or "").encode(), shard)
        for doc_id, text, shard in to_sorted_rows(written_df)
    ]
    manifest_df = plans.shard_manifest(spark, str(tmp_path)).drop("slot", "grown_shard")
    assert to_sorted_rows(manifest_df) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "key", shard)
        for doc_id, data, shard in encoded_rows
    ]


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, 0),), (Shard(0, 0, 0), Shard(0, 1, 0))]
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
