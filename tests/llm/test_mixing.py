"""Tests for source mixing: target allocation, permutations and word-level block contents."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from shelfcast.llm.mixing import (
    WORD_PATTERN,
    MixSettings,
    allocate_capped_targets,
    mix_sources,
    permute_index,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_sorted_rows

SMALL_BLOCK_SETTINGS = MixSettings(block_words=32, shard_blocks=20)
SOURCES = ["web", "web", "web", "Wiki", "books", None, "é"]
ROWS = [
    (doc_id, prose(doc_id, 1 + doc_id * 37 % 200), SOURCES[doc_id % 7])
    for doc_id in range(140)
]


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, SMALL_BLOCK_SETTINGS)


@pytest.fixture(scope="module")
def blocks(mix):
    return to_sorted_rows(mix.blocks())


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100], [1, 1], [150, 150]),
        ([10, 100, 90], [3, 1, 2], [20, 100, 180]),
        ([0, 40], [3, 1], [0, 60]),
        ([10, 90], [1, 0], [20, 0]),
    ],
)
def test_redistributes_shortfall_from_capped_sources(sizes, weights, targets):
    assert allocate_capped_targets(sizes, weights, 1.5, 2) == targets


def test_permute_index_yields_permutation_for_each_size_and_key(spark):
    params_df = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 200) for key in (0, 1)]
    )
    size, key = (col(name) for name in params_df.columns)
    permutation_col = transform(
        sequence(lit(0), size - 1), lambda index: permute_index(index, size, key)
    )
    permutations = [row[0] for row in params_df.select(permutation_col).collect()]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sorted(permutations[-1]) != permutations[-1] != permutations[-2]


def test_each_source_meets_target_word_count(mix):
    source_sizes = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(split_words(text))
    sorted_sources = ["Wiki", "books", "web", "é", None]
    targets = allocate_capped_targets(
        [source_sizes[name] for name in sorted_sources], [3, 1, 2, 3, 1], 1.5, 2
    )
    usage_rows = mix.usage().collect()
    sampled_words = Counter()
    for row in usage_rows:
        sampled_words[row.source] += row.taken
        assert row.taken <= 2 * row.size == 2 * len(split_words(ROWS[row.doc_id][1]))
        assert row.source_size == source_sizes[row.source]
        assert row.target == float(targets[sorted_sources.index(row.source)])
    assert len(usage_rows) == len(ROWS)
    assert [sampled_words[name] for name in sorted_sources] == list(map(round, targets))


def test_slots_hold_full_single_source_blocks_without_repeats_per_epoch(blocks):
    slot_sizes = Counter()
    slot_sources = defaultdict(set)
    word_usage = Counter()
    for shard, slot, offset, doc_id, start, length, epoch in blocks:
        assert offset == slot_sizes[shard, slot]
        slot_sizes[shard, slot] += length
        slot_sources[shard, slot].add(ROWS[doc_id][2])
        word_usage.update(
            (doc_id, word_index, epoch) for word_index in range(start, start + length)
        )
    assert max(word_usage.values()) == max(map(len, slot_sources.values())) == 1
    assert sum(num_words != 32 for num_words in slot_sizes.values()) <= 2 * len(
        set(SOURCES)
    )
    assert [slot for shard, slot in slot_sizes if shard == 0] == list(range(20))
    assert len(set().union(*(slot_sources[0, slot] for slot in range(20)))) > 2


def test_mixed_documents_contain_only_sampled_words(docs, mix, blocks):
    expected = defaultdict(list)
    for _, _, _, doc_id, start, length, epoch in sorted(blocks, key=lambda row: row[4]):
        expected[doc_id, epoch] += split_words(ROWS[doc_id][1])[start : start + length]
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    actual = [(row.doc_id, split_words(row.text)) for row in mixed_df.collect()]
    assert sorted(actual) == sorted(
        (doc_id, words) for (doc_id, _), words in expected.items()
    )


def test_output_depends_on_seed_not_partitioning(docs, blocks):
    assert (
        to_sorted_rows(mix_sources(docs.repartition(5), SMALL_BLOCK_SETTINGS).blocks())
        == blocks
    )
    assert (
        to_sorted_rows(
            mix_sources(docs, replace(SMALL_BLOCK_SETTINGS, seed=1)).blocks()
        )
        != blocks
    )


def test_usage_includes_edge_case_and_duplicate_rows(spark):
    rows = [(doc_id, text, "kept") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, "Word", "kept"),
        (None, "no id", "kept"),
        (9, "left out", "other"),
        (10, "", None),
    ]
    settings = MixSettings(weights={"kept": 1, None: 1}, volume=3)
    usage_df = mix_sources(documents(spark, rows, "source string"), settings).usage()
    expected = [
        (doc_id, 2 * len(split_words(text)) * (source == "kept"))
        for doc_id, text, source in rows
    ]
    assert Counter(to_sorted_rows(usage_df.select("doc_id", "taken"))) == Counter(
        expected
    )


def test_too_many_sources_raises(docs):
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(docs, MixSettings(max_sources=4))
