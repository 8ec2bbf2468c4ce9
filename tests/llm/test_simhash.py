"""Tests for SimHash fingerprints and the pigeonhole join, using an all-pairs reference."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from shelfcast.llm import hamming
from shelfcast.llm.groups import spanning_edges
from shelfcast.llm.hamming import HammingSettings
from shelfcast.llm.simhash import drop_near_duplicates, find_simhash_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    prose,
)
from tests.support import create_df, to_sorted_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in set_bits)


def make_skewed_fingerprints():
    """Return random fingerprints, near-duplicates of some, and a cluster sharing its upper 52 bits."""
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for fingerprint in fingerprints[:200]:
        fingerprints.append(
            fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(12) for _ in range(120)]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_fingerprints_and_components_match_reference(spark):
    long_text = prose(1, 1500)
    texts = [
        long_text,
        long_text.upper(),
        *(f"{long_text} {prose(i, i)}" for i in range(1, 60, 3)),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        "É a b",
        "é a b",
        *map(prose, range(10)),
    ]
    rows = [
        *enumerate(reversed(texts)),
        (0, texts[-1]),
        (1, long_text),
        (None, long_text),
        (None, "alone"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = reference_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )

    actual = to_sorted_rows(find_simhash_components(documents(spark, rows)))

    assert len(set(fingerprints)) > len(set(components))
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert Counter(unsigned) == Counter(zip(ids, fingerprints, components))


@pytest.mark.parametrize(
    "settings",
    [HammingSettings(slice_rows=16), HammingSettings(distance=3, probe_cost=0.001)],
    ids=["tiled", "probing"],
)
def test_hamming_edges_match_all_pairs_connectivity(spark, settings):
    fingerprints = make_skewed_fingerprints()
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= settings.distance
    )
    nodes_df = create_df(spark, "node bigint", zip(fingerprints.tolist())).repartition(
        3
    )
    edges = np.array(to_sorted_rows(hamming.find_hamming_edges(nodes_df, settings))).T
    assert (
        spanning_edges(edges)
        == spanning_edges(fingerprints[np.array(np.nonzero(adjacency))])
    ).all()


def test_skewed_fingerprints_allocate_thresholds_to_selective_part(spark):
    fingerprints = make_skewed_fingerprints()
    nodes_df = create_df(spark, "node bigint", zip(fingerprints.tolist()))
    thresholds = hamming.build_probe_plan(
        nodes_df, HammingSettings(probe_cost=0.1)
    ).thresholds(fingerprints)
    assert (thresholds.sum(axis=0) == 2 - len(thresholds) + 1).all()
    assert (thresholds == 0).all(axis=0).sum() > 400
    assert (thresholds == -1).any(axis=0).sum() > 100


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).random((4, 4, 50)).cumsum(axis=1)
    thresholds, cost = hamming.allocate_thresholds(costs)
    valid_allocations = [
        units for units in product(range(4), repeat=4) if sum(units) == 3
    ]
    assert np.allclose(
        cost,
        np.min([costs[range(4), units].sum(axis=0) for units in valid_allocations], 0),
    )
    assert np.allclose(
        cost, np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=0)
    )


def test_partition_bits_groups_correlated_bits():
    rng = np.random.default_rng(0)
    bits = (np.tile(rng.random((500, 2)), 32) + rng.random((500, 64)) > 1).astype(float)
    parts = hamming.partition_bits(bits.T @ bits, len(bits), 2)
    assert sorted(map(sorted, parts)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_part_count_decreases_for_very_large_corpus():
    assert [
        hamming.choose_part_count(10**exponent, HammingSettings())
        for exponent in (6, 11)
    ] == [3, 2]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    rows = [(5, prose(1)), (3, prose(1).upper()), (3, prose(1).upper()), (3, prose(2))]
    docs_df = documents(
        spark, [*rows, (9, None), (8, ""), (None, prose(2)), (None, prose(3))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, prose(1).upper()), (3, prose(2)), (8, ""), (None, prose(3))]
    assert Counter(to_sorted_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )
