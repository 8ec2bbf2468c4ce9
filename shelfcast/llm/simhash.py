"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and an exact Hamming join."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shelfcast.llm.batches import map_texts
from shelfcast.llm.corpus import deduplicate_by_key, row_key
from shelfcast.llm.groups import label_connected_components
from shelfcast.llm.hamming import (
    FINGERPRINT_BITS,
    HammingSettings,
    to_bit_matrix,
    find_hamming_edges,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, XXH64 seed, and Hamming search settings for matching fingerprints."""

    shingle_words: int = 3
    seed: int = 42
    search: HammingSettings = HammingSettings(distance=2)


def _compute_fingerprint(text: bytes, shingle_size: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        votes += to_bit_matrix(hashes[start : start + VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64).item()


def simhash(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's 64-bit SimHash fingerprint by bitwise majority vote over shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts, and tied bits are 0. Text shorter than the shingle size is treated as a single
    shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        fingerprints = [
            _compute_fingerprint(encoded, settings.shingle_words, settings.seed)
            for encoded in encoded_texts
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(text, fingerprint_batch, "bigint")


def _with_canonical_keys(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and minimum component key (``leader``)."""
    fingerprints = materialize(
        docs.select(
            row_key("text").alias("key"), simhash("text", settings).alias("node")
        )
    )
    # Map-side aggregation collapses any number of identical fingerprints before the first shuffle.
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    components = label_connected_components(
        nodes, find_hamming_edges(nodes, settings.search)
    )
    labelled_df = join_lookup(
        fingerprints,
        components.select("node", "copies", "leader"),
        ["node"],
        "copies",
        "left",
    )
    return labelled_df.select("key", "node", coalesce("leader", "key").alias("leader"))


def find_simhash_components(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected when their fingerprints are within the configured Hamming distance, and
    ``component_id`` is the minimum ID in each connected component. It is null only if all IDs in
    the component are null. Null and blank texts have fingerprint 0 and are matched like any other
    text. Duplicate rows are preserved, and sharing an ID does not connect two rows. Only ``doc_id``
    and ``text`` are used. Empty input returns an empty result.
    """
    return _with_canonical_keys(docs, settings).select(
        col("key.id").alias("doc_id"),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the minimum ID in each component (see `find_simhash_components`).

    All columns are preserved. Exactly one row is kept per component, even with duplicate rows or
    non-unique IDs.
    """
    canonical_keys = (
        _with_canonical_keys(docs, settings)
        .filter(col("key") == col("leader"))
        .select("key")
    )
    return (
        deduplicate_by_key(docs, row_key("text"))
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )
