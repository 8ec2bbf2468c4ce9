"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every k-gram is hashed, and the minimum hash in each sliding window is selected with its position.
Two texts with a common substring of ``gram + window - 1`` characters are guaranteed to share a
selected hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from shelfcast.llm.batches import map_texts, lengths_to_offsets
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

FINGERPRINTS_SCHEMA = "array<struct<hash: bigint, position: int>>"
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WinnowSettings:
    """The k-gram length in code points (the noise threshold) and the window size in hashes."""

    gram: int = 16
    window: int = 25


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _rolling_kgram_hashes(
    text: str, gram_size: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    """Compute polynomial rolling hashes modulo 2 ** 64 from differences of prefix sums."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
    hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverse_powers[
        : len(code_points) - gram_size + 1
    ]
    return (hashes ^ (hashes >> 29)) * np.uint64(HASH_MIX_MULTIPLIER)


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minimum hashes.

    Hashes are compared by their upper 32 bits, and ties go to the rightmost position.
    """
    # Pack the inverted position into the lower 32 bits, so a single minimum also breaks ties.
    minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, min(window_size, len(hashes)) - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    distinct_minima = minima[np.append(True, minima[1:] != minima[:-1])]
    return (~distinct_minima & _LOW_32_BITS_MASK).astype(np.int32)


def _winnow_chunk(chunk: pa.Array, settings: WinnowSettings) -> pa.Array:
    texts = chunk.to_pylist()
    max_length = max(map(len, texts))
    powers = _powers(HASH_BASE, max_length)
    inverse_powers = _powers(pow(HASH_BASE, -1, 1 << 64), max_length)
    selected_hashes = [np.empty(0, np.uint64)] * len(texts)
    positions = [np.empty(0, np.int32)] * len(texts)
    for i, text in enumerate(texts):
        if text:
            hashes = _rolling_kgram_hashes(
                text, min(settings.gram, len(text)), powers, inverse_powers
            )
            positions[i] = window_minima(hashes, settings.window)
            selected_hashes[i] = hashes[positions[i]]
    fields = [np.concatenate(selected_hashes).view(np.int64), np.concatenate(positions)]
    fingerprints = pa.StructArray.from_arrays(fields, ["hash", "position"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, positions))), fingerprints
    )


def winnow_fingerprint(
    text: Column | str, settings: WinnowSettings = WinnowSettings()
) -> Column:
    """Compute a text's fingerprints as a `FINGERPRINTS_SCHEMA` array, ordered by position.

    Positions are zero-based code point offsets. Null or empty text has no fingerprints. Text
    shorter than a k-gram or a window has exactly one.
    """
    return map_texts(
        text, lambda chunk: _winnow_chunk(chunk, settings), FINGERPRINTS_SCHEMA
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprint arrays by hash, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def build_fingerprint_index(
    docs: DataFrame, settings: WinnowSettings = WinnowSettings()
) -> DataFrame:
    """Explode each ``text`` into one ``doc_id``, ``hash``, ``position`` row per fingerprint.

    Duplicate rows produce duplicate fingerprints, and other columns are ignored. Empty input
    returns an empty result.
    """
    return docs.select("doc_id", inline(winnow_fingerprint("text", settings)))


def find_reused_passages(
    docs: DataFrame, settings: WinnowSettings = WinnowSettings()
) -> DataFrame:
    """Match each fingerprint to its first occurrence in the lowest-ID document that contains it.

    Returns ``doc_id``, ``position``, ``source_id`` and ``source_position``, excluding matches
    within the same document. A passage shared by n documents therefore yields n - 1 rows per
    fingerprint rather than all pairs. Rows with a null ID are dropped.
    """
    index = materialize(
        build_fingerprint_index(docs.filter(col("doc_id").isNotNull()), settings)
    )
    first_occurrences = index.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin"), F.count("*").alias("marks")
    )
    matches = join_lookup(
        index, first_occurrences.filter(col("marks") > 1), ["hash"], "marks"
    )
    return matches.filter(col("doc_id") != col("origin.doc_id")).select(
        "doc_id",
        "position",
        col("origin.doc_id").alias("source_id"),
        col("origin.position").alias("source_position"),
    )
