"""Sequence packing for training data that never splits a document that fits in one sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.bins import best_fit_decreasing, improve_by_exchanges
from shelfcast.llm.corpus import integer_divide
from shelfcast.llm.tokens import ID_BYTES, token_ids
from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.scratch import materialize

# Number of pools whose least-filled sequences are repacked together in the second pass.
POOL_MERGE_FACTOR = 64
_PLACEMENT_SCHEMA = "pool bigint, number bigint, length bigint, loose boolean, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackSettings:
    """Settings for tokenization and sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        pool_pieces: Maximum number of pieces per pool. Each pool is packed by a single task.
    """

    capacity: int = 2048
    end_id: int = 0
    tokenizer_path: str | None = None
    pool_pieces: int = 16_384


def tokenize_and_split(
    docs: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Tokenize each text, append the end token, and split it if it exceeds the capacity.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and the binary ``ids``. The first
    piece holds the remainder, and all later pieces are full. A null or empty text yields only the
    end token. Each row is treated as a document, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    capacity = settings.capacity
    end_token = lit(settings.end_id.to_bytes(ID_BYTES, "little"))
    ids = concat(token_ids("text", settings.tokenizer_path), end_token)
    tokenized = docs.select("doc_id", ids.alias("ids"))
    num_tokens = integer_divide(F.length("ids"), ID_BYTES)
    ends = F.sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    length = least("end", lit(capacity))
    start = col("end") - length
    return tokenized.select(
        "doc_id", "ids", posexplode(ends).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def _pack_pools(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack each ``pool`` and flag the pieces in its least-filled sequence as ``loose``.

    A sequence's id is the ``number`` of its first piece.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        by_length, placements = defaultdict(list), []
        for piece in pool.sort_by([("number", "descending")]).to_pylist():
            by_length[piece["length"]].append(piece)
        bins = best_fit_decreasing(pool["length"].to_pylist(), capacity)
        for rank, lengths in enumerate(
            sorted(improve_by_exchanges(bins, capacity), key=sum)
        ):
            sequence = {
                "loose": rank == 0,
                "sequence_id": by_length[lengths[0]][-1]["number"],
            }
            for length, offset in zip(lengths, accumulate(lengths, initial=0)):
                placements.append(
                    by_length[length].pop() | sequence | {"offset": offset}
                )
        return pa.Table.from_pylist(placements)

    return (
        pieces.select("pool", "number", "length")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a 0-based ``offset``, leaving no gaps in a sequence.

    Pieces are sorted by ``length`` and distributed round-robin across pools, so every pool has the
    same length distribution and a bounded size, even with duplicates. Bin packing uses only the
    lengths. Ties are broken by a content hash, so the result is deterministic. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and empty input gives empty output.

    Raises:
        ValueError: If any length is null or not between 1 and the capacity.
    """
    capacity = settings.capacity
    length = col("row.length")
    wrapped = materialize(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    num_short, num_valid, total = wrapped.agg(
        count_if(length < capacity), count_if(length.between(1, capacity)), count("*")
    ).first()
    if num_valid < total:
        raise ValueError(
            f"{total - num_valid} pieces have no length from 1 to {capacity}"
        )
    numbered = with_row_number(wrapped, [length, xxhash64(to_json("row"))], "number")
    num_pools = max(ceil(num_short / settings.pool_pieces), 1)
    pooled = numbered.filter(length < capacity).select(
        (col("number") % num_pools).alias("pool"), "number", length.alias("length")
    )
    placements = _pack_pools(pooled, capacity)
    if num_pools > 1:
        placements = materialize(placements)
        to_repack = placements.filter("loose").withColumn(
            "pool", integer_divide(col("pool"), POOL_MERGE_FACTOR)
        )
        placements = placements.filter("NOT loose").union(
            _pack_pools(to_repack, capacity)
        )
    return numbered.join(placements, "number", "left").select(
        "row.*",
        coalesce("sequence_id", "number").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def pack_documents(
    docs: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Run `tokenize_and_split` and `pack_pieces` on all rows, keeping each piece's ``ids``.

    ``copy_id`` is a deterministic, 1-based row number over ``docs`` that distinguishes rows with
    the same ``doc_id``. Token ids bypass sorting and bin packing, so they are shuffled at most once.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    row_key = struct("doc_id", xxhash64("text").alias("digest"), row_no)
    tokenized = tokenize_and_split(
        docs.select(row_key.alias("doc_id"), "text"), settings
    )
    pieces = materialize(
        tokenized.select("doc_id.*", "piece", "start", "length", "ids")
    )
    grouped = pieces.groupBy("doc_id", "digest", "row_no").agg(
        collect_list(struct("piece", "length")).alias("pieces")
    )
    numbered = with_row_number(grouped, ["doc_id", "digest"], "copy_id")
    placements = pack_pieces(numbered.select("copy_id", inline("pieces")), settings)
    row_placements = placements.drop("length").join(
        numbered.select("copy_id", "row_no"), "copy_id"
    )
    return pieces.join(row_placements.hint("shuffle_hash"), ["row_no", "piece"]).select(
        "doc_id", "copy_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
