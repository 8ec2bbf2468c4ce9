"""Weighted mixing of corpus sources using only built-in DataFrame functions.

Each source's words are concatenated and split into fixed-size blocks. Each output shard samples
its block count per source from a multinomial distribution. A source's n-th draw is mapped through
a pseudorandom permutation to a block index, which is the join key for the blocks. These steps
shuffle only word counts, not document text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.combine import constant
from shelfcast.llm.corpus import (
    bisect_right,
    deduplicate_by_key,
    integer_divide,
    row_key,
)
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
SHUFFLE_ROUNDS = 48
SLOTS_PER_TASK = 10_000_000
_SOURCE_PLAN_SCHEMA = (
    "array<struct<source_no: int, source: string, source_size: bigint, target: double, "
    "words: bigint, blocks: bigint, quota: bigint>>"
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size and composition of the mix.

    Attributes:
        weights: A mapping of source name to weight, where omitted sources get zero. Alternatively,
            a sequence cycled over the sources in code point order, with the null source last.
        volume: Target word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a word can be sampled.
        max_sources: Limits the source table, which is collected and broadcast. Exceeding it raises.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    max_sources: int = 100_000
    seed: int = 0


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate the volume by weight, redistributing any excess over a source's epoch cap."""
    targets = [Fraction(0)] * len(sizes)
    exact_weights = list(map(Fraction, weights))
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    weighted_indices = [i for i, weight in enumerate(exact_weights) if weight]
    # Process sources in the order they reach their cap, so a single pass is enough.
    for i in sorted(weighted_indices, key=lambda i: sizes[i] / exact_weights[i]):
        targets[i] = min(
            remaining_words * exact_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of 0 to size - 1, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012).
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        swap_hash = xxhash64(key, round_num, greatest(position, partner))
        return when(swap_hash < 0, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(SHUFFLE_ROUNDS)), index, swap_or_not)


def _plan_sources(doc_sizes: DataFrame, settings: MixSettings) -> list[dict]:
    """Return one entry per source with its target in ``words`` and its ``quota`` of block draws."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(settings.max_sources + 1)
        .collect()
    )
    if len(totals) > settings.max_sources:
        raise ValueError(f"more than {settings.max_sources} sources; raise max_sources")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    if isinstance(settings.weights, Mapping):
        weights = [settings.weights.get(name, 0) for name, _ in totals]
    else:
        weights = [weight for _, weight in zip(totals, cycle(settings.weights))]
    sizes = [size for _, size in totals]
    targets = allocate_capped_targets(
        sizes, weights, settings.volume, settings.max_epochs
    )
    plan = []
    for source_no, ((name, size), target) in enumerate(zip(totals, targets)):
        num_blocks = ceil(size / settings.block_words)
        full_epochs, remainder = divmod(round(target), max(size, 1))
        quota = full_epochs * num_blocks + ceil(remainder / settings.block_words)
        plan.append(
            {
                "source_no": source_no,
                "source": name,
                "source_size": size,
                "target": float(target),
            }
            | {"words": round(target), "blocks": num_blocks, "quota": quota}
        )
    return plan


def _sample_shard_counts(
    spark: SparkSession, sources: DataFrame, quotas: list[int], settings: MixSettings
) -> DataFrame:
    """Sample the number of blocks each shard draws from each source.

    Each slot picks a source with probability proportional to its quota. A source that falls short
    of its quota is topped up in extra shards at its expected per-shard rate.
    """
    num_slots = sum(quotas)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_slots // SLOTS_PER_TASK
    )
    slot_hash = pmod(xxhash64(lit(settings.seed), "id"), lit(max(num_slots, 1)))
    counts = materialize(
        spark.range(0, num_slots, 1, num_partitions)
        .select(
            integer_divide(col("id"), settings.shard_blocks).alias("shard"),
            slot_hash.alias("ticket"),
        )
        .withColumn("source_no", bisect_right(list(accumulate(quotas)), col("ticket")))
        .groupBy("source_no", "shard")
        .agg(count("*").alias("drawn"))
    )
    totals = counts.groupBy("source_no").agg(F.sum("drawn").alias("drawn"))
    shortfall = col("quota") - zeroifnull("drawn")
    draws_per_shard = F.ceil(col("quota") * settings.shard_blocks / max(num_slots, 1))
    first_extra_shard = lit(ceil(num_slots / settings.shard_blocks)).cast("bigint")
    extra_shards = sequence(
        first_extra_shard,
        first_extra_shard + integer_divide(shortfall - 1, draws_per_shard),
    )
    extra_counts = (
        sources.join(totals, "source_no", "left")
        .filter(shortfall > 0)
        .select(
            "source_no",
            explode(extra_shards).alias("shard"),
            draws_per_shard.alias("drawn"),
        )
    )
    return counts.unionByName(extra_counts)


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per shard slot with its assigned ``block`` and the number of words to use.

    Draws beyond a source's quota are discarded. A partial last block always ends the epoch, so the
    word count before any draw is known and the final draw can be trimmed to the exact target.
    """
    first_draw = col("running_drawn") - col("drawn")
    last_draw = least("running_drawn", "quota") - 1
    # The counts are small but explode into many slots, so Spark must not coalesce their partitions.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = (
        with_running_totals(counts, ["source_no"], "shard", ["drawn"])
        .join(broadcast(sources), "source_no")
        .filter(first_draw <= last_draw)
        .repartition(num_partitions, "shard")
        .withColumn("draw", explode(sequence(first_draw, last_draw)))
    )
    seed = lit(settings.seed)
    epoch = integer_divide(col("draw"), col("blocks"))
    index = col("draw") % col("blocks")
    num_full_blocks = integer_divide(col("source_size"), settings.block_words)
    permuted_index = permute_index(
        index, num_full_blocks, xxhash64(seed, "source_no", epoch)
    )
    words_before = epoch * col("source_size") + index * settings.block_words
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_no", "draw")
    )
    return draws.select(
        "source_no",
        when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        epoch.alias("epoch"),
        least(col("words") - words_before, lit(settings.block_words)).alias("filled"),
    )


def _split_at_block_boundaries(doc_positions: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries. ``offset`` and ``end`` are relative to the block."""
    doc_start = col("position")
    doc_end = col("position") + col("size")
    blocks = sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    return (
        doc_positions.filter(col("size") > 0)
        .select("key", "source_no", "position", "size", explode(blocks).alias("block"))
        .withColumn("start", greatest(block_start - doc_start, lit(0)))
        .withColumn("offset", greatest(doc_start - block_start, lit(0)))
        .withColumn("end", doc_end - block_start)
    )


@dataclass(frozen=True)
class CorpusMix:
    """A sampled mix that can be read as blocks, per-document usage or documents."""

    _docs: DataFrame
    _laid_out: DataFrame
    _pieces: DataFrame

    def blocks(self) -> DataFrame:
        """Return the document spans in each slot, as words ``start`` to ``start + length``."""
        doc_id = col("key.id").alias("doc_id")
        return self._pieces.select(
            "shard", "slot", "offset", doc_id, "start", "length", "epoch"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken``."""
        join_keys = ["source_no", "position", "size"]
        sampled_counts = self._pieces.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self._laid_out.join(sampled_counts, join_keys, "left").select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, once per epoch in which they are sampled.

        Fully sampled texts are unchanged. Partially sampled texts are reduced to the sampled
        words, preserving their order and whitespace.
        """
        spans = sort_array(collect_list(struct("start", "length")))
        epoch_spans = self._pieces.groupBy("key", "position", "size", "epoch").agg(
            spans.alias("runs"), (F.sum("length") == col("size")).alias("whole")
        )

        def extract_spans(words: Column) -> Column:
            slices = transform(
                "runs", lambda span: F.slice(words, span["start"] + 1, span["length"])
            )
            return array_join(flatten(slices), "")

        # Wrap in a single-element array so the regex runs once per text instead of once per span.
        words = array(regexp_extract_all("row.text", lit(WORD_AND_SPACE_PATTERN), 0))
        text = when(col("whole"), col("row.text")).otherwise(
            transform(words, extract_spans)[0]
        )
        sampled_docs = deduplicate_by_key(self._docs, _document_key()).join(
            epoch_spans, "key"
        )
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")


def _document_key() -> Column:
    return row_key("text", "source")


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> CorpusMix:
    """Sample a weighted mix of ``docs``, which must have ``doc_id``, ``text`` and ``source``.

    Each source contributes its target, rounded to a whole word, and no word is sampled more than
    ``max_epochs`` times. The result depends on the rows and the seed, not on partitioning.

    Words are split on ASCII whitespace. Null or blank texts are never sampled, and long texts span
    multiple blocks. Null is treated as a regular source. Duplicate rows and rows with a duplicate
    or null id each count as a separate document. An empty DataFrame produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(_document_key().alias("key"), "source", word_count.alias("size"))
    )
    plan = _plan_sources(doc_sizes, settings)
    sources = spark.range(0, 1, 1, 1).select(
        inline(constant(plan, _SOURCE_PLAN_SCHEMA))
    )
    source_lookup = broadcast(sources.select("source_no", col("source").alias("name")))
    indexed_docs = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    doc_positions = (
        with_running_totals(
            indexed_docs.select("source_no", "key", "size"),
            ["source_no"],
            "key",
            ["size"],
        )
        .withColumn("position", col("running_size") - col("size"))
        .join(broadcast(sources), "source_no")
    )
    counts = _sample_shard_counts(
        spark, sources, [source["quota"] for source in plan], settings
    )
    # Force a sort-merge join: Spark estimates the slots from the small counts and would broadcast.
    slots = _assign_blocks_to_slots(counts, sources, settings).hint("merge")
    spans = (
        _split_at_block_boundaries(doc_positions, settings.block_words)
        .join(slots, ["source_no", "block"])
        .withColumn("length", least("end", "filled") - col("offset"))
        .filter(col("length") > 0)
    )
    return CorpusMix(docs, doc_positions, spans)
