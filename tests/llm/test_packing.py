"""Tests for tokenization, bin-packing local search and the document-to-sequence round trip."""

import math
import os
import random
from array import array
from collections import Counter
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.bins import best_fit_decreasing, improve_by_exchanges
from shelfcast.llm.packing import (
    PackSettings,
    assemble_sequences,
    pack_pieces,
    tokenize_and_split,
)
from shelfcast.llm.tokens import DEFAULT_TOKENIZER, token_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_sorted_rows


def reference_token_ids(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_name}")
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sum_squared_bin_sizes(bins):
    return sum(sum(items) ** 2 for items in bins)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    fragments = [*" \n\t\r\xa0\x1c\x85'sé柚🍞.7", "  ", "'ll", "bread", "\n\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6000)) for _ in range(10)),
    ]
    texts += ["a  <|endoftext|> b", "x" * 9000 + " " * 9000 + "end"]
    ids_col = token_ids("text", f"{os.environ['TOKENIZER_DIR']}/{name}")
    actual = to_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", ids_col)
    )
    assert [
        array("I", id_bytes).tolist() for _, id_bytes in actual
    ] == reference_token_ids(texts, name)


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(bins) == 3
    assert list(map(sorted, improve_by_exchanges(bins, 10))) == [[3, 3, 4]] * 2


@pytest.mark.parametrize(("least", "most"), [(1, 100), (20, 45), (1, 3), (51, 100)])
def test_local_search_preserves_items_and_never_worsens_packing(least, most):
    lengths = random.Random(0).choices(range(least, most + 1), k=600)
    initial_bins = best_fit_decreasing(lengths, 100)
    bins = improve_by_exchanges(initial_bins, 100)
    assert sorted(item for items in bins for item in items) == sorted(lengths)
    assert all(0 < sum(items) <= 100 for items in bins)
    assert len(bins) <= len(initial_bins) and sum_squared_bin_sizes(
        bins
    ) >= sum_squared_bin_sizes(initial_bins)


def test_documents_round_trip_through_packed_sequences(spark):
    settings = PackSettings(capacity=256, pool_pieces=150)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(prose(seed, 1 + seed % 170) for seed in range(400))]
        )
    ]
    rows += [
        (500, "a" + " a" * 254),
        (501, "a" + " a" * 255),
        (None, "no id"),
        *[rows[40]] * 200,
    ]
    expected = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids, end_offsets = [*ids, 0], range(len(ids) % 256 + 1, len(ids) + 2, 256)
        spans = pairwise([0, *end_offsets])
        expected += [
            (doc_id, piece, start, *ids[start:end])
            for piece, (start, end) in enumerate(spans)
        ]

    docs_df = documents(spark, rows)
    packed_df = pack_pieces(tokenize_and_split(docs_df, settings), settings)

    sequences = {
        sequence_id: array("I", ids)
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    placements = to_sorted_rows(packed_df.drop("ids"))
    actual = [
        (doc_id, piece, start, *sequences[sequence_id][offset : offset + length])
        for doc_id, piece, start, length, sequence_id, offset in placements
    ]
    assert Counter(actual) == Counter(expected)
    sequence_lengths = list(map(len, sequences.values()))
    assert (
        sum(sequence_lengths) == sum(len(piece) - 3 for piece in expected)
        and max(sequence_lengths) == 256
    )
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 256)
    repacked_df = pack_pieces(
        tokenize_and_split(docs_df.repartition(2), settings), settings
    )
    assert to_sorted_rows(repacked_df.drop("ids")) == placements


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(documents(spark, [(1, "", 5), (2, "", length)], "length bigint"))
