"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import numpy as np
import pytest

from shelfcast.llm import winnowing
from shelfcast.llm.__main__ import main
from shelfcast.llm.winnowing import (
    WinnowSettings,
    jaccard_similarity,
    winnow_fingerprint,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_sorted_rows


def reference_window_minima(hashes, window_size):
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    return sorted(
        {
            min(positions, key=lambda pos: (hashes[pos] >> 32, -pos))
            for positions in windows
        }
    )


def reference_fingerprints(text, ngram_size, window_size):
    hashes = []
    for start in range(max(len(text) - ngram_size + 1, bool(text))):
        terms = (
            (ord(c) + 1) * winnowing.HASH_BASE**i
            for i, c in enumerate(text[start:][:ngram_size])
        )
        value = sum(terms) % 2**64
        hashes.append((value ^ value >> 29) * winnowing.HASH_MIX_MULTIPLIER % 2**64)
    return [(hashes[pos], pos) for pos in reference_window_minima(hashes, window_size)]


@pytest.mark.parametrize("window", [1, 2, 4, 7, 500])
def test_window_minima_selects_rightmost_minimum(window):
    hashes = np.random.default_rng(0).integers(0, 4, 200, np.uint64) << np.uint64(62)
    actual = winnowing.window_minima(hashes, window)
    assert actual.tolist() == reference_window_minima(hashes.tolist(), window)


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], "a" * 40, "abab" * 10, "12345", prose(1, 300)]
    docs_df = documents(spark, enumerate(texts))
    actual = sorted(
        docs_df.select(
            "doc_id", winnow_fingerprint("text", WinnowSettings(5, 6))
        ).collect()
    )
    unsigned = [
        [(value % 2**64, pos) for value, pos in fingerprints]
        for _, fingerprints in actual
    ]
    assert unsigned == [reference_fingerprints(text or "", 5, 6) for text in texts]


def test_locates_all_shared_substrings_of_guaranteed_length(spark):
    source = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 400_000))
    )
    offsets = {doc_id: doc_id * 9999 for doc_id in range(1, 41)}
    rows = [
        (doc_id, prose(doc_id)[:100] + source[pos : pos + 40] + prose(-doc_id))
        for doc_id, pos in offsets.items()
    ]
    docs_df = documents(
        spark, [(0, source), *rows, rows[0], (None, source), (50, None)]
    )
    matches = to_sorted_rows(
        winnowing.find_reused_passages(docs_df).where("source_id = 0")
    )
    assert {
        (doc_id, source_pos - pos + 100) for doc_id, pos, _, source_pos in matches
    } == set(offsets.items())


def test_jaccard_similarity_reflects_text_overlap(spark):
    text, other_text = prose(1, 900), prose(2, 900)
    replaced_length = len(text) // 3
    rows = [
        (0, text, text),
        (1, text, text[:-replaced_length] + other_text[:replaced_length]),
        (2, text, other_text),
    ]
    docs_df = documents(spark, [*rows, (3, None, ""), (4, "", text)], "other string")
    actual = to_sorted_rows(
        docs_df.select(
            "doc_id",
            jaccard_similarity(winnow_fingerprint("text"), winnow_fingerprint("other")),
        )
    )
    assert [similarity for _, similarity in actual] == pytest.approx(
        [1, 0.5, 0, 1, 0], abs=0.05
    )


def test_fingerprint_index_handles_empty_input(spark):
    assert to_sorted_rows(winnowing.build_fingerprint_index(documents(spark, []))) == []


def test_cli_writes_index_covering_every_window(spark, tables, tmp_path):
    main(["document_fingerprints", tables, f"{tmp_path}/index"])
    index_pdf = (
        spark.read.parquet(f"{tmp_path}/index").toPandas().sort_values("position")
    )
    assert index_pdf.groupby("doc_id").position.diff().max() == WinnowSettings().window
