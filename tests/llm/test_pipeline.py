"""End-to-end tests of the five stages on a small corpus with low-quality text, duplicates, secrets and edge cases."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from shelfcast.llm.corpus import TABLE_COLUMNS
from shelfcast.llm.packing import assemble_sequences
from shelfcast.llm.tokens import ID_BYTES, token_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df

# Synthetic test data: a fake credential and deliberately corrupted texts.
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
TEXTS = {i: prose(i, 150 + 3 * i) for i in range(150)}
TEXTS[7] += f" token: {SECRET} and so on."
DUPLICATE_TEXTS = {i + 200: TEXTS[i % 5] for i in range(30)}
LOW_QUALITY_TEXTS = {i + 300: " ### ".join(TEXTS[i].split()) for i in range(40)}
EDGE_CASE_TEXTS_BY_ID = dict(enumerate(EDGE_CASE_TEXTS[:-1], start=400))


def write_corpus(spark, data_dir, id_text_pairs):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in id_text_pairs
    ]
    docs_df = documents(spark, rows, "lang string, source string, n_chars bigint")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in [*TEXTS, *DUPLICATE_TEXTS] if doc_id % 2] + [
        (300, 0),
        (301, None),
        (None, 1),
    ]
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs_df


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(TEXTS | DUPLICATE_TEXTS | LOW_QUALITY_TEXTS | EDGE_CASE_TEXTS_BY_ID).items(),
        (9, TEXTS[9]),
        (None, prose(999, 300)),
    ]
    write_corpus(spark, data_dir, rows)
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    return [df.collect() for df in stage_dfs]


def test_intermediate_stages_preserve_document_schema(outputs):
    for rows in outputs[:-1]:
        assert list(rows[0].asDict()) == list(TABLE_COLUMNS["documents"])
        assert all(row.n_chars == len(row.text or "") for row in rows)


def test_quality_filter_drops_only_low_quality_documents(outputs):
    assert {row.doc_id for row in outputs[0]} - set(EDGE_CASE_TEXTS_BY_ID) == {
        *TEXTS,
        *DUPLICATE_TEXTS,
        None,
    }


def test_deduplication_keeps_one_document_per_group(outputs):
    retained_ids = [
        row.doc_id for row in outputs[1] if row.doc_id not in EDGE_CASE_TEXTS_BY_ID
    ]
    assert Counter(retained_ids) == Counter([*TEXTS, None])


def test_redaction_changes_only_the_secret(outputs):
    before, after = ({row.doc_id: row.text for row in rows} for rows in outputs[1:3])
    assert after == before | {7: TEXTS[7].replace(SECRET, "[SECRET]")}


def test_mixing_upsamples_to_target_word_count(outputs):
    texts = (" ".join(row.text or "" for row in rows) for rows in outputs[2:4])
    words_before, words_after = (len(text.encode().split()) for text in texts)
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert max(Counter(row.doc_id for row in outputs[3]).values()) == 2


def test_every_mixed_document_is_packed(outputs):
    first_piece_counts = Counter(row.doc_id for row in outputs[4] if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in outputs[3])


def test_sequences_contain_tokens_of_every_document_copy(spark):
    long_text = prose(1, 3000)
    docs_df = documents(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (1, long_text[:400]),
            (None, None),
            (2, "a b"),
        ],
    )
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs_df, "")
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_copy = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        sequence_suffix = sequences[row.sequence_id][row.offset * ID_BYTES :]
        tokens_by_copy[row.doc_id, row.copy_id] += sequence_suffix[
            : row.length * ID_BYTES
        ]
    tokenized_rows = docs_df.select("doc_id", token_ids("text")).collect()
    expected = Counter(
        (doc_id, ids + bytes(ID_BYTES)) for doc_id, ids in tokenized_rows
    )
    assert (
        Counter((doc_id, ids) for (doc_id, _), ids in tokens_by_copy.items())
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    docs_df = write_corpus(spark, tmp_path, [])
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.collect() == []
    assert result_df.columns == docs_df.columns or name == "best_fit_packing"
