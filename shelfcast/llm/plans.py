"""Named jobs over a directory of corpus tables. Each applies one operator to a whole table.

Jobs read only the declared columns, all of which are nullable. Duplicate input rows produce
duplicate output rows, and an empty table produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from shelfcast.llm.corpus import is_held_out, load_corpus_table
from shelfcast.llm.embedding_dedup import find_embedding_components
from shelfcast.llm.html_extraction import fit_extractor
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.packing import PackSettings, pack_pieces, tokenize_and_split
from shelfcast.llm.quality import QualityModel, fit_quality_model
from shelfcast.llm.secret_scan import INFERRED_KIND, DETECTION_RULES, fit_secret_scanner
from shelfcast.llm.sharding import ShardTree, assign_slots
from shelfcast.llm.simhash import find_simhash_components
from shelfcast.llm.winnowing import build_fingerprint_index

QUALITY_CUTOFF = 0.3


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity >= 0.98; mark each minimum id as ``kept``."""
    components = find_embedding_components(
        load_corpus_table(spark, data_dir, "embeddings")
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def fit_quality_model_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit on the training split, using documents with quality 1 in ``labels`` as positives."""
    positives = load_corpus_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return fit_quality_model(docs.filter(~is_held_out()), positives)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and predict 1 if the score is at least `QUALITY_CUTOFF`."""
    docs = _load_documents(spark, data_dir)
    score = fit_quality_model_from_labels(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= QUALITY_CUTOFF).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources in a 3:1:2 ratio to 1.5x the corpus size and report the words sampled."""
    return mix_sources(_load_documents(spark, data_dir)).usage()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents within a SimHash Hamming distance of 2. Fingerprints are output as hex."""
    components = find_simhash_components(_load_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model fitted on the training split."""
    docs = _load_documents(spark, data_dir)
    prediction = fit_language_model(docs.filter(~is_held_out())).predict("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        to_json("found.shares").alias("lang_shares"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, without their values.

    Rule-based spans are also counted by kind and hashed, so that scans can be compared.
    """
    docs = _load_documents(spark, data_dir)

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint")

    rule_spans = F.filter("found", lambda span: span["kind"] != INFERRED_KIND)
    return docs.select(
        "doc_id", fit_secret_scanner(docs).spans("text").alias("found")
    ).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind, _, _ in DETECTION_RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard by key, a slot in that shard, and its shard after adding one.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. Null text is treated
    as empty.
    """
    tree = ShardTree.regular(shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = _load_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_slots(entries, tree).withColumn(
        "grown_shard", tree.grown().shard_of("doc_id")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, one block per line."""
    pages = load_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", fit_extractor(spark).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def build_packing_manifest(
    docs: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = (
        tokenize_and_split(docs, settings)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, settings)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimising their number."""
    return build_packing_manifest(_load_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's winnowing fingerprints and their positions."""
    return build_fingerprint_index(_load_documents(spark, data_dir))
