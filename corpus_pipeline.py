"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages but the last return the ``documents`` schema. Extra columns pass through unchanged, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shelfcast.llm.corpus import load_corpus_table
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.plans import QUALITY_CUTOFF, fit_quality_model_from_labels
from shelfcast.llm.secret_scan import fit_secret_scanner
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.scratch import resolve_output_folder


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's cutoff.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no positive labels, all documents are kept.
    """
    return docs.filter(
        fit_quality_model_from_labels(spark, docs, sf_dir).score("text")
        >= QUALITY_CUTOFF
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the lowest-id row per SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null text stays null."""
    return _update_char_count(
        docs.withColumn("text", fit_secret_scanner(docs).redact("text"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document and epoch, with its original id and the words the mix selects.

    Null and blank texts have no words and are dropped. A null source is treated as its own source,
    and duplicate rows are counted separately.
    """
    return _update_char_count(mix_sources(docs).documents())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks, and assign each chunk a sequence and an offset.

    A duplicate document is packed again with a different ``copy_id``, and null text is one token.
    Use `assemble_sequences` to convert the result to one row per sequence.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These
    directories are created in ``output_dir``, or under ``spark.checkpoint.dir`` by default.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
