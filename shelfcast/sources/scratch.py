"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_OPTION = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the option unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_OPTION, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_OPTION} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path under the scratch folder."""
    return folder or f"{get_scratch_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch folder so several steps can reuse it."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()
