"""Save forests as Parquet tables of leaves and load them for scoring."""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import SparkSession

from shelfcast.columns import MODEL_INPUTS
from shelfcast.learning.forest import Condition, Forest, Leaf
from shelfcast.sources import files
from shelfcast.sources.journal import CommitLog
from shelfcast.sources.range_contract import RangeContract, write_contract
from shelfcast.sources.schemas import MODEL_LEAVES, TABLE_COLUMNS, to_ddl
from shelfcast.sources.tables import read_validated_parquet, create_small_dataframe

LIVE = "live"
CONTRACT_FILE = "range_contract.json"
METRICS_FILE = "metrics.json"

_LEAF_SCHEMA = to_ddl(TABLE_COLUMNS[MODEL_LEAVES])


def save_forest(
    spark: SparkSession,
    forest: Forest,
    path: str,
    *,
    metrics: Mapping[str, float | None] | None = None,
    contract: RangeContract | None = None,
) -> None:
    """Publish a forest as the ``live`` model in the store at ``path``, with its metrics and contract.

    The written forest is first read back and verified. All three artifacts are then committed
    atomically; until that commit, readers keep loading the previous model.
    """
    commit_log = CommitLog(spark, path)
    folder = commit_log.new_folder()
    tree_leaf_pairs = [
        (i, leaf) for i, tree in enumerate(forest.trees, start=1) for leaf in tree
    ]
    leaves = [
        {
            "leaf_id": leaf_id,
            "model_name": LIVE,
            "tree_no": tree_no,
            "conditions": [condition._asdict() for condition in leaf.conditions],
            "success_share": leaf.success_share,
        }
        for leaf_id, (tree_no, leaf) in enumerate(tree_leaf_pairs, start=1)
    ]
    model_dir = commit_log.locate(folder)
    create_small_dataframe(spark, leaves, _LEAF_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/leaves"
    )
    if _read_leaves(spark, f"{model_dir}/leaves", forest.inputs) != {LIVE: forest}:
        raise RuntimeError(
            f"the forest written to {model_dir} does not load as the same model"
        )
    if metrics is not None:
        files.write_json(spark, f"{model_dir}/{METRICS_FILE}", metrics)
    if contract is not None:
        write_contract(spark, contract, f"{model_dir}/{CONTRACT_FILE}")
    commit_log.publish({"folder": folder, "inputs": forest.inputs})


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been published in the store at ``path``."""
    return bool(CommitLog(spark, path).entry)


def get_artifact_path(spark: SparkSession, path: str, name: str) -> str | None:
    """Return the path of the published model's `CONTRACT_FILE` or `METRICS_FILE`, or None if absent."""
    commit_log = CommitLog(spark, path)
    artifact_path = (
        f"{commit_log.locate(commit_log.entry['folder'])}/{name}"
        if commit_log.entry
        else None
    )
    return (
        artifact_path if artifact_path and files.exists(spark, artifact_path) else None
    )


def load_forests(spark: SparkSession, path: str) -> dict[str, Forest]:
    """Load all forests, keyed by name, from a `save_forest` store or a plain table of leaves."""
    commit_log = CommitLog(spark, path)
    if not commit_log.entry:
        return _read_leaves(spark, path, MODEL_INPUTS)
    model_dir = commit_log.locate(commit_log.entry["folder"])
    return _read_leaves(spark, f"{model_dir}/leaves", tuple(commit_log.entry["inputs"]))


def load_forest(spark: SparkSession, path: str, name: str = LIVE) -> Forest:
    """Load one forest by name."""
    forests = load_forests(spark, path)
    if name not in forests:
        raise KeyError(f"{path} has no model named {name!r}, only {sorted(forests)}")
    return forests[name]


def _read_leaves(
    spark: SparkSession, path: str, inputs: tuple[str, ...]
) -> dict[str, Forest]:
    table = read_validated_parquet(spark, path, TABLE_COLUMNS[MODEL_LEAVES]).toArrow()
    leaves = sorted(
        table.to_pylist(), key=itemgetter("model_name", "tree_no", "leaf_id")
    )
    forests = {}
    for name, rows in groupby(leaves, itemgetter("model_name")):
        trees = (
            tuple(map(_leaf_from_row, tree))
            for _, tree in groupby(rows, itemgetter("tree_no"))
        )
        forests[name] = Forest(tuple(trees), inputs)
    return forests


def _leaf_from_row(row: dict) -> Leaf:
    return Leaf(
        tuple(Condition(**fields) for fields in row["conditions"]), row["success_share"]
    )
