"""Resumable four-stage pipeline from raw sales and waste data to a saved model."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import ITEM, input_columns
from shelfcast.jobs import training
from shelfcast.jobs.loading import load_exports
from shelfcast.operators.features import launch_features
from shelfcast.session import create_isolated_session
from shelfcast.settings import FeatureSettings, SearchSettings, SplitSettings
from shelfcast.sources import files
from shelfcast.sources.csv_exports import attach_headers, read_lines
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT, get_source_columns
from shelfcast.sources.tables import read_validated_parquet, write_snapshot

STAGE_NAMES = ("snapshot", "features", "split", "train")
SOURCE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class StagePaths:
    """Paths of the two input sources and all stage outputs."""

    movement: str
    adjustments: str
    raw_movement: str
    raw_adjustments: str
    quarantine: str
    features: str
    train: str
    test: str
    model: str
    metrics: str
    results: str
    receipts: str

    @classmethod
    def under(cls, output_dir: str, movement: str, adjustments: str) -> "StagePaths":
        """Build paths with all outputs under ``output_dir``."""
        return cls(
            movement=movement,
            adjustments=adjustments,
            raw_movement=f"{output_dir}/raw/{MOVEMENT}",
            raw_adjustments=f"{output_dir}/raw/{ADJUSTMENTS}",
            quarantine=f"{output_dir}/quarantine",
            features=f"{output_dir}/features",
            train=f"{output_dir}/train",
            test=f"{output_dir}/test",
            model=f"{output_dir}/model",
            metrics=f"{output_dir}/metrics.json",
            results=f"{output_dir}/results",
            receipts=f"{output_dir}/receipts",
        )


class _Stage(NamedTuple):
    work: Callable[[], None]
    reads: list[str]
    tables: list[str]
    parameters: object
    other_outputs: tuple[str, ...] = ()


@dataclass(frozen=True)
class Stages:
    """Pipeline that runs the snapshot, features, split and train stages.

    A completed stage writes a receipt (a JSON checkpoint) with its parameters and hashes of its
    input and output file listings, and is skipped while those are unchanged. ``_SUCCESS`` markers
    are created only after all of the stage's tables have been written.
    """

    spark: SparkSession
    paths: StagePaths
    settings: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    search: SearchSettings = SearchSettings()
    source_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.source_format not in SOURCE_FORMATS:
            raise ValueError(f"source_format must be one of {SOURCE_FORMATS}")

    def run_all(self) -> DataFrame:
        """Run the stages that are not up to date, and return the `results`."""
        for name in STAGE_NAMES:
            self.run(name)
        return self.results()

    def results(self) -> DataFrame:
        """Read the train and test results from the latest run of the train stage."""
        return self.spark.read.parquet(self.paths.results)

    def run(self, name: str) -> bool:
        """Run one of `STAGE_NAMES` unless it is up to date, and return whether it ran."""
        stage = self._stages()[name]
        for upstream in STAGE_NAMES[: STAGE_NAMES.index(name)][-1:]:
            if self._receipt(upstream).get("status") == "started":
                raise RuntimeError(
                    f"stage {upstream} was stopped and must run before {name}"
                )

        input_hash = files.hash_file_listing(self.spark, stage.reads)
        markers = [f"{table}/_SUCCESS" for table in stage.tables]
        outputs_exist = all(
            files.exists(self.spark, path) for path in (*markers, *stage.other_outputs)
        )
        if outputs_exist and self._receipt(name) == self._finished_receipt(
            stage, input_hash
        ):
            return False

        files.write_json(self.spark, self._receipt_path(name), {"status": "started"})
        no_marker_conf = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        replace(
            self, spark=create_isolated_session(self.spark, no_marker_conf)
        )._stages()[name].work()
        for marker in markers:
            files.touch(self.spark, marker)
        receipt = self._finished_receipt(stage, input_hash)
        files.write_json(self.spark, self._receipt_path(name), receipt)
        return True

    def _finished_receipt(self, stage: _Stage, input_hash: str) -> dict:
        return {
            "status": "finished",
            "inputs": input_hash,
            "parameters": repr(stage.parameters),
            "tables": files.hash_file_listing(self.spark, stage.tables),
        }

    def _stages(self) -> dict[str, _Stage]:
        paths = self.paths
        source_paths = [paths.movement, paths.adjustments]
        raw_paths = [paths.raw_movement, paths.raw_adjustments]
        split_paths = [paths.train, paths.test]
        return {
            "snapshot": _Stage(
                self._snapshot, source_paths, raw_paths, self.source_format
            ),
            "features": _Stage(
                self._features, raw_paths, [paths.features], self.settings
            ),
            "split": _Stage(self._split, [paths.features], split_paths, self.split),
            "train": _Stage(
                self._train,
                split_paths,
                [paths.results],
                self.search,
                (paths.model, paths.metrics),
            ),
        }

    def _receipt_path(self, name: str) -> str:
        return f"{self.paths.receipts}/{name}.json"

    def _receipt(self, name: str) -> dict:
        path = self._receipt_path(name)
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _snapshot(self) -> None:
        for source, path, target in (
            (MOVEMENT, self.paths.movement, self.paths.raw_movement),
            (ADJUSTMENTS, self.paths.adjustments, self.paths.raw_adjustments),
        ):
            if self.source_format == "csv":
                lines = attach_headers(read_lines(self.spark.read, path))
                load_exports(lines, source, target, f"{self.paths.quarantine}/{source}")
            else:
                write_snapshot(
                    read_validated_parquet(
                        self.spark, path, get_source_columns(source)
                    ),
                    target,
                )

    def _features(self) -> None:
        movement = read_validated_parquet(
            self.spark, self.paths.raw_movement, get_source_columns(MOVEMENT)
        )
        waste = read_validated_parquet(
            self.spark, self.paths.raw_adjustments, get_source_columns(ADJUSTMENTS)
        )
        write_feature_csv(
            launch_features(movement, waste, self.settings), self.paths.features
        )
        if read_feature_csv(self.spark, self.paths.features).isEmpty():
            raise ValueError(
                f"the sales in {self.paths.movement} hold no new item to learn from"
            )

    def _split(self) -> None:
        features = read_feature_csv(self.spark, self.paths.features)
        training.split_feature_table(
            features, ITEM, self.split, self.paths.train, self.paths.test
        )

    def _train(self) -> None:
        split_df = training.read_train_test(
            self.spark, self.paths.train, self.paths.test
        )
        inputs = input_columns(self.settings.weeks)
        results = training.train_and_measure(
            split_df, ITEM, self.search, self.paths.model, self.paths.metrics, inputs
        )
        write_snapshot(results, self.paths.results)
