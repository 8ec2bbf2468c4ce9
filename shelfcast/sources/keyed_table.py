"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcast.sources.journal import CommitLog
from shelfcast.sources.layers import Layer, LayerStore


class KeyedTable:
    """A merge-on-read table with a base layer and delta layers, committed through a `CommitLog`.

    A merge writes only the changed keys and replaces all rows for each of them. Keys must not be
    null, and each key must have only a few rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.journal = CommitLog(spark, path)

    @property
    def exists(self) -> bool:
        """Whether anything has been written to the table."""
        return bool(self.journal.entry)

    @property
    def note(self) -> dict[str, Any]:
        """Progress metadata that the last writer committed atomically with its rows."""
        return self.journal.entry.get("note", {})

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.journal.path}")
        return self._current(self.journal.entry["layers"], only).drop(
            "_deleted", "_change_no"
        )

    def replace(
        self, df: DataFrame, note: dict[str, Any] | None = None, expected_size: int = 0
    ) -> None:
        """Overwrite the table with the given rows."""
        df = df.withColumns({"_deleted": lit(False), "_change_no": lit(0)})
        base_layer = LayerStore(self.journal, self.keys, df.schema).write(
            df, expected_size
        )
        entry = {"layers": [base_layer], "change_no": 0, "note": note or {}}
        self.journal.publish({**entry, "schema": df.schema.jsonValue()})

    def merge(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        note: dict[str, Any] | None = None,
        expected_size: int = 0,
    ) -> None:
        """Upsert the rows and delete the keys that are in ``delete`` but not in ``df``.

        Pass the estimated on-disk bytes as ``expected_size`` to avoid writing a large batch twice.
        """
        if not self.exists:
            self.replace(df, note, expected_size)
            return
        entry, store = self.journal.entry, self._store()
        change_no = entry["change_no"] + 1
        changes_df = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones_df = delete.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_change_no", lit(change_no))
        layers = [*entry["layers"], store.write(changes_df, expected_size)]

        def merge_layers(to_compact: list[Layer]) -> DataFrame:
            # Keep tombstones as long as an older layer may still contain the key.
            return (
                self._current(to_compact)
                if to_compact == layers
                else self._latest(store.read(to_compact))
            )

        update = {"layers": store.folded(layers, merge_layers), "change_no": change_no}
        self.journal.publish({**entry, **update, "note": note or {}})

    def _store(self) -> LayerStore:
        schema = StructType.fromJson(self.journal.entry["schema"])
        return LayerStore(self.journal, self.keys, schema)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        max_change_no = F.max("_change_no").over(Window.partitionBy(self.keys))
        return (
            changes_df.withColumn("_latest", max_change_no)
            .filter("_change_no = _latest")
            .drop("_latest")
        )

    def _current(self, layers: list[Layer], only: DataFrame | None = None) -> DataFrame:
        base_df = self._store().read(layers[:1], only)
        if len(layers) == 1:
            return base_df
        changes_df = self._store().read(layers[1:], only)
        if only is None and layers[0]["buckets"] > 1:
            candidates_df, unmatched_df = self._store().split(base_df, changes_df)
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(changes_df, self.keys, "anti")
            )
        else:
            unchanged_df = base_df.join(changes_df, self.keys, "anti").select(
                base_df.columns
            )
        return unchanged_df.unionByName(
            self._latest(changes_df).filter(~col("_deleted"))
        )
