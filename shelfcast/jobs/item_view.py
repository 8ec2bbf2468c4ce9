"""Per-item materialized views that are maintained incrementally from new sales."""

import hashlib
from abc import ABC, abstractmethod
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.columns import ITEM
from shelfcast.functions.combine import any_of
from shelfcast.operators.cohort import History
from shelfcast.session import estimate_partition_count
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.layers import LayerStore


class MaterializedItemView(ABC):
    """A materialized view whose rows for each item are derived from its sale spans and `History`.

    The spans are stored alongside the view, bucketed by item, so earlier raw sales are never
    rescanned. An update reads only the buckets of items with new spans, and rewrites only those
    items and any affected by the extended history. Spans, view and progress are committed
    atomically, so an interrupted update has no effect.

    Args:
        rules: The settings and models that `derive` depends on. If they differ from those of the
            stored view, the next update recomputes all items.
    """

    def __init__(self, spark: SparkSession, path: str, rules: object) -> None:
        self.table = KeyedTable(spark, path, [ITEM])
        self._rules = hashlib.sha256(repr(rules).encode()).hexdigest()

    @abstractmethod
    def combine(self, spans_df: DataFrame) -> DataFrame:
        """Merge spans from different batches."""

    @abstractmethod
    def derive(self, spans_df: DataFrame) -> DataFrame:
        """Compute view rows from items' merged spans, ``history_start`` and ``history_end``."""

    def affected(self, old_history: History, new_history: History) -> list[Column]:
        """Return span predicates that select items whose rows can change without new sales."""
        return (
            [col("first_sold") == old_history.start]
            if new_history.start != old_history.start
            else []
        )

    @property
    def progress(self) -> Any:
        """The progress recorded by the last successful `apply`, or None before the first."""
        return self.table.note.get("progress")

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self.table.read()

    def apply(self, spans_df: DataFrame, progress: Any) -> None:
        """Merge new sale spans into the view and record ``progress``, which can be any JSON value."""
        store = LayerStore(self.table.journal, [ITEM], spans_df.schema)
        last_metadata = self.table.note
        layers = [*last_metadata.get("spans", ()), store.write(spans_df)]
        changed_df = store.read(layers[-1:])
        layers = store.folded(
            layers, lambda recent_layers: self.combine(store.read(recent_layers))
        )

        old_history = History(
            *map(date.fromisoformat, last_metadata.get("history", ()))
        )
        new_history = old_history.extended(
            *changed_df.agg(F.min("first_sold"), F.max("last_sold")).first()
        )
        metadata = {
            "progress": progress,
            "rules": self._rules,
            "spans": layers,
            "history": [day.isoformat() for day in new_history if day],
        }
        if last_metadata.get("rules") != self._rules:
            self.table.replace(self._result(store.read(layers), new_history), metadata)
            return
        if conditions := self.affected(old_history, new_history):
            changed_df = changed_df.union(store.read(layers).filter(any_of(conditions)))
        changed_items_df = changed_df.select(ITEM).distinct()
        self.table.merge(
            self._result(store.read(layers, only=changed_items_df), new_history),
            changed_items_df,
            metadata,
        )

    def _result(self, spans_df: DataFrame, history: History) -> DataFrame:
        start, end = (lit(day).cast("date") for day in history)
        num_partitions = estimate_partition_count(
            spans_df.sparkSession, spans_df.count()
        )
        combined_df = self.combine(spans_df.repartition(num_partitions, ITEM))
        return self.derive(
            combined_df.withColumns({"history_start": start, "history_end": end})
        )
