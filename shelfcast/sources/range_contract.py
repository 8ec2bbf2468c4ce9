"""Range contracts that define the valid bounds of the model's inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import request_name
from shelfcast.sources import files
from shelfcast.sources.tables import create_small_dataframe


class Bounds(NamedTuple):
    """The minimum and maximum allowed values, inclusive."""

    min: float
    max: float


@dataclass(frozen=True)
class RangeContract:
    """Per-column bounds, keyed by either the feature column name or the request field name."""

    ranges: Mapping[str, Bounds]

    def __post_init__(self) -> None:
        invalid_columns = [
            name for name, bounds in self.ranges.items() if not bounds.min <= bounds.max
        ]
        if invalid_columns:
            raise ValueError(
                f"the range contract admits no value for {', '.join(invalid_columns)}"
            )

    def bounds_of(self, column: str) -> Bounds:
        """Return the bounds of a feature column."""
        for name in (column, request_name(column)):
            if name in self.ranges:
                return self.ranges[name]
        raise KeyError(f"the range contract has no bounds for {column}")

    def to_table(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return one row per column with its bounds, or nulls if it has none."""
        field_names = ("column_name", "min_value", "max_value")
        rows = [
            dict(zip(field_names, (column, *self.ranges.get(column, ()))))
            for column in columns
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, min_value double, max_value double"
        )


# The ranges of weekly units sold and waste that the retailer accepts in a scoring request.
SCORING_RANGES = RangeContract(
    {f"QuantitySold_Week{week}": Bounds(300.0, 6000.0) for week in (1, 2, 3, 4)}
    | {f"AdjustmentAmount_Week{week}": Bounds(200.0, 500.0) for week in (1, 2, 3, 4)}
)


def write_contract(spark: SparkSession, contract: RangeContract, path: str) -> None:
    """Overwrite the file with a JSON object mapping column names to ``min`` and ``max``."""
    files.write_json(
        spark,
        path,
        {name: bounds._asdict() for name, bounds in contract.ranges.items()},
    )


def read_contract(spark: SparkSession, path: str) -> RangeContract:
    """Read a contract in the format written by `write_contract`."""
    document = files.read_json(spark, path)
    return RangeContract(
        {
            name: Bounds(float(bounds["min"]), float(bounds["max"]))
            for name, bounds in document.items()
        }
    )
