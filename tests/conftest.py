"""Shared fixtures for the Spark session and input tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.session import get_session
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT, TABLE_COLUMNS
from tests import bakery, tangled
from tests.support import append_input_file, get_data_dir


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so fast JIT compilation matters more than optimised code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    """Directory of generated tables that are large enough to evaluate a model on."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_tables(spark, tables, tmp_path_factory):
    """Copy of the generated tables, with sales and waste shuffled and given extra nulls and duplicates."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLE_COLUMNS:
        table = pq.read_table(f"{tables}/{name}.parquet")
        if name in (MOVEMENT, ADJUSTMENTS):
            *value_columns, delivered_at = table.columns
            columns_with_nulls = [
                pc.if_else(rng.random(len(table)) < 0.02, None, column)
                for column in value_columns
            ]
            table = pa.table([*columns_with_nulls, delivered_at], schema=table.schema)
            table = table.take(rng.permutation(len(table) * 21 // 20) % len(table))
        append_input_file(data_dir, name, table)
    return str(data_dir)


@pytest.fixture(scope="session")
def bakery_tables(spark, tmp_path_factory):
    """Directory of the hand-written sales and waste tables from `tests.bakery`."""
    data_dir = tmp_path_factory.mktemp("bakery")
    append_input_file(data_dir, MOVEMENT, bakery.SALES)
    append_input_file(data_dir, ADJUSTMENTS, bakery.WASTE)
    return str(data_dir)


@pytest.fixture(scope="session")
def tangled_tables(spark, tmp_path_factory):
    """Directory of the small edge-case tables from `tests.tangled`."""
    data_dir = tmp_path_factory.mktemp("tangled")
    tangled.write_tables(data_dir, seed=0)
    return str(data_dir)
