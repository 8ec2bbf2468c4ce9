"""Tests for the command-line interface."""

import pytest

from shelfcast import cli
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT
from shelfcast.sources.tables import table_path
from tests.support import to_sorted_rows


def test_list_prints_every_plan_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        cli.discover_plans()
    )


def test_run_applies_settings_file(spark, bakery_tables, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[features]\nweeks = 6\nexcluded_weeks = [2020-03-16]\n[split]\nseed = 1\n"
    )
    options = ["--settings", str(settings_path), "--save", f"{tmp_path}/result"]
    cli.main(["run", "build_launch_features", bakery_tables, *options])
    alpha_df = spark.read.parquet(f"{tmp_path}/result").filter(
        "item_description = 'ALPHA'"
    )
    assert to_sorted_rows(alpha_df.select("quantity_sold_week6")) == [(500,)]


def test_run_rejects_unsupported_path_option():
    with pytest.raises(SystemExit, match="takes no --model-path"):
        cli.main(["run", "weekly_sales", "tables", "--model-path", "model"])


def test_only_option_runs_single_stage(spark, bakery_tables, tmp_path, capsys):
    source_paths = [table_path(bakery_tables, name) for name in (MOVEMENT, ADJUSTMENTS)]
    for _ in range(2):
        cli.main(["stages", *source_paths, str(tmp_path), "--only", "snapshot"])
    assert capsys.readouterr().out == "snapshot: done\nsnapshot: up to date\n"
