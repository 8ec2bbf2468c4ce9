"""The command line: list the plans, run one, or run the stages from raw files to a model."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.jobs.stages import SOURCE_FORMATS, STAGE_NAMES, StagePaths, Stages
from shelfcast.plans import (
    audits,
    estimates,
    features,
    loading,
    monitoring,
    profiles,
    reports,
    scoring,
    streams,
    studies,
    training,
)
from shelfcast.session import get_session
from shelfcast.settings import (
    BoostingSettings,
    FeatureSettings,
    ForestSettings,
    SearchSettings,
    SplitSettings,
)

PLAN_MODULES = (
    loading,
    features,
    reports,
    audits,
    estimates,
    profiles,
    training,
    studies,
    scoring,
    monitoring,
    streams,
)

# Maps each settings file section to its keyword argument name and settings class.
CONFIG_SECTIONS = {
    "features": ("settings", FeatureSettings),
    "split": ("split", SplitSettings),
    "search": ("search", SearchSettings),
    "forest": ("forest", ForestSettings),
    "boosting": ("boosting", BoostingSettings),
}
PATH_OPTIONS = {
    "output_dir": "folder for the plan's tables, model and checkpoints",
    "model_path": "model store or table of leaves to score with",
    "contract_path": "JSON range contract to check requests against",
    "csv_dir": "folder of CSV exports to load",
    "landing_dir": "folder to watch for CSV exports, with a subfolder per source",
    "features_csv": "feature table to profile or split",
}


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def read_settings(path: str | None) -> dict[str, Any]:
    """Parse a TOML settings file into keyword arguments for plans."""
    kwargs = {}
    for section, values in tomllib.loads(
        Path(path).read_text() if path else ""
    ).items():
        if section not in CONFIG_SECTIONS:
            raise ValueError(
                f"{path} has a section [{section}], expected one of {list(CONFIG_SECTIONS)}"
            )
        arg_name, settings_cls = CONFIG_SECTIONS[section]
        fields = {
            key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
        }
        kwargs[arg_name] = settings_cls(**fields)
    return kwargs


def _filter_supported_kwargs(func: Callable, kwargs: dict[str, Any]) -> dict[str, Any]:
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _list(_: argparse.Namespace) -> None:
    for name, plan in discover_plans().items():
        print(f"{name:30}{plan.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    plan = discover_plans()[options.plan]
    paths = {name: path for name in PATH_OPTIONS if (path := getattr(options, name))}
    if unsupported := sorted(
        paths.keys() - _filter_supported_kwargs(plan, paths).keys()
    ):
        raise SystemExit(
            f"{options.plan} takes no --{unsupported[0].replace('_', '-')}"
        )
    kwargs = paths | _filter_supported_kwargs(plan, read_settings(options.settings))
    result_df = plan(get_session(), options.data_dir, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _stages(options: argparse.Namespace) -> None:
    paths = StagePaths.under(options.output_dir, options.movement, options.adjustments)
    settings = _filter_supported_kwargs(Stages, read_settings(options.settings))
    pipeline = Stages(get_session(), paths, source_format=options.format, **settings)
    for name in [options.only] if options.only else STAGE_NAMES:
        print(f"{name}: {'done' if pipeline.run(name) else 'up to date'}")
    if options.only in (None, STAGE_NAMES[-1]):
        pipeline.results().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the plans").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one plan over a folder of tables"
    )
    run_parser.add_argument("plan", choices=discover_plans(), metavar="plan")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet table, not the screen"
    )
    for name, help_text in PATH_OPTIONS.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    run_parser.set_defaults(command=_run)

    stages_parser = subparsers.add_parser(
        "stages", help="go from raw sales and waste to a saved model"
    )
    stages_parser.add_argument("movement", help="file or folder of sales records")
    stages_parser.add_argument(
        "adjustments", help="file or folder of stock adjustments"
    )
    stages_parser.add_argument(
        "output_dir", help="folder for all outputs; a rerun resumes from it"
    )
    stages_parser.add_argument(
        "--format", choices=SOURCE_FORMATS, default=SOURCE_FORMATS[0]
    )
    stages_parser.add_argument(
        "--only", choices=STAGE_NAMES, help="run just this stage"
    )
    stages_parser.set_defaults(command=_stages)

    for subparser in (run_parser, stages_parser):
        subparser.add_argument("--settings", help="TOML file of settings")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)
