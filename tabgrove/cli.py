"""Command-line interface to run end-to-end jobs, train or apply saved models, and compute tables by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabgrove import jobs, plans, streaming
from tabgrove.jobs import (
    backtest,
    classification,
    exploration,
    full_size,
    sales,
    saved_forests,
    survival,
)
from tabgrove.models.settings import ForestSettings
from tabgrove.plans.passengers import scoring
from tabgrove.runtime import build_session, local_session
from tabgrove.sources.csv_files import CsvOptions
from tabgrove.sources.outputs import published, publishing, write_table
from tabgrove.sources.tables import read_table, read_train

JOBS = {
    "numeric-survival": survival.numeric_survival_job,
    "categorical-survival": survival.categorical_survival_job,
    "binned-survival": survival.binned_survival_job,
    "retail-sales": sales.retail_sales_job,
}
DATA_DIR_JOBS = {
    "full-size-forests": full_size.full_size_forests_job,
    "explain-forests": full_size.full_forest_explanation_job,
    "classify": classification.deck_classification_job,
}
DATASETS = ("passenger", "retail")
LABEL_OPTIONS = {
    "label": "what to predict",
    "numbers": "numeric predictors",
    "categories": "categorical predictors",
}
FOREST_OPTIONS = {
    "trees": "trees per forest",
    "max_depth": "most splits above a leaf",
    "seed": "seed of all draws",
}


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover public ``plans``, ``jobs`` and ``streaming`` functions whose first parameters are ``spark, data_dir``."""
    registry = {}
    for package in (plans, jobs, streaming):
        modules = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for module in (
            module for module in modules if not module.name.endswith("_sql")
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature_matches = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    signature_matches
                    and func.__module__ == module.name
                    and not name.startswith("_")
                ):
                    registry[name] = func
    return registry


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _forests(func: Callable, args: argparse.Namespace) -> dict[str, ForestSettings]:
    """Return a function's default forest settings, keyed by parameter name, with CLI overrides applied."""
    overrides = {
        name: getattr(args, name)
        for name in FOREST_OPTIONS
        if getattr(args, name) is not None
    }
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(func).parameters.items()
    }
    return {
        name: replace(value, **overrides)
        for name, value in defaults.items()
        if isinstance(value, ForestSettings)
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.command]
    kwargs = _forests(job, args) | (
        {"row_ids": args.row_ids} if "row_ids" in args else {}
    )
    job(
        spark,
        args.train,
        args.test,
        args.output,
        CsvOptions(args.missing, args.multiline),
        **kwargs,
    )


def _run_on_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    job = DATA_DIR_JOBS[args.command]
    column_kwargs = {
        name: value
        for name in LABEL_OPTIONS
        if (value := getattr(args, name, None)) is not None
    }
    job(spark, args.data_dir, args.output, **_forests(job, args), **column_kwargs)


def _train_forests(spark: SparkSession, args: argparse.Namespace) -> None:
    train = saved_forests.train_full_forests
    train(
        *(read_train(spark, args.data_dir, dataset) for dataset in DATASETS),
        args.model,
        **_forests(train, args),
    )


def _score_forests(spark: SparkSession, args: argparse.Namespace) -> None:
    line_dfs = (
        read_table(spark, args.data_dir, f"{dataset}_csv_lines") for dataset in DATASETS
    )
    saved_forests.score_deliveries(*line_dfs, args.model, args.output)


def _print_published(spark: SparkSession, args: argparse.Namespace) -> None:
    print(published(spark, args.output))


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    exploration.numeric_exploration_job(
        spark, args.train, args.output, CsvOptions(args.missing, args.multiline)
    )


def _train_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    train = backtest.train_sales_models
    train(
        read_train(spark, args.data_dir, "retail"), args.model, **_forests(train, args)
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    backtest.backtest_sales(
        read_table(spark, args.data_dir, "retail_csv_lines"), args.model, args.output
    )


def _compute(spark: SparkSession, args: argparse.Namespace) -> None:
    func = entry_points()[args.name]
    kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(func).parameters
        else {}
    )
    result_df = func(spark, args.data_dir, **kwargs)
    if args.output:
        with publishing(spark, f"{args.output}/{args.name}") as folder:
            write_table(result_df, f"{folder}/table")
    else:
        result_df.show(truncate=40)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    scoring.train_survival_model(
        read_train(spark, args.data_dir, "passenger"), f"{args.model}/model"
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    scoring.score_delivery(
        read_table(spark, args.data_dir, "passenger_csv_lines"),
        f"{args.model}/model",
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabgrove", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    def add_csv_args(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument(
            "--missing",
            default=CsvOptions.missing,
            help="text that means null (default: %(default)s)",
        )
        cmd.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
        return cmd

    def add_forest_args(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        for name, help_text in FOREST_OPTIONS.items():
            cmd.add_argument(
                f"--{name.replace('_', '-')}",
                type=int,
                help=f"{help_text} (default: the job's own)",
            )
        return cmd

    for name, func in JOBS.items():
        cmd = add_forest_args(
            add_csv_args(
                add_command(
                    name, _run_job, _summary(func), "--train", "--test", "--output"
                )
            )
        )
        if func is sales.retail_sales_job:
            cmd.add_argument(
                "--row-ids",
                action="store_true",
                help="the files start with a Row_Id column",
            )
    add_command(
        "train", _train, _summary(scoring.train_survival_model), "--data-dir", "--model"
    )
    add_command(
        "score",
        _score,
        _summary(scoring.score_delivery),
        "--data-dir",
        "--model",
        "--output",
    )
    summary = _summary(backtest.train_sales_models)
    add_forest_args(
        add_command("train-sales", _train_sales, summary, "--data-dir", "--model")
    )
    add_command(
        "backtest",
        _backtest,
        _summary(backtest.backtest_sales),
        "--data-dir",
        "--model",
        "--output",
    )
    for name, func in DATA_DIR_JOBS.items():
        cmd = add_forest_args(
            add_command(name, _run_on_tables, _summary(func), "--data-dir", "--output")
        )
        for option, help_text in (
            LABEL_OPTIONS.items()
            if func is classification.deck_classification_job
            else ()
        ):
            cmd.add_argument(
                f"--{option}",
                nargs=None if option == "label" else "*",
                metavar="COLUMN",
                help=help_text,
            )
    summary = _summary(saved_forests.train_full_forests)
    add_forest_args(
        add_command("train-forests", _train_forests, summary, "--data-dir", "--model")
    )
    summary = _summary(saved_forests.score_deliveries)
    add_command(
        "score-forests", _score_forests, summary, "--data-dir", "--model", "--output"
    )
    add_command(
        "published",
        _print_published,
        "Print the folder of the latest finished run of a job.",
        "--output",
    )
    add_csv_args(
        add_command(
            "explore",
            _explore,
            _summary(exploration.numeric_exploration_job),
            "--train",
            "--output",
        )
    )
    add_command("list", None, "Name and describe the tables that can be computed.")
    compute = add_command(
        "compute",
        _compute,
        "Compute one table from the Parquet tables of a folder.",
        "--data-dir",
    )
    compute.add_argument("name", choices=sorted(entry_points()), metavar="NAME")
    compute.add_argument(
        "--output",
        metavar="PATH",
        help="publish the table under PATH/NAME instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, func in entry_points().items():
            print(f"{name:34} {_summary(func)}")
    else:
        args.run(local_session(args.local) if args.local else build_session(), args)


if __name__ == "__main__":
    main()
