"""The command line: ``python -m panelrisk --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelrisk.jobs import end_to_end, handovers, panels, publishing
from panelrisk.jobs.end_to_end import ALL_STEPS
from panelrisk.models import trees
from panelrisk.models.calibration import calibration_from_levels
from panelrisk.plans import directory
from panelrisk.plans.study import MATRIX_KEYS, STUDY, Study
from panelrisk.plans.wording import catalog_of
from panelrisk.queries.index import all_queries
from panelrisk.session import build_session
from panelrisk.sources.raw_files import RawFolder, format_file_list, read_file_list
from panelrisk.sources.workspace import Workspace
from panelrisk.storage import Location

_CSV_STEPS = {
    "matrices": handovers.matrices_from_csv,
    "watchlists": handovers.watchlists_from_csv,
}


def _build_study(args: argparse.Namespace) -> Study:
    return Study(
        args.first_year, args.last_year, tuple(args.training_years), args.horizon
    )


def _build_job_context(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[RawFolder, Workspace, Study]:
    study = _build_study(args)
    files = read_file_list(Location(spark, args.files)) if args.files else study.files
    return RawFolder(spark, args.raw_dir, files), Workspace(spark, args.out_dir), study


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from raw CSV files to both watchlists, resuming a run that was stopped."""
    raw, workspace, study = _build_job_context(spark, args)
    end_to_end.run(raw, workspace, args.steps, study=study)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the matrices or the watchlists step on CSV files such as export writes."""
    _CSV_STEPS[args.step](
        args.csv_dir, Workspace(spark, args.out_dir), study=_build_study(args)
    )


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the forward list again, from the stored matrix and a model that run has trained."""
    raw, workspace, study = _build_job_context(spark, args)
    features = workspace.read(panels.INFERENCE_MATRIX).drop(*MATRIX_KEYS).columns
    ensemble = trees.from_nodes(spark.read.parquet(args.model), features)
    names = panels.read_register(raw, study.last_year)
    catalog = catalog_of(features)
    if args.outside_model:
        matrices = panels.read_matrices(workspace)
        publishing.publish_supplied_watchlists(
            workspace, matrices, ensemble, names, catalog, study
        )
    else:
        beside = Workspace(spark, posixpath.dirname(args.model.rstrip("/")) or ".")
        calibration = calibration_from_levels(beside.read(publishing.CALIBRATION))
        publishing.republish_forward_watchlist(
            workspace, ensemble, calibration, names, catalog, study
        )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the banded list and its tables from networks trained on the stored matrix."""
    raw, workspace, study = _build_job_context(spark, args)
    editions = (
        panels.read_register(raw, year) for year in (study.last_year, study.first_year)
    )
    publishing.publish_network_report(
        workspace, directory.merge_editions(*editions), study
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hand a stored panel or matrix over as sorted CSV, in <table>_csv."""
    workspace = Workspace(spark, args.out_dir)
    panels.export_table(workspace, args.table, workspace.read(args.table))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables, and show or save its result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelrisk", description="Early warning of closures."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, else local[*]"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    run, resume, rescore, report = map(command, (_run, _resume, _rescore, _report))
    files = commands.add_parser(
        "files", help="Print the standard list of raw files, to be edited."
    )
    resume.add_argument("step", choices=_CSV_STEPS)
    resume.add_argument(
        "csv_dir", help="the step's inputs, each as <table>_csv or <table>.csv"
    )
    for job in (run, rescore, report):
        job.add_argument("raw_dir", help="the raw files, as <year>/<file>.csv")
        job.add_argument(
            "--files", metavar="LIST", help="what to read; see the command files"
        )
    for job in (run, resume, rescore, report):
        job.add_argument("out_dir", help="where tables, lists and reports are kept")
    for job in (run, resume, rescore, report, files):
        job.add_argument("--first-year", type=int, default=STUDY.first_year)
        job.add_argument("--last-year", type=int, default=STUDY.last_year)
        job.add_argument(
            "--training-years", type=int, nargs="+", default=STUDY.training_years
        )
        job.add_argument("--horizon", type=int, default=STUDY.horizon)
    run.add_argument("--steps", nargs="+", choices=ALL_STEPS, default=ALL_STEPS)
    rescore.add_argument(
        "--model", required=True, help="a table of tree nodes, as run writes it"
    )
    rescore.add_argument(
        "--outside-model",
        action="store_true",
        help="the model has never seen these rows: calibrate it on them and publish both lists",
    )

    export = command(_export)
    export.add_argument("out_dir")
    export.add_argument("table", choices=panels.TABLES)

    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    if args.command == "files":
        print(format_file_list(_build_study(args).files))
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelrisk").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
