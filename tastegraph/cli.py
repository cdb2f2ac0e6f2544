"""Command-line interface for the end-to-end applications, model training and scoring, and the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegraph.apps import evaluate_from_text, recommend_from_text
from tastegraph.jobs import (
    evaluation,
    factorization,
    ingest,
    neighborhood,
    profiling,
    similarity,
    streams,
)
from tastegraph.operators.estimators import FactorEstimator, load_model
from tastegraph.operators.evaluation import DEFAULT_KS
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import DEFAULT_SETTINGS, Solver
from tastegraph.operators.neighborhood import DEFAULT_K, NeighborhoodModel
from tastegraph.operators.ratings import deduplicate_ratings
from tastegraph.operators.recommender import require_new_folder
from tastegraph.operators.reports import what_is_held
from tastegraph.operators.requests import CHOICES, answer_list_requests
from tastegraph.operators.similarity import Metric
from tastegraph.plans.scratch import scratch_scope
from tastegraph.session import build_session
from tastegraph.sources.text import TextOptions, read_catalog_files, read_rating_files

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its result to ``--output`` as Parquet if given, otherwise print the first rows."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastegraph").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=60)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            profiling,
            similarity,
            neighborhood,
            evaluation,
            factorization,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = available_jobs()[args.job]
    if args.folder is None:
        return job(spark, args.data)
    if "folder" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} stores nothing, so it takes no --folder")
    return job(spark, args.data, folder=args.folder)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return evaluate_from_text(
        spark, args.ratings, args.k, _text_options(args)
    ).errors.orderBy("k", "kind")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = (
        spark.read.parquet(args.requests)
        if args.requests
        else _build_list_requests(spark, args)
    )
    if args.model:
        catalog = (
            read_catalog_files(spark, args.catalog, _text_options(args))
            if args.catalog
            else None
        )
        recommendations = answer_list_requests(
            load_model(spark, args.model), requests, catalog, args.n
        )
    elif args.catalog:
        result = recommend_from_text(
            spark,
            args.ratings,
            args.catalog,
            requests,
            args.n,
            options=_text_options(args),
        )
        recommendations = result.answers
    else:
        raise SystemExit("--ratings needs a --catalog")
    return (
        recommendations
        if args.output
        else recommendations.orderBy("request_id", "rank")
    )


def _similar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kind = Kind.USER if args.user else Kind.ITEM
    neighbors = load_model(spark, args.model).most_similar(
        kind, args.n, _build_list_requests(spark, args)
    )
    return neighbors if args.output else neighbors.orderBy("id", "rank")


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = NeighborhoodModel.load(spark, args.model)
    report = what_is_held(
        model,
        spark.createDataFrame([(id_,) for id_ in args.id], f"{model.kind.column} long"),
    )
    return (
        report if args.output else report.orderBy("id", "section", "rank", "other_id")
    )


def _build_list_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kind, ids = (Kind.USER, args.user) if args.user else (Kind.ITEM, args.item)
    rows = [
        (request_id, CHOICES[kind], id_, id_) for request_id, id_ in enumerate(ids, 1)
    ]
    return spark.createDataFrame(
        rows, "request_id long, choice string, user_id long, item_id long"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    require_new_folder(spark, args.model)
    raw_ratings = read_rating_files(spark, args.ratings, _text_options(args))
    if args.kind == "factors":
        FactorEstimator(solver=args.solver, n_blocks=args.blocks).fit(raw_ratings).save(
            args.model
        )
    else:
        NeighborhoodModel.train_into(
            args.model, deduplicate_ratings(raw_ratings), args.kind, args.k, args.metric
        )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_model(spark, args.model).transform(spark.read.parquet(args.requests))


def _text_options(args: argparse.Namespace) -> TextOptions:
    return TextOptions(strict=args.strict, bad_lines_path=args.bad_lines)


def _parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", help="new folder for the result, as Parquet")
    text_args = argparse.ArgumentParser(add_help=False)
    text_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of skipping it",
    )
    text_args.add_argument("--bad-lines", help="folder in which to keep the bad lines")
    input_args = argparse.ArgumentParser(add_help=False, parents=[text_args])
    input_args.add_argument(
        "--ratings",
        required=True,
        help="text files of user, item and rating, tab-separated",
    )

    parser = argparse.ArgumentParser(
        prog="tastegraph", description="Collaborative filtering on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        command.set_defaults(run=run)
        return command

    commands.add_parser("jobs", help="list the ready-made jobs")

    run = add_command(
        "run", _run_job, "run a ready-made job on a folder of tables", output_args
    )
    run.add_argument("job", choices=available_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder with the tables, each at <name>.parquet"
    )
    run.add_argument(
        "--folder", help="where the job keeps its model, table or stream progress"
    )

    evaluate = add_command(
        "evaluate",
        _evaluate,
        "measure both neighbourhood models at each k",
        input_args,
        output_args,
    )
    evaluate.add_argument(
        "--k", type=int, nargs="+", default=DEFAULT_KS, help="neighbourhood sizes"
    )

    recommend = add_command(
        "recommend",
        _recommend,
        "make top lists for users or items",
        text_args,
        output_args,
    )
    source_group = recommend.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--model", help="folder of a saved model of either family"
    )
    source_group.add_argument(
        "--ratings", help="rating text to train a factor model on first"
    )
    recommend.add_argument(
        "--catalog", help="text files of item and title, pipe-separated"
    )
    recommend.add_argument("-n", type=int, default=10, help="length of each list")
    target_group = recommend.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--requests", help="Parquet table of request_id, choice, user_id and item_id"
    )
    target_group.add_argument(
        "--user", type=int, nargs="+", help="users to list items for"
    )
    target_group.add_argument(
        "--item", type=int, nargs="+", help="items to list users for"
    )

    similar = add_command(
        "similar",
        _similar,
        "list the most similar users or items by a saved model",
        output_args,
    )
    similar.add_argument("--model", required=True, help="folder of a saved model")
    similar.add_argument("-n", type=int, default=10, help="length of each list")
    target_group = similar.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--user", type=int, nargs="+", help="users to list similar users for"
    )
    target_group.add_argument(
        "--item", type=int, nargs="+", help="items to list similar items for"
    )

    lookup = add_command(
        "lookup",
        _lookup,
        "show all that a saved neighbourhood model holds about some ids",
        output_args,
    )
    lookup.add_argument(
        "--model",
        required=True,
        help="folder of a saved item-based or user-based model",
    )
    lookup.add_argument(
        "--id", type=int, nargs="+", required=True, help="ids of the model's own kind"
    )

    train = add_command("train", _train, "train a model and save it", input_args)
    train.add_argument("kind", choices=["item", "user", "factors"])
    train.add_argument("--model", required=True, help="new folder for the model")
    train.add_argument(
        "--k", type=int, default=DEFAULT_K, help="neighbours per item or user"
    )
    train.add_argument(
        "--metric", type=Metric, choices=list(Metric), default=Metric.COSINE
    )
    train.add_argument(
        "--solver", type=Solver, choices=list(Solver), default=DEFAULT_SETTINGS.solver
    )
    train.add_argument(
        "--blocks",
        type=int,
        help="blocks per side of a factorisation; the solver's own if left out",
    )

    score = add_command("score", _score, "score pairs with a saved model", output_args)
    score.add_argument("--model", required=True, help="folder of a saved model")
    score.add_argument(
        "--requests", required=True, help="Parquet table with user_id and item_id"
    )
    return parser
