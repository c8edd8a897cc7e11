"""Command-line interface to load, stream into, audit, maintain, query and export a catalog, or run a named job."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import Catalog
from starloom.encoders import create_encoder
from starloom.errors import CatalogError
from starloom.jobs import (
    csv_files,
    feeds,
    loading,
    merging,
    modelling,
    profiling,
    shop,
    upkeep,
    vectors,
)
from starloom.operators.integrity import require_sound
from starloom.plans.files import load_csv_folder
from starloom.plans.load import CREATE, MODES, LoadSettings, load_catalog
from starloom.plans.upkeep import (
    collapse_copies,
    compact_ids,
    merge_spellings,
    prune_values,
    rebuild_links,
)
from starloom.session import build_session
from starloom.sinks.catalogs import open_catalog, publish_catalog
from starloom.sinks.database import Database, deliver_catalog
from starloom.sinks.target import Target
from starloom.spec import WORKWEAR, WORKWEAR_CELLS, CatalogSpec
from starloom.streaming.feed import read_feed
from starloom.streaming.tables import catalog_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        modelling,
        csv_files,
        profiling,
        merging,
        upkeep,
        shop,
        vectors,
        feeds,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

MAINTENANCE_STEPS = {
    "collapse-copies": collapse_copies,
    "rebuild-links": rebuild_links,
    "merge-spellings": merge_spellings,
    "prune-values": prune_values,
    "compact-ids": compact_ids,
}

# Read credentials from environment variables so they do not show up in the process list.
JDBC_ENV_VARS = {"user": "STARLOOM_JDBC_USER", "password": "STARLOOM_JDBC_PASSWORD"}

_ENCODER_HELP = "hashing, sentence, sentence:<model> or onnx:<folder>"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a load, audit or export fails."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        arguments.handler(build_session(), arguments)
    except CatalogError as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = LoadSettings(
        create_encoder(arguments.encoder), arguments.spec, arguments.cap
    )
    load_args = (
        Target(spark, arguments.target),
        settings,
        arguments.mode,
        arguments.load_id,
    )
    if arguments.format == "csv":
        report = load_csv_folder(arguments.source, *load_args)
    else:
        report = load_catalog(spark.read.parquet(arguments.source), *load_args)
    _show(report.catalog.table_counts().orderBy("table_name"))


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed = read_feed(spark, arguments.feed, arguments.cells)
    settings = LoadSettings(create_encoder(arguments.encoder), arguments.spec)
    stream = catalog_stream(feed, Target(spark, arguments.target), settings)
    if arguments.every:
        stream.follow(arguments.every).awaitTermination()
    else:
        stream.catch_up()


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    require_sound(_open_published_catalog(spark, arguments))


def _tidy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    before = _open_published_catalog(spark, arguments)
    after = publish_catalog(
        MAINTENANCE_STEPS[arguments.step](before).catalog,
        Target(spark, arguments.target),
        since=before,
    )
    _show(after.table_counts().orderBy("table_name"))


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _open_published_catalog(spark, arguments).create_views()
    _show(spark.sql(arguments.statement))


def _deliver(spark: SparkSession, arguments: argparse.Namespace) -> None:
    properties = {
        name: os.environ[env_var]
        for name, env_var in JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    properties |= dict(setting.split("=", 1) for setting in arguments.property)
    database = Database(
        arguments.url,
        properties,
        text_type=arguments.text_type,
        vector_type=arguments.vector_type,
    )
    deliver_catalog(_open_published_catalog(spark, arguments), database)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        "output": arguments.output,
        "encoder": arguments.encoder and create_encoder(arguments.encoder),
    }
    options = {name: value for name, value in options.items() if value}
    parameters = inspect.signature(job).parameters
    if "encoder" in parameters and "encoder" not in options:
        raise CatalogError(f"{arguments.job} needs --encoder: {_ENCODER_HELP}")
    unsupported_options = sorted(options.keys() - parameters.keys())
    if unsupported_options:
        raise CatalogError(
            f"{arguments.job} takes no {' or '.join(unsupported_options)}"
        )
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        _show(result_df)


def _open_published_catalog(
    spark: SparkSession, arguments: argparse.Namespace
) -> Catalog:
    release = Target(spark, arguments.target).current()
    if not release.tables:
        raise CatalogError(f"nothing has been published to {arguments.target}")
    return open_catalog(release, arguments.spec)


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)


def _read_spec(path: str) -> CatalogSpec:
    fields = json.loads(Path(path).read_text(encoding="utf-8"))
    return CatalogSpec(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_target_command(
        name: str, handler: Callable, summary: str, source: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        if source:
            subparser.add_argument(source)
        subparser.add_argument("target", help="the folder that holds the catalog")
        subparser.add_argument(
            "--spec",
            type=_read_spec,
            default=WORKWEAR,
            help="a CatalogSpec as a JSON file",
        )
        return subparser

    load_parser = add_target_command(
        "load", _load, "load a CSV file or folder, or a Parquet export", source="source"
    )
    load_parser.add_argument("--encoder", required=True, help=_ENCODER_HELP)
    load_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    load_parser.add_argument("--mode", choices=MODES, default=CREATE)
    load_parser.add_argument(
        "--load-id", help="makes the load resumable and safe to repeat"
    )
    load_parser.add_argument(
        "--cap",
        type=int,
        help="keep only this many rows, products and values, for a trial",
    )

    follow_parser = add_target_command(
        "follow", _follow, "append the deliveries that land in a folder", source="feed"
    )
    follow_parser.add_argument("--encoder", required=True, help=_ENCODER_HELP)
    follow_parser.add_argument(
        "--cells", nargs="+", default=WORKWEAR_CELLS, help="the feed's cell columns"
    )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_target_command("audit", _audit, "check keys, references and vectors")
    add_target_command("tidy", _tidy, "repair the catalog in place").add_argument(
        "step", choices=MAINTENANCE_STEPS
    )
    add_target_command(
        "sql", _sql, "query the tables by their relational names"
    ).add_argument("statement")

    deliver_parser = add_target_command(
        "deliver", _deliver, "mirror the catalog in a relational database"
    )
    deliver_parser.add_argument(
        "url",
        help=f"a JDBC URL; credentials come from {' and '.join(JDBC_ENV_VARS.values())}",
    )
    deliver_parser.add_argument(
        "--property", action="append", default=[], metavar="NAME=VALUE"
    )
    deliver_parser.add_argument("--text-type", default="TEXT")
    deliver_parser.add_argument(
        "--vector-type", help="such as 'VECTOR(384)'; vectors are text by default"
    )

    run_parser = subparsers.add_parser("run", help="run a named job on a data folder")
    run_parser.set_defaults(handler=_run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="where the job writes its tables")
    run_parser.add_argument("--encoder", help=_ENCODER_HELP)
    run_parser.add_argument(
        "--save", help="write the job's result to this new folder instead of showing it"
    )

    subparsers.add_parser("jobs", help="list the named jobs")
    return parser
