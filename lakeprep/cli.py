"""Command-line interface: ``python -m lakeprep JOB --input FOLDER --output URI [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date
from types import UnionType

from pyspark.sql import SparkSession

from lakeprep.jobs import JOBS, Job
from lakeprep.lakehouse import Lakehouse


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run one job and show the first rows of its result.

    If the job has no ``lake`` parameter, its result is published as the table ``reports.<job>``.
    Cluster, catalog and storage settings come from the Spark configuration.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("input")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeprep").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lakeprep {job.__name__}").getOrCreate()
    lake = Lakehouse(
        spark, *map(options.pop, ("output", "catalog", "namespace_prefix"))
    )
    if "lake" in inspect.signature(job).parameters:
        result = job(spark, data_dir, lake=lake, **options)
    else:
        result = lake.publish_table(
            job(spark, data_dir, **options), f"reports.{job.__name__}"
        )
    result.show()


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="lakeprep", description="Run a lakehouse job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables or files"
        )
        subparser.add_argument(
            "--output", required=True, help="root URI of the lakehouse"
        )
        subparser.add_argument(
            "--catalog", help="catalog of the tables; default: the session's"
        )
        subparser.add_argument(
            "--namespace-prefix", default="", help="put before every namespace"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY or name == "lake":
            continue
        flag = "--" + name.replace("_", "-")
        kwargs = _argument_options(parameter.annotation)
        default = date.today() if name == "run_date" else parameter.default
        if default is parameter.empty:
            subparser.add_argument(flag, required=True, **kwargs)
        else:
            default_text = " ".join(map(str, default)) if "nargs" in kwargs else default
            subparser.add_argument(
                flag, default=default, help=f"default: {default_text}", **kwargs
            )


def _argument_options(annotation: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return _argument_options(*typing.get_args(annotation)) | {"nargs": "+"}
    if isinstance(annotation, UnionType):
        return _argument_options(typing.get_args(annotation)[0])
    return {"type": date.fromisoformat if annotation is date else annotation}
