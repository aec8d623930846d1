"""Run reports, lending jobs and streaming jobs on a folder of lending tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendlake.catalog import JOBS
from lendlake.functions.clock import TimestampLike, to_datetime
from lendlake.rules.screening import OverdueMemberError
from lendlake.session import build_session
from lendlake.sources.conform import SchemaError
from lendlake.sources.feeds import Feed
from lendlake.sources.library import Source, open_library
from lendlake.sources.snapshots import ConflictError, SnapshotFolder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    command = options.pop("command")
    source = options.pop("source")
    version = options.pop("version")
    output = options.pop("output")
    output_format = options.pop("format")
    num_rows = options.pop("rows")

    spark = build_session(dict(options.pop("conf")))
    try:
        result = command(spark, open_library(spark, source, version), **options)
    except (
        AnalysisException,
        ConflictError,
        OverdueMemberError,
        SchemaError,
        ValueError,
    ) as error:
        print(f"lendlake: {error}", file=sys.stderr)
        return 1
    if output is None:
        result.show(num_rows, truncate=60)
    else:
        result.write.format(output_format).option("header", True).save(output)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="lendlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, command in (JOBS | {"sql": sql, "history": history}).items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "source", help="folder with an export or with published snapshots"
        )
        for parameter in list(inspect.signature(command).parameters.values())[2:]:
            _add_argument(subparser, parameter)
        _add_common_options(subparser)
    return parser


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each stored table registered as a view of the same name."""
    open_library(spark, source).create_views()
    return spark.sql(statement)


def history(spark: SparkSession, source: Source) -> DataFrame:
    """List the batches that were applied to a published folder, newest first."""
    latest_snapshot = SnapshotFolder(
        spark, open_library(spark, source).folder.path
    ).latest
    applied_batches = (
        []
        if latest_snapshot is None
        else [(version, change) for change, version in latest_snapshot.applied.items()]
    )
    return spark.createDataFrame(
        sorted(applied_batches, reverse=True), "version bigint, change string"
    )


def amount(text: str) -> Decimal:
    """Parse an amount as an exact decimal."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", 1)
    return name, value


# Argument parsers by type annotation. Arguments of other types can only be passed from Python.
_ARGUMENT_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    str | None: str,
    Source | None: str,
    int: int,
    int | None: int,
    Decimal: amount,
    TimestampLike: to_datetime,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name == "target":
        parser.add_argument(flag, required=True, help="folder to publish to")
    elif parameter.name == "as_of":
        parser.add_argument(
            flag,
            type=to_datetime,
            default=datetime.now(),
            help="a local time (default: now)",
        )
    elif parameter.annotation == Feed:
        parser.add_argument(
            flag,
            help="Parquet file or folder with the feed (default: the one in the source)",
        )
    elif parameter.annotation in _ARGUMENT_PARSERS:
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[parameter.annotation],
            default=parameter.default,
            help=help_text,
        )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    common = parser.add_argument_group("options of all jobs")
    common.add_argument(
        "--version",
        type=int,
        help="read this snapshot of the source instead of the latest",
    )
    common.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )
    common.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
