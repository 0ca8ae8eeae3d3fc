"""Command-line interface: ``python -m boardfoot JOB --source FEEDS --lakehouse ROOT``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from typing import Any

import yaml
from pyspark.sql import SparkSession

from boardfoot.functions.periods import Period
from boardfoot.jobs import JOBS, JOBS_BY_AREA
from boardfoot.operators.expectations import Expectation
from boardfoot.semantic.definition import MetricError
from boardfoot.session import build_session
from boardfoot.sources.lakehouse import Lakehouse
from boardfoot.sources.price_list import PriceListDatabase


def _day(value: date | str) -> date:
    return (
        datetime.now(UTC).date() if value == "today" else date.fromisoformat(str(value))
    )


def _instant(value: date) -> datetime:
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Options are parsed as YAML. These need a further conversion to the types the jobs expect.
_OPTION_CONVERTERS: dict[str, Callable[[Any], Any]] = {
    "as_of": _day,
    "since": _instant,
    "period": lambda fields: Period(**fields),
    "expectation": lambda fields: Expectation(**fields),
    "price_list": lambda fields: PriceListDatabase(**fields),
}

# Options that hold SQL or a single name skip YAML parsing.
_RAW_STRING_OPTIONS = ("sql", "where", "having", "definition", "family", "region")


def _make_option_parser(parameter: inspect.Parameter) -> Callable[[str], Any]:
    def parse_option(text: str) -> Any:
        parsed = text if parameter.name in _RAW_STRING_OPTIONS else yaml.safe_load(text)
        if parameter.annotation.startswith("Sequence") and isinstance(parsed, str):
            return [parsed]
        return (
            _OPTION_CONVERTERS[parameter.name](parsed)
            if parameter.name in _OPTION_CONVERTERS
            else parsed
        )

    return parse_option


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{area}:",
                *(
                    f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                    for job in jobs
                ),
            ]
        )
        for area, jobs in JOBS_BY_AREA.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="boardfoot", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    requires_source = parameters["source"].annotation == "str"
    subparser.add_argument(
        "--source", required=requires_source, help="the folder with the input files"
    )
    subparser.add_argument(
        "--lakehouse",
        required="target" in parameters,
        help="the root of the stored tables; also what is read if there is no --source",
    )
    subparser.add_argument(
        "--name", help="the prefix of the lakehouse's catalog namespaces"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its start is shown",
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    for option, parameter in parameters.items():
        if option not in ("spark", "source", "target"):
            default = "today" if option == "as_of" else parameter.default
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_make_option_parser(parameter),
                default=argparse.SUPPRESS,
                help=f"default: {default}",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or write its result, reusing the active Spark session if there is one."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    source, root, name, output = (
        options.pop(key) for key in ("source", "lakehouse", "name", "output")
    )
    spark_conf = dict(options.pop("conf"))
    if not (source or root):
        parser.error("give --source or --lakehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boardfoot").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    lakehouse = Lakehouse(spark, root, name) if root else None
    if "target" in inspect.signature(job).parameters:
        options["target"] = lakehouse

    try:
        result_df = job(spark, source or lakehouse, **options)
    except (MetricError, FileNotFoundError) as error:
        parser.error(str(error))
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(100, truncate=40)
