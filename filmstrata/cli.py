"""Command-line interface. Run with `python -m filmstrata COMMAND ...` or via `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.commands import batch, streams
from filmstrata.queries.index import all_queries, public_functions
from filmstrata.rules import LISTING_PREFIX
from filmstrata.session import build_session

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment to describe; UTC if no offset",
    },
    "bronze": {"help": "the folder of the listing's NDJSON files"},
    "bucket": {"help": "heed only the notices about this bucket; by default all"},
    "data": {"help": "a dataset folder, or the root folder of a lake"},
    "database": {"help": "the catalog database; by default the session's current one"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; by default catch up"
    },
    "genre_map": {
        "help": "Parquet with genre_id and genre_name; by default the standard genres"
    },
    "gold": {"help": "the folder that holds the Gold tables"},
    "lake": {"help": "the root folder of the lake"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "notices": {"help": "the folder in which creation notices arrive as Parquet"},
    "objects": {"help": "the folder in which bucket listings arrive as Parquet"},
    "pages": {"help": "Parquet with the fetcher's stored responses"},
    "prefix": {
        "type": lambda prefix: f"{prefix.strip('/')}/",
        "default": LISTING_PREFIX,
        "help": "the folder of the listing's Bronze files within the lake; by default %(default)s",
    },
    "records": {
        "help": "a folder of parsed records as Parquet; by default the lake's Bronze"
    },
    "rejects": {"help": "the folder for reports on what could not be used"},
    "silver": {"help": "the folder of the Silver table"},
    "since": {"type": date.fromisoformat, "help": "the first day"},
    "snapshots": {
        "help": "a folder in which Silver rows arrive; by default the lake's Silver"
    },
    "source": {"help": "the folder of existing Parquet files"},
    "statement": {"help": "the SQL to run"},
    "target": {"help": "the folder to write to"},
    "until": {"type": date.fromisoformat, "help": "the last day"},
}


def query(
    spark: SparkSession, name: str, data: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a predefined, read-only query on a dataset or a lake."""
    query_fn = all_queries()[name]
    if as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{name} does not depend on --as-of")
    return query_fn(spark, data, as_of) if as_of else query_fn(spark, data)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, cores, output = (
        options.pop(name, None) for name in ("command", "cores", "output")
    )
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = command(SparkSession.getActiveSession() or build_session(cores), **options)
    if isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=100)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point and one option per parameter."""
    parser = argparse.ArgumentParser(
        "filmstrata", description="A lake of popular-movie snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    entry_points = {
        "query": query,
        **public_functions(batch),
        **public_functions(streams),
    }
    for name, command_fn in entry_points.items():
        doc = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(command=command_fn)
        _, *parameters = inspect.signature(command_fn).parameters.values()
        for parameter in parameters:
            flag = parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{flag}", required=required, **_OPTIONS[parameter.name]
            )
        subparser.add_argument(
            "--output", help="write the resulting rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--cores", type=int, help="run locally on this many threads"
        )
    return parser
