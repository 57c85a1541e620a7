"""Command-line interface: ``python -m formtally <command>``."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formtally.analytics import queries as analytics
from formtally.audits import queries as audits
from formtally.catalog import CATALOG_A, CATALOG_B, Catalog
from formtally.functions.periods import DateRange
from formtally.models import queries as models
from formtally.operators import queries as operators
from formtally.plans import queries as plans
from formtally.plans.backfill import backfill
from formtally.plans.export import PROFILES, parse_day, run_export
from formtally.plans.reports import SparseReport
from formtally.plans.totals_table import QuarterTotalsTable
from formtally.registry import queries as registry
from formtally.session import build_session
from formtally.sources.csv_files import COMPRESSIONS, ROWS_PER_PART
from formtally.sources.database import CONNECTIONS, Database
from formtally.sources.tables import Source, Tables
from formtally.storage.publish import publish_table
from formtally.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERY_MODULES = (plans, operators, registry, audits, analytics, streaming, models)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def date_range(text: str) -> DateRange:
    """Parse a date range in ``START..END`` format."""
    start, end = text.split("..")
    return DateRange(parse_day(start), parse_day(end))


def catalog(letter: str) -> Catalog:
    """Return catalog ``A`` or ``B`` by its letter."""
    return (CATALOG_A, CATALOG_B)[["A", "B"].index(letter)]


# argparse settings for each optional parameter of the predefined queries.
QUERY_OPTIONS = {
    "start": {"type": parse_day, "help": "first period to read, as YYYY-MM-DD"},
    "end": {"type": parse_day, "help": "first period not to read"},
    "today": {
        "type": parse_day,
        "help": "the day that absent bounds are worked out from",
    },
    "run_day": {"type": parse_day, "help": "the day of the earlier run"},
    "period": {"type": date_range, "metavar": "START..END"},
    "catalog": {"type": catalog, "metavar": "{A,B}"},
    "year": {"type": int},
    "held_out_year": {"type": int},
    "pause_after": {"type": int, "metavar": "YEAR"},
    "places": {"type": int},
    "view": {"help": "name of the SQL view"},
    "output": {
        "help": "where the job keeps its tables; by default they end with the run"
    },
    "compression": {
        "choices": COMPRESSIONS,
        "help": "how the published parts are stored",
    },
    "old": {
        "help": "an earlier export as published CSV; by default the table published_old"
    },
    "new": {"help": "an export as published CSV; by default the table published_new"},
    "files": {
        "help": "a CSV file or folder of deliveries; by default the table registry_lines"
    },
    "multiline": {
        "action": "store_true",
        "help": "let the values in those files span lines",
    },
    "interval": {"help": "keep following the source, such as '1 minute'"},
    "strict": {
        "action": "store_true",
        "help": "fail instead of setting unusable input aside",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each command sets a ``run(spark, source, options)`` handler."""
    parser = argparse.ArgumentParser(
        "formtally", description="Company quality reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    export_cmd = _add_command(subparsers, "export", _export)
    export_cmd.add_argument("--profile", choices=PROFILES, default="dense")
    export_cmd.add_argument(
        "--registry", required=True, help="the registry CSV file or folder"
    )
    export_cmd.add_argument(
        "--output", required=True, help="where to publish the report"
    )
    export_cmd.add_argument("--quarantine", help="where to keep unusable input")
    export_cmd.add_argument(
        "--parts", type=int, help="how many files; by default set by the input"
    )
    export_cmd.add_argument(
        "--rows-per-part", type=int, default=ROWS_PER_PART, help="a file's limit"
    )
    export_cmd.add_argument(
        "--single-file", action="store_true", help="one file, not a folder"
    )
    export_cmd.add_argument(
        "--compression", default="none", **QUERY_OPTIONS["compression"]
    )
    for name in ("start", "end", "today", "strict"):
        export_cmd.add_argument(f"--{name}", **QUERY_OPTIONS[name])

    backfill_cmd = _add_command(subparsers, "backfill", _backfill)
    backfill_cmd.add_argument(
        "--output", required=True, help="the folder of yearly folders"
    )
    backfill_cmd.add_argument("--through-year", type=int, help="stop after this year")
    backfill_cmd.add_argument(
        "--compression", default="none", **QUERY_OPTIONS["compression"]
    )

    refresh_cmd = _add_command(subparsers, "refresh", _refresh)
    refresh_cmd.add_argument("--output", required=True, help="the stored totals")
    refresh_cmd.add_argument(
        "--batch", type=int, required=True, help="this batch's rising number"
    )

    query_cmd = subparsers.add_parser(
        "query", help="Run a ready-made query; --help lists them."
    )
    query_subparsers = query_cmd.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        command = _add_command(query_subparsers, name, partial(_query, query), query)
        command.add_argument(
            "--result", help="store the result as Parquet instead of showing it"
        )
        for option in _get_query_options(query):
            required = query is audits.report_restatements and option in (
                "end",
                "run_day",
            )
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, required=required, **QUERY_OPTIONS[option])
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command and return its exit status. Invalid arguments exit before Spark starts."""
    options = build_parser().parse_args(arguments)
    try:
        options.run(spark or build_session(), _source(options), options)
    except (ValueError, FileExistsError) as error:
        print(f"formtally: {error}", file=sys.stderr)
        return 1
    return 0


def _add_command(
    subparsers, name: str, run: Callable, doc_source: Callable | None = None
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(doc_source or run).splitlines()[0]
    command = subparsers.add_parser(name, help=summary, description=summary)
    command.set_defaults(run=run)
    group = command.add_argument_group(
        "source", "The password is read from $DB_PASSWORD."
    )
    location_group = group.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--source", help="a folder of <table>.parquet, or a JDBC URL"
    )
    location_group.add_argument("--db-host", help="a MySQL server")
    group.add_argument("--db-port", type=int, default=3306)
    group.add_argument("--db-name", default="")
    group.add_argument("--db-user")
    group.add_argument(
        "--db-connections",
        type=int,
        default=CONNECTIONS,
        help="parallel reads of each table",
    )
    return command


def _source(options: argparse.Namespace) -> Source:
    credentials = options.db_user, os.environ.get("DB_PASSWORD")
    if options.db_host:
        server = options.db_host, options.db_port
        return Database.mysql(
            *server, *credentials, options.db_name, options.db_connections
        )
    if options.source.startswith("jdbc:"):
        return Database(options.source, *credentials, options.db_connections)
    return options.source


def _get_query_options(query: Query) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _export(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    """Compute the report for one profile and publish it as CSV."""
    run_export(
        spark,
        options.profile,
        source,
        options.registry,
        options.output,
        options.start,
        options.end,
        options.today,
        strict=options.strict,
        parts=options.parts,
        rows_per_part=options.rows_per_part,
        single_file=options.single_file,
        compression=options.compression,
        quarantine_path=options.quarantine,
    )


def _backfill(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    """Backfill the report history, publishing each pending year as a CSV directory."""
    tables = Tables(spark, source)
    report = SparseReport(tables.companies, tables.forms(), tables.company_file)
    years = backfill(report, options.output, options.through_year, options.compression)
    print("published years:", *years)


def _refresh(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    """Merge the source's form rows into the stored quarterly totals as one numbered batch."""
    tables = Tables(spark, source)
    QuarterTotalsTable(spark, options.output).merge(
        tables.companies, tables.forms(), options.batch
    )


def _get_runtime_date_defaults(today: date) -> dict[str, object]:
    """Return defaults for omitted date options, overriding the fixed dates in ``defaults``."""
    return {
        "start": None,
        "end": None,
        "today": today,
        "period": DateRange().with_defaults(today),
        "year": today.year,
        "held_out_year": today.year,
    }


def _query(
    query: Query, spark: SparkSession, source: Source, options: argparse.Namespace
) -> None:
    overrides = {
        name: value for name, value in vars(options).items() if value is not None
    }
    params = _get_runtime_date_defaults(date.today()) | overrides
    result = query(
        spark,
        source,
        **{n: params[n] for n in _get_query_options(query) if n in params},
    )
    if options.result:
        publish_table(result, options.result)
    else:
        result.show()
