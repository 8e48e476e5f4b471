"""Run any query or job from the command line, with arguments generated from its signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from taktline.jobs.export import publish_tables
from taktline.jobs.lookups import index_stored_cycles, trace_cycles
from taktline.jobs.maintenance import compact_warehouse
from taktline.jobs.polling import ingest_databases
from taktline.jobs.publishing import publish_statistics
from taktline.registry import available_queries
from taktline.rules import Rules
from taktline.session import build_session, build_local_session
from taktline.sources.database import Database

# Jobs that read from databases or stored tables instead of a log directory.
OPERATIONS = (
    ingest_databases,
    publish_tables,
    publish_statistics,
    compact_warehouse,
    index_stored_cycles,
    trace_cycles,
)


def _load_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _database_file(path: str) -> Database:
    return Database(**_load_json(path))


def _rules_file(path: str) -> Rules:
    return Rules(**_load_json(path))


def _rule_sets_file(path: str) -> dict[str, Rules]:
    return {name: Rules(**fields) for name, fields in _load_json(path).items()}


# ``add_argument`` keyword arguments for each parameter type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "dt.date": {"type": dt.date.fromisoformat},
    "dt.date | None": {"type": dt.date.fromisoformat},
    "dt.datetime": {"type": dt.datetime.fromisoformat},
    "dt.datetime | None": {"type": dt.datetime.fromisoformat},
    "Dates": {"type": dt.date.fromisoformat, "nargs": "+"},
    "Sequence[dt.datetime]": {"type": dt.datetime.fromisoformat, "nargs": "*"},
    "Sequence[str]": {"nargs": "+"},
    "Rules": {"type": _rules_file},
    "Mapping[str, Rules]": {"type": _rule_sets_file},
    "Database": {"type": _database_file},
    "Database | None": {"type": _database_file},
}

_CONNECTION_HELP = 'a JSON file holding {"url": ..., "properties": {...}}'
_OPTION_HELP = {
    "data_dir": "the folder that holds the input tables",
    "output_dir": "where the tables are kept",
    "dates": "the request dates to work on; all by default",
    "audit": "examine all dates, not just those that late rows point to",
    "archive_dir": "where the archive is kept; by default beside the other tables",
    "prefix": "what the published tables' names begin with, such as reports.plant_",
    "live": "keep polling for new files until interrupted",
    "cutoffs": "the moments at which runs are replayed before the final one",
    "since": "where a log without saved progress starts; by default at its beginning",
    "rules": 'a JSON file with the rules to change, such as {"overlong_seconds": 900}',
    "rule_sets": 'a JSON file of named rules, such as {"now": {}, "strict": {"audit_bits": [32]}}',
    **dict.fromkeys(("database", "equipment", "scanner"), _CONNECTION_HELP),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the plant's queries and jobs."""
    parser = argparse.ArgumentParser(
        prog="taktline", description="Production-cycle analytics."
    )
    add_commands(
        parser, available_queries() | {job.__name__: job for job in OPERATIONS}
    )
    return parser


def add_commands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Callable]
) -> None:
    """Add one subcommand per query."""
    subparsers = parser.add_subparsers(
        title="queries and jobs", metavar="NAME", required=True
    )
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                (
                    parameter.name
                    if is_required
                    else f"--{parameter.name.replace('_', '-')}"
                ),
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
            )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="0 shows none"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the plant's queries or jobs."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run the selected query, then save its result or show the first rows."""
    options = dict(vars(args))
    query, save_dir, num_rows, cores = (
        options.pop(name) for name in ("query", "save", "show", "local")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("taktline").setLevel(logging.INFO)
    # A service manager stops a live stream with SIGTERM; treat that like an interrupt.
    if options.get("live"):
        signal.signal(signal.SIGTERM, signal.default_int_handler)

    result = query(build_local_session(cores) if cores else build_session(), **options)
    if save_dir:
        result.write.parquet(save_dir)
    elif num_rows:
        result.show(num_rows, truncate=40)
