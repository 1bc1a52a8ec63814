"""Command-line interface.

Each command is a function in ``batch`` or ``streams``. Its positional parameters become CLI
arguments, its keyword-only parameters become options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tallyhouse.cli import batch, streams
from tallyhouse.plans.catalogue import get_queries_by_name
from tallyhouse.session import build_session
from tallyhouse.sinks.console import PREVIEW_ROWS
from tallyhouse.streaming.runs import Run

_HELP_EPILOG = """\
A TABLE is a folder, or db:NAME in the database named by spark.tallyhouse.jdbc.url.
A TOPIC is kafka://HOST:PORT/NAME, or a folder of archived messages in Parquet."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streams run until they fail, are stopped or, if requested, catch up."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("name")
    command = args.pop("command")
    if command is None:
        for query_name, query in get_queries_by_name().items():
            print(f"{query_name:37} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(
        f"tallyhouse {name}", args.pop("master"), dict(args.pop("conf"))
    )
    if command in streams.COMMANDS:
        run_config = Run(
            **{field: args.pop(field) for field in Run.__dataclass_fields__}
        )
        command(streams.Context(spark, run_config, args.pop("batch_limit")), **args)
    else:
        command(spark, **args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", epilog=_HELP_EPILOG)
    subparsers = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
            epilog=_HELP_EPILOG,
        )
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command)
        if command in streams.COMMANDS:
            _add_stream_options(subparser)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, metavar=parameter.name.upper())
        elif default is False:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = int if isinstance(default, int) else str
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--checkpoint", required=True, help="shared folder; give the same one to resume"
    )
    add(
        "--until-caught-up",
        action="store_true",
        help="stop once the input so far is processed",
    )
    add(
        "--interval",
        default=Run.interval,
        help="least time between batches, e.g. '1 minute'",
    )
    add("--batch-limit", type=int, help="most files, or Kafka messages, in one batch")
    add(
        "--preview-rows",
        type=int,
        default=PREVIEW_ROWS,
        help="rows to print; 0 for none",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
