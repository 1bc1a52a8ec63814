"""Run one of the corpus queries on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.query), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
