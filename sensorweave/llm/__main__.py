"""Run a corpus operator on a data directory and write the result to a new Parquet directory."""

import argparse
import inspect
from collections.abc import Sequence

from sensorweave.llm import queries
from sensorweave.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="sensorweave.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="a folder with the tables as NAME.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    args.query(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
