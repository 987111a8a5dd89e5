"""Run a ready-made corpus query and store its result."""

import argparse
from collections.abc import Sequence

from patronage.llm import queries
from patronage.plans.catalogue import discover_queries
from patronage.session import get_session
from patronage.sources.stored import store


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="patronage.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of Parquet input tables")
    parser.add_argument("--output", required=True, help="folder for the stored table")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        get_session(f"patronage {args.name}"), args.data
    )
    store(result_df, args.output, args.name).show(truncate=40)


if __name__ == "__main__":
    main()
