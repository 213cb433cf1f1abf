"""The command line: run a training-data query over a data folder and store its rows."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from newsloom.llm import queries
from newsloom.session import create_session
from newsloom.sources.store import Store

_QUERIES = (
    queries.zipped_web_archives,
    queries.page_main_text,
    queries.language_id,
    queries.toxic_spans,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.mixture_packing,
    queries.token_store,
    queries.top_inner_product_search,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and save its rows as ``result``. Any files it writes go under ``files``."""
    parser = argparse.ArgumentParser(prog="newsloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="QUERY")
    for query in _QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument("input", help="a folder of Parquet tables")
        command.add_argument("output", help="the folder to write to")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    store = Store(spark or create_session(f"newsloom {args.job}"), args.output)
    query_kwargs = (
        {"output": store.path("files")}
        if "output" in inspect.signature(args.query).parameters
        else {}
    )
    store.save("result", args.query(store.spark, args.input, **query_kwargs))


if __name__ == "__main__":
    main()
