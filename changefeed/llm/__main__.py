"""Run a corpus query on a data directory: ``python -m changefeed.llm NAME --data-dir DATA --output OUT``."""

from __future__ import annotations

import argparse

from changefeed.llm import queries
from changefeed.session import build_session
from changefeed.sources.scratch import release_scratch


def main() -> None:
    """Write the query's full result as Parquet, then clean up the run's scratch space."""
    queries_by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(
        prog="changefeed.llm", description="Prepare training data for language models."
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="the folder of the corpus tables",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new folder for the result"
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, or this machine",
    )
    options = parser.parse_args()
    with build_session(options.master) as spark:
        try:
            queries_by_name[options.name](spark, options.data_dir).write.parquet(
                options.output
            )
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
