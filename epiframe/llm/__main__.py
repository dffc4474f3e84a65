"""``python -m epiframe.llm QUERY --data DIR --output DIR`` runs one corpus operator and stores its result."""

import argparse
from collections.abc import Sequence

from epiframe.llm import queries
from epiframe.session import build_session
from epiframe.sources.filesystem import join
from epiframe.sources.workspace import store_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.license_scan,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.line_dedup,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.sequence_packing,
        queries.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query and overwrite ``<output>/<query>`` with its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m epiframe.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            metavar="DIR",
            required=True,
            help="the folder with the corpus tables",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            required=True,
            help="the folder that the result goes below",
        )
    args = parser.parse_args(argv)
    store_table(
        QUERIES[args.query](build_session(), args.data), join(args.output, args.query)
    )


if __name__ == "__main__":
    main()
