"""Run one corpus query from the command line."""

import argparse

from hfc_analytics.llm import queries
from hfc_analytics.session import build_session

QUERIES = (
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.cross_entropy_scores,
    queries.license_findings,
    queries.repeated_line_removal,
    queries.repeated_span_removal,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.sequence_packing,
    queries.token_matrices,
    queries.ranked_search,
    queries.hard_negative_triplets,
)


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and save its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m hfc_analytics.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source",
            required=True,
            metavar="FOLDER",
            help="folder of the corpus's Parquet tables",
        )
        subparser.add_argument(
            "--save", required=True, metavar="FOLDER", help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    if args.query is queries.token_matrices:
        args.query(build_session(), args.source, output=args.save)
    else:
        args.query(build_session(), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
