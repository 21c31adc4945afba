"""Command-line interface: ``python -m navmill.llm <query> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from navmill.llm import queries
from navmill.runtime import build_session

COMMANDS = (
    queries.page_texts,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_licences,
    queries.jaccard_groups,
    queries.benchmark_contamination,
    queries.document_shards,
    queries.sequence_packing,
    queries.token_matrices,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a text query and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="navmill.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        sub = subparsers.add_parser(query.__name__, help=query.__doc__)
        sub.add_argument(
            "--data", required=True, help="folder of <table>.parquet files"
        )
        sub.add_argument(
            "--output", required=True, help="new folder for the result (Parquet)"
        )
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
