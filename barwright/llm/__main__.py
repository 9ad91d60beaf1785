"""Run one corpus job over a data folder, and store its report or the training data it makes."""

import argparse
from collections.abc import Sequence

from barwright.llm import exports, queries
from barwright.session import get_session

REPORTS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.texts_without_boilerplate,
    queries.simhash_groups,
    queries.secret_spans,
    queries.unigram_token_counts,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.nearest_neighbours,
    queries.infilling_examples,
    queries.piece_round_trips,
    queries.tokenizer_alignment,
)

EXPORTS = (
    exports.token_store,
    exports.training_sequences,
    exports.infilling_texts,
    exports.piece_ids,
    exports.aligned_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails if the output already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m barwright.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*REPORTS, *EXPORTS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    if args.job in EXPORTS:
        args.job(spark, args.data_dir, args.output)
    else:
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
