"""Run one corpus operator on a folder of tables, and write its result as Parquet."""

import posixpath
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwater.llm import queries
from tillwater.session import build_session

JOBS = (
    queries.chat_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_findings,
    queries.deduplicated_texts,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.stored_token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="tillwater.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="the folder of tables")
        subparser.add_argument(
            "output", help="the folder that gets the result under the job's name"
        )
    args = parser.parse_args(argv)

    stores_tokens = args.job is queries.stored_token_digests
    options = {"store": posixpath.join(args.output, "tokens")} if stores_tokens else {}
    result = args.job(spark or build_session(), args.corpus, **options)
    result.write.parquet(posixpath.join(args.output, args.job.__name__))


if __name__ == "__main__":
    main()
