"""Run one corpus operator over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from feedsift.llm import plans
from feedsift.scratch import temporary_results
from feedsift.session import get_session

PLANS = (
    plans.main_texts,
    plans.languages,
    plans.quality_verdicts,
    plans.near_duplicates,
    plans.deduplicated_passages,
    plans.secret_findings,
    plans.source_mix,
    plans.token_counts,
    plans.piece_encodings,
    plans.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__.replace("_", "-"), help=plan.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    with temporary_results():
        spark = get_session(f"feedsift {args.plan.__name__}")
        args.plan(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
