"""Apply one corpus operator to the tables in a folder and write its result as Parquet."""

import argparse

from fleetlens.llm import queries
from fleetlens.session import build_session

COMMANDS = {
    "archive-check": queries.warc_round_trip,
    "extract": queries.page_texts,
    "line-rules": queries.quality_rule_verdicts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "perplexity": queries.language_model_scores,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data_report,
    "pack": queries.packed_pieces,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fleetlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "corpus", help="folder that holds the tables, each as <table>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    COMMANDS[options.command](build_session(), options.corpus).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
