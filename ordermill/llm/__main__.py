"""Run a ready-made corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from ordermill.llm import queries
from ordermill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_grades,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.simhash_components,
        queries.language_model_scores,
        queries.embedding_neighbours,
        queries.sentence_piece_ids,
        queries.stored_tokens,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ordermill.llm",
        description=__doc__,
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("folder", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
