"""Run one corpus job over a folder of tables, and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import plans
from shelfcast.session import get_session

JOBS = (
    plans.page_texts,
    plans.document_languages,
    plans.quality_scores,
    plans.simhash_duplicates,
    plans.embedding_duplicates,
    plans.document_fingerprints,
    plans.secret_spans,
    plans.source_mix,
    plans.packed_sequences,
    plans.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("result", help="Parquet table to write")
    args = parser.parse_args(argv)
    jobs[args.job](get_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
