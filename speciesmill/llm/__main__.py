"""CLI entry point for the corpus jobs: `python -m speciesmill.llm JOB --tables FOLDER [--output FOLDER]`."""

import sys

from speciesmill.cli import main
from speciesmill.llm import queries

JOBS = (
    queries.secret_scan,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.bpe_round_trip,
    queries.token_shards,
    queries.page_texts,
    queries.embedding_duplicates,
    queries.deduplicated_lines,
    queries.simhash_duplicates,
    queries.packed_pieces,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
