"""Command-line entry point: ``python -m cohortgate.llm <job> <data folder> [options]``."""

import sys

from cohortgate import cli
from cohortgate.llm import queries

JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.document_fingerprints,
    queries.personal_data_spans,
    queries.source_mixture,
    queries.document_token_counts,
    queries.packed_sequences,
    queries.compressed_token_ids,
    queries.nearest_vectors,
    queries.whitened_embeddings,
    queries.benchmark_overlaps,
    queries.decontaminated_documents,
    queries.conversation_prefixes,
)

if __name__ == "__main__":
    sys.exit(cli.main(offered={job.__name__: job for job in JOBS}))
