"""`python -m orderloom.llm` runs one of the text jobs."""

from orderloom.cli import main
from orderloom.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.document_shards,
    queries.packed_sequences,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.repeated_lines,
    queries.page_texts,
    queries.repeated_substrings,
    queries.nearest_embeddings,
    queries.conversation_digests,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
