"""CLI entry point: `python -m flowwarden.llm JOB DATA_DIR [settings]`."""

from flowwarden import cli
from flowwarden.llm import (
    chat,
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    pieces,
    quality,
    repair,
    sharding,
    token_counts,
    top_k,
    toxicity,
    whitening,
)

JOBS = cli.discover_jobs(
    *(main_text, quality, toxicity, near_duplicates, decontamination, mixing, sharding),
    *(token_counts, pieces, repair, chat, top_k, whitening),
)

if __name__ == "__main__":
    cli.main(jobs=JOBS)
