"""Run one corpus job: ``python -m reelrank.llm JOB DATA_DIR RESULT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelrank.llm import jobs
from reelrank.session import create_session
from reelrank.sources.scratch import scratch_scope

_JOBS = {
    job.__name__: job
    for job in (
        jobs.repeated_strings,
        jobs.token_stream,
        jobs.file_licenses,
        jobs.near_duplicates,
        jobs.benchmark_overlap,
        jobs.quality_verdicts,
        jobs.source_mix,
        jobs.token_counts,
        jobs.toxicity_scores,
        jobs.personal_data_spans,
        jobs.repeating_runs,
        jobs.vector_codes,
        jobs.secret_spans,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the job's report to ``RESULT/report``, and any token files to ``RESULT/tokens``."""
    parser = argparse.ArgumentParser(prog="reelrank.llm", description=main.__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("result", help="a new folder for what the job makes")
    args = parser.parse_args(arguments)
    job, spark = _JOBS[args.job], create_session()
    options = (
        {"output_dir": f"{args.result}/tokens"} if job is jobs.token_stream else {}
    )
    with scratch_scope():
        job(spark, args.data_dir, **options).write.parquet(f"{args.result}/report")


if __name__ == "__main__":
    main()
