"""``python -m tastegraph.llm JOB --data FOLDER --output FOLDER`` runs one corpus job and writes its result."""

import argparse

from tastegraph import build_session, scratch_scope
from tastegraph.llm.jobs import JOBS

if __name__ == "__main__":
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="tastegraph.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder with the tables, each at <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args()

    spark = build_session()
    with scratch_scope(spark):
        jobs[args.job](spark, args.data).write.parquet(args.output)
