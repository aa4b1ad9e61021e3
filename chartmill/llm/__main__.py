"""Run a predefined job: `python -m chartmill.llm JOB INPUTS OUTPUT`."""

import argparse
from collections.abc import Sequence

from chartmill.llm.queries import JOBS
from chartmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its full result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "chartmill.llm", description="Prepare training data."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("inputs", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
