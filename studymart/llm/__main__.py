"""Run a corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from studymart.llm.jobs import JOBS
from studymart.session import build_session
from studymart.sources.scratch import ScratchScope


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(f"  {name:25}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "python -m studymart.llm",
        description=__doc__,
        epilog=job_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--sources", required=True, help="folder of the tables")
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to as Parquet"
    )
    args = parser.parse_args(argv)
    with ScratchScope():
        JOBS[args.job](build_session(), args.sources).write.parquet(args.output)


if __name__ == "__main__":
    main()
