"""Run a single operator on a full corpus table."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from missionlake.llm.jobs import JOBS
from missionlake.runtime.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m missionlake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the corpus's tables")
    parser.add_argument("result", help="a new folder for the job's result, as Parquet")
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="keep the token files or the archive in this folder",
    )
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    if options.out and "out" not in inspect.signature(job).parameters:
        parser.error(f"{options.job} writes no files of its own")
    job(
        get_session(), options.data_dir, **({"out": options.out} if options.out else {})
    ).write.parquet(options.result)


if __name__ == "__main__":
    main()
