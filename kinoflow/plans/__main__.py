"""Run one job: ``python -m kinoflow.plans NAME INPUT_FOLDER OUTPUT_PATH``."""

from __future__ import annotations

import argparse

from kinoflow.plans import find_job, jobs
from kinoflow.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("name", help="job name; 'list' prints the available jobs")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    if args.name == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = build_session(args.master)
    result = find_job(args.name)(spark, args.input_folder)
    result.write.mode("overwrite").parquet(args.output_path)


if __name__ == "__main__":
    main()
