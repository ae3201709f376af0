"""Run one zone job from a scheduler: ``python -m cinderlake silver.fires --curated <folder>``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from cinderlake.plans.jobs import JOB_NAMES, run_job
from cinderlake.session import build_session
from cinderlake.storage.layout import DEFAULT_GRAIN, GRAINS, Lakehouse


def parse_options(argv: Sequence[str] | None = None) -> dict:
    """Parse the job name and its options, rejecting options that belong to another job."""
    parser = argparse.ArgumentParser(prog="cinderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    bronze, silver, gold = map(subparsers.add_parser, JOB_NAMES)
    for job in (bronze, silver, gold):
        job.add_argument(
            "--curated", required=True, help="the folder of the stored tables"
        )
        job.add_argument(
            "--grain",
            choices=GRAINS,
            default=DEFAULT_GRAIN,
            help="the size of event-date partitions",
        )
        job.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    for job in (bronze, gold):
        job.add_argument(
            "--max-files-per-batch",
            type=int,
            help="record progress after this many input files",
        )
    for job in (silver, gold):
        job.add_argument(
            "--no-upkeep", dest="upkeep", action="store_false", help="skip compaction"
        )
    bronze.add_argument("--raw", required=True, help="the folder above fires/<day>/in")
    bronze.add_argument(
        "--previous-days", type=int, help="look only this many days back"
    )
    bronze.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to look back from, by default today",
    )
    bronze.add_argument(
        "--escape", default='"', help="what precedes a quote inside a quoted field"
    )
    silver.add_argument(
        "--strict", action="store_true", help="fail on an impossible date"
    )
    silver.add_argument(
        "--roll-over", action="store_true", help="let fires end in the next year"
    )
    silver.add_argument(
        "--max-days-per-merge",
        type=int,
        help="merge a backlog this many deliveries at a time",
    )
    return vars(parser.parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = parse_options(argv)
    logging.basicConfig()
    logging.getLogger("cinderlake").setLevel(logging.INFO)
    spark = build_session(f"cinderlake {options['job']}", options.pop("master"))
    lake = Lakehouse(options.pop("curated"), options.pop("grain"))
    run_job(spark, options.pop("job"), options.pop("raw", None), lake, **options)


if __name__ == "__main__":
    main()
