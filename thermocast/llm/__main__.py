"""Run one corpus job: ``python -m thermocast.llm JOB --data-dir TABLES --export RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from thermocast.llm import jobs
from thermocast.session import get_session

JOBS = (
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.personal_data,
    jobs.document_token_counts,
    jobs.source_mixture,
    jobs.packed_documents,
    jobs.document_shards,
    jobs.largest_inner_products,
    jobs.nearest_neighbours,
    jobs.archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and write its result as Parquet. Job parameters are exposed as CLI options."""
    parser = argparse.ArgumentParser(
        prog="thermocast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of the input tables, each as <name>.parquet",
        )
        subparser.add_argument(
            "--export", required=True, help="new folder for the result"
        )
        for name, param in list(inspect.signature(job).parameters.items())[2:]:
            arg_type = str if param.default is None else type(param.default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=param.default
            )
    options = vars(parser.parse_args(argv))
    job, data_dir, export_dir = (
        options.pop(name) for name in ("job", "data_dir", "export")
    )
    job(get_session(f"thermocast {job.__name__}"), data_dir, **options).write.parquet(
        export_dir
    )


if __name__ == "__main__":
    main()
