"""CLI for the corpus jobs: ``python -m roadtick.llm JOB --tables IN --output OUT``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from roadtick.llm import jobs
from roadtick.session import build_session

_JOBS = (
    jobs.extract_articles,
    jobs.identify_languages,
    jobs.group_near_duplicates,
    jobs.flag_benchmark_leaks,
    jobs.score_toxicity,
    jobs.score_likelihood,
    jobs.mix_documents,
    jobs.shard_documents,
    jobs.nearest_embeddings,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job over a folder of tables, and write its result as Parquet to a new folder."""
    options = vars(_parser().parse_args(arguments))
    job, tables_dir, output_dir = (
        options.pop(name) for name in ("job", "tables", "output")
    )
    job(build_session(), tables_dir, **options).write.parquet(output_dir)


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser("roadtick.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            is_path = parameter.annotation == str | None
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=str if is_path else json.loads,
                default=parameter.default,
                metavar="PATH" if is_path else "JSON",
                help="default: %(default)s",
            )
    return parser
