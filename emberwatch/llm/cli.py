"""Corpus CLI: ``python -m emberwatch.llm <job> <data folder> <output folder> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from emberwatch.llm import jobs
from emberwatch.session import start_session
from emberwatch.sources.scratch import scratch_scope
from emberwatch.sources.store import Workspace

JOBS = (
    jobs.archive_pages,
    jobs.identify_languages,
    jobs.find_exact_copies,
    jobs.find_near_copies,
    jobs.cut_repeated_sentences,
    jobs.cut_repeated_substrings,
    jobs.find_benchmark_leaks,
    jobs.encode_documents,
    jobs.update_token_totals,
    jobs.shard_documents,
)

# Each option is exposed only for jobs whose function has a parameter of the same name.
_OPTIONS = {
    "similarity": {
        "type": float,
        "help": "least Jaccard similarity of two near copies",
    },
    "length": {
        "type": int,
        "help": "bytes in the shortest repeated string that is cut",
    },
    "shards": {"type": int, "help": "number of shards"},
    "seed": {"type": int, "help": "seed of the shuffle"},
    "tokenizer_dir": {
        "help": "folder of the vocabulary files, in place of TOKENIZER_DIR"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberwatch.llm", description="Text corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("output_dir", help="folder for stored results")
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                option = "--" + name.replace("_", "-")
                subparser.add_argument(
                    option, default=parameter.default, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result under the job name, and print the row count and output path."""
    options = vars(build_parser().parse_args(argv))
    job, spark = options.pop("job"), start_session()
    workspace = Workspace(spark, options["output_dir"])
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    with scratch_scope():
        result_df = workspace.replace(job.__name__, job(spark, **options))
    print(f"{result_df.count()} rows in {workspace.path(job.__name__)}")
