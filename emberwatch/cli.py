"""Command-line interface: ``python -m emberwatch <job> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from emberwatch.jobs import JOBS
from emberwatch.operators.classifiers import TrainingError
from emberwatch.operators.validation import GateError
from emberwatch.plans.cohort import MODELS
from emberwatch.plans.rules import ModelSettings
from emberwatch.schema import INPUT_TABLES
from emberwatch.session import start_session
from emberwatch.sources.inputs import Inputs, SchemaError
from emberwatch.sources.store import Workspace

log = logging.getLogger("emberwatch")


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def burn_rate(text: str) -> Decimal:
    if not 0 <= float(text) <= 1:
        raise ValueError(text)
    return Decimal(text)


def row_bound(text: str) -> int | None:
    return None if text == "all" else int(text)


def named_source(text: str) -> tuple[str, str]:
    table, _, source = text.partition("=")
    if table not in INPUT_TABLES or not source:
        raise ValueError(text)
    return table, source


_ARGUMENT_HELP = {
    "data_dir": "folder that holds the input tables",
    "csv_path": "clean CSV file, or a folder of them",
    "raw_name": "catalog name of the raw table",
    "clean_name": "catalog name of the clean table",
}

# Each option is exposed only for jobs whose function has a parameter of the same name.
_OPTIONS = {
    "threshold": {
        "type": burn_rate,
        "help": "burn rate from which an employee is at high risk",
    },
    "seed": {"type": int, "help": "seed of every random draw"},
    "model": {"choices": list(MODELS), "help": "classifier behind the predictions"},
    "strict": {
        "action": "store_true",
        "help": "fail if the clean table does not pass a gate",
    },
    "catalog_name": {"help": "catalog view to point at the new table"},
    "cutoff": {"type": instant, "help": "train on outcomes before this time"},
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
    "delivered_files": {
        "help": "folder of delivered CSV files, in place of source_lines"
    },
}

# Jobs that take ``ModelSettings`` expose all of these options.
_SETTING_OPTIONS = {
    "test_share": {
        "type": float,
        "help": "share of the employees held out for testing",
    },
    "max_depth": {"type": int, "help": "depth of the forest's trees"},
    "trees": {"type": int, "help": "number of trees in the forest"},
    "tree_depth": {"type": int, "help": "depth of the single decision tree"},
    "max_training_rows": {
        "type": row_bound,
        "help": "most rows to fit a forest on, or 'all'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberwatch", description="Workforce burnout analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(subparser, inspect.signature(job).parameters)
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    def add_option(name: str, default: object, option_kwargs: dict) -> None:
        subparser.add_argument(
            "--" + name.replace("_", "-"), default=default, **option_kwargs
        )

    subparser.add_argument("--output-dir", help="folder for stored results")
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    for name, parameter in parameters.items():
        if name in _ARGUMENT_HELP:
            subparser.add_argument(name, help=_ARGUMENT_HELP[name])
        elif name in _OPTIONS:
            add_option(name, parameter.default, _OPTIONS[name])
        elif name == "settings":
            for setting, option_kwargs in _SETTING_OPTIONS.items():
                add_option(setting, getattr(parameter.default, setting), option_kwargs)
    if "data_dir" in parameters:
        subparser.add_argument(
            "--input",
            type=named_source,
            action="append",
            metavar="TABLE=SOURCE",
            help="take a table from a path or from catalog:NAME instead of the data folder",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its first rows. Return 1 if the data is missing or fails a check."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    job = JOBS[job_name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    result_dir = None if job_writes_output else options.pop("output_dir")
    if input_overrides := options.pop("input", None):
        options["data_dir"] = Inputs(options["data_dir"], dict(input_overrides))
    if _SETTING_OPTIONS.keys() <= options.keys():
        options["settings"] = ModelSettings(
            **{key: options.pop(key) for key in _SETTING_OPTIONS}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, SchemaError, GateError, TrainingError) as error:
        log.error("%s stopped: %s", job_name, error)
        return 1
    if result_dir:
        result_df = Workspace(spark, result_dir).replace(job_name, result_df)
    result_df.show(rows_to_show, truncate=60)
    return 0
