"""CLI for running jobs by name. Options are generated from job signatures to keep the two in sync."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from typing import Any, get_type_hints

from visatide.catalog import get_jobs
from visatide.plans.eoi.records import Selection
from visatide.plans.releases.delivery import ROW_LIMIT
from visatide.session import build_session, local_session
from visatide.workspace import clearing_steps

_OPTION_STYLES: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[int | str]: {
        "nargs": "*",
        "type": lambda value: int(value) if value.isdecimal() else value,
    },
}

# Help text for shared options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "output_dir": "folder for what the job writes; without it, a new one in the shared folder",
    "landing_dir": "folder with one subfolder of landed Parquet files per table",
    "occupation": "search term for the occupation's code or name",
    "point": "points, exactly as they are written",
    "nominated_state": "search term for the state",
    "visa_type": "search term for the visa",
    "months": "months as MM/YYYY; all if none are given",
    "run_date": "day of the run as YYYY-MM-DD",
    "months_to_check": "number of release months to look back over",
    "row_limit": "most rows per file",
    "as_csv": "write CSV, which a spreadsheet can open, instead of Parquet",
    "zip_folder": "folder of zip files to read instead of the table of archives",
    "html_folder": "folder of saved HTML files to read instead of the table of pages",
    "saved_model": "folder of a model to score with instead of training one",
}


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run the job specified on the command line, then write its result to Parquet or show the first rows."""
    available = available or get_jobs()
    options = vars(build_parser(available).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = available[options.pop("job")]
    result_path = options.pop("result")
    cores = options.pop("local_cores")
    with clearing_steps():
        result_df = job(
            local_session(cores) if cores else build_session(),
            options.pop("data_dir"),
            **options,
        )
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(truncate=60)


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="visatide", description="Run a job on a folder of collected tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (available or get_jobs()).items():
        description = job.__doc__.replace("``", "")
        _add_options(
            subparsers.add_parser(
                name,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder of collected tables")
    parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many cores, with settings for one machine",
    )
    type_hints = get_type_hints(job)
    cli_defaults = _get_cli_defaults()
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = cli_defaults.get(name, parameter.default)
        help_text = _OPTION_HELP.get(name, "") + (
            "" if default in (None, ()) else " (default: %(default)s)"
        )
        parser.add_argument(
            flag, default=default, help=help_text, **_OPTION_STYLES[type_hints[name]]
        )


def _get_cli_defaults() -> dict[str, Any]:
    """Return CLI overrides for the jobs' example defaults: no filters, today's date and the full per-file row limit."""
    return {**asdict(Selection()), "run_date": date.today(), "row_limit": ROW_LIMIT}
