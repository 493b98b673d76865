"""Run any job from the command line: ``python -m adwinnow JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from adwinnow.plans.catalog import jobs
from adwinnow.session import get_or_create_session
from adwinnow.settings import DEFAULTS, Settings

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_RESULT_FORMATS = ("parquet", "orc", "json", "csv")

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MMZ"},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def build_parser(
    registry: JobRegistry, program: str = "adwinnow"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(registry.items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--result", help="new folder for the rows; else some are shown"
        )
        command.add_argument("--format", default="parquet", choices=_RESULT_FORMATS)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "settings":
                command.add_argument(
                    "--settings", type=Path, help="TOML file of changed settings"
                )
                command.add_argument(
                    "--today", help="day to report on", **_OPTION_TYPES["date"]
                )
            else:
                option_kwargs = _OPTION_TYPES[
                    parameter.annotation.removesuffix(" | None")
                ]
                option = "--" + parameter.name.replace("_", "-")
                command.add_argument(option, default=parameter.default, **option_kwargs)
    return parser


def load_settings(path: Path | None, today: date | None) -> Settings:
    overrides = (
        tomllib.loads(path.read_text(encoding="utf-8"), parse_float=Decimal)
        if path
        else {}
    )
    return DEFAULTS.updated({**overrides, "today": today} if today else overrides)


def main(argv: Sequence[str] | None = None) -> None:
    run_job_cli(jobs(), "adwinnow", argv)


def run_job_cli(
    registry: JobRegistry, program: str, argv: Sequence[str] | None = None
) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    parser = build_parser(registry, program)
    options = vars(parser.parse_args(argv))
    job, result_path, result_format = (
        options.pop(name) for name in ("job", "result", "format")
    )
    if "settings" in options:
        try:
            options["settings"] = load_settings(
                options["settings"], options.pop("today")
            )
        except (OSError, TypeError, ValueError) as error:
            parser.exit(2, f"{parser.prog}: error: --settings: {error}\n")
    result_df = registry[job](
        get_or_create_session(), options.pop("data_dir"), **options
    )
    if result_path:
        result_df.write.format(result_format).option("header", True).save(result_path)
    else:
        result_df.show(truncate=40)
