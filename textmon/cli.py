"""Run one job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from types import ModuleType

from textmon.jobs import JOB_MODULES, discover_jobs, build_job_arguments
from textmon.session import build_session


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(prog="textmon", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        parameters = list(inspect.signature(job).parameters.values())[2:]
        defaults = [
            str(parameter.replace(annotation=parameter.empty))
            for parameter in parameters
        ]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            epilog="\n  ".join(["settings:", *defaults]),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser)

    options = parser.parse_args(argv)
    job = jobs[options.job]
    try:
        job_kwargs = build_job_arguments(job, _load_settings(options))
        inspect.signature(job).bind(None, options.data_dir, **job_kwargs)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("textmon").setLevel(logging.INFO)
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(options.show)


def _add_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--out-dir", help="where the job keeps its tables, reports and state"
    )
    parser.add_argument("--config", type=Path, help="a JSON file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one setting, such as settings.tfidf.max_terms=5000; wins over --config",
    )
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="else print this many rows of it"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def _load_settings(options: argparse.Namespace) -> dict:
    settings = json.loads(options.config.read_text()) if options.config else {}
    if options.out_dir:
        settings["out_dir"] = options.out_dir
    for override in options.set:
        key_path, _, raw_value = override.partition("=")
        *parent_keys, key = key_path.split(".")
        section = settings
        for parent_key in parent_keys:
            section = section.setdefault(parent_key, {})
        try:
            section[key] = json.loads(raw_value)
        except json.JSONDecodeError:
            section[key] = raw_value
    return settings
