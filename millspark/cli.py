"""Run a job from the command line. Options are generated from the job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

import millspark
from millspark.functions.timestamps import naive_utc
from millspark.operators.checks import DataTestError
from millspark.plans.file_ingestion import load_signal_lake, refresh_lake_lookback
from millspark.plans.lake_upkeep import compact_signal_lake
from millspark.plans.shift_snapshot import StaleRunError
from millspark.session import build_session
from millspark.sources.lake import read_signals
from millspark.sources.plant import SchemaError
from millspark.streaming.runtime import Pace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame | StreamingQuery]


def timestamp(text: str) -> datetime:
    return naive_utc(datetime.fromisoformat(text))


# argparse settings by parameter type. Parameters of other types can only be passed from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    datetime: {"type": timestamp},
    Collection[int]: {"type": int, "nargs": "+"},
}


def find_package_jobs(package: str) -> dict[str, Job]:
    """Discover a package's `run_<name>` jobs (keyed by `<name>`) and `start_<name>` streams."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if (
                name.startswith(("run_", "start_"))
                and "spark" in inspect.signature(job).parameters
            ):
                jobs[name.removeprefix("run_")] = job
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return the signal lake jobs and the jobs discovered in the mill subpackages."""
    lake_jobs = (
        load_signal_lake,
        refresh_lake_lookback,
        compact_signal_lake,
        read_signals,
    )
    jobs = {job.__name__: job for job in lake_jobs}
    for package in (
        "audits",
        "learning",
        "plans",
        "reports",
        "signals",
        "streaming",
        "warehouse",
    ):
        jobs |= find_package_jobs(f"millspark.{package}")
    return jobs


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        subparser.add_argument(
            "--interval", help="such as '1 minute'; default: until caught up"
        )
        subparser.add_argument(
            "--max-files", type=int, help="most files per micro-batch"
        )
        return
    annotation = parameter.annotation
    param_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    argparse_kwargs = next(
        (
            _ARGPARSE_KWARGS_BY_TYPE[t]
            for t in param_types
            if t in _ARGPARSE_KWARGS_BY_TYPE
        ),
        None,
    )
    if argparse_kwargs is not None:
        required = parameter.default is parameter.empty
        help_text = (
            None
            if required or not parameter.default
            else f"default: {parameter.default}"
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag, required=required, help=help_text, **argparse_kwargs
        )


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millspark", description=millspark.__doc__)
    parser.add_argument(
        "--master", help="such as local[4]; default: as Spark is configured"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the result; default: print it"
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run a job and return the exit code: 1 if it rejected its input or failed a data test."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("millspark").setLevel(logging.INFO)
    jobs = jobs or find_jobs()
    options = vars(_parser(jobs).parse_args(argv))
    name, master, output = (
        options.pop(key, None) for key in ("job", "master", "output")
    )
    if trigger_options := {
        key: options.pop(key) for key in ("interval", "max_files") if key in options
    }:
        options["pace"] = Pace(**trigger_options)

    try:
        result = jobs[name](build_session(f"millspark {name}", master), **options)
    except (DataTestError, SchemaError, StaleRunError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return 0
