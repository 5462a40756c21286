"""Run any job from the command line: ``python -m clickyield JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

import clickyield
from clickyield import plans
from clickyield.learning.params import AUC, AVERAGE_PRECISION, BoostingParams, Metric
from clickyield.operators.statistics import Feature
from clickyield.session import build_session

_METRICS = {"auc": AUC, "average_precision": AVERAGE_PRECISION}


def _feature(text: str) -> Feature:
    return Feature(**json.loads(text))


def _metric(name: str) -> Metric:
    if name not in _METRICS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(_METRICS)}")
    return _METRICS[name]


def _get_argument_kwargs(param: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs based on the first type in the parameter's annotation."""

    def parse_overrides(text: str) -> BoostingParams:
        return replace(param.default, **json.loads(text))

    kwargs_by_type = {
        "bool": {"action": argparse.BooleanOptionalAction},
        "float": {"type": float},
        "int": {"type": int},
        "str": {},
        "BoostingParams": {"type": parse_overrides, "metavar": "JSON"},
        "Metric": {"type": _metric},
        "Sequence[Feature]": {"type": _feature, "nargs": "+", "metavar": "JSON"},
        "Sequence[str]": {"nargs": "+"},
    }
    return kwargs_by_type[param.annotation.split(" | ")[0]]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``clickyield.plans`` functions taking ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_args = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_args
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="clickyield", description=clickyield.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                required=param.name == "output_dir",
                help=None if param.default is None else "default: %(default)s",
                **_get_argument_kwargs(param),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, log its reports, and save or show the resulting DataFrame."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickyield").setLevel(logging.INFO)
    result_df = job(build_session(f"clickyield {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
