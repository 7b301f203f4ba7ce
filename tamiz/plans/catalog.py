"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tamiz.plans import (
    comparison,
    datasets,
    features,
    insights,
    naive_bayes,
    neural,
    quality,
    scoring,
    streams,
    topics,
)

JOB_MODULES = (
    datasets,
    quality,
    features,
    naive_bayes,
    neural,
    topics,
    comparison,
    scoring,
    insights,
    streams,
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member) and not name.startswith("_")
}
