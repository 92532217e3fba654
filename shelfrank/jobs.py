"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import (
    audits,
    bootstrap,
    estimates,
    evaluation,
    feedback,
    insights,
    learning,
    maintenance,
    named,
    ranking,
    requests,
    rounds,
)
from shelfrank.streaming import jobs as streams

_MODULES = (
    rounds,
    named,
    ranking,
    learning,
    feedback,
    maintenance,
    bootstrap,
    requests,
    insights,
    evaluation,
    audits,
    estimates,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}
