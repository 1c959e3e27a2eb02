"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termloom.jobs import (
    documents,
    filtering,
    indexes,
    logs,
    matching,
    ranking,
    requests,
    streams,
    tuning,
)

DEFAULT_JOB = "search_documents"

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        documents,
        indexes,
        matching,
        filtering,
        ranking,
        requests,
        logs,
        tuning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
