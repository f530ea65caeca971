"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallymark.plans import (
    audits,
    consumer,
    ledger,
    line_stream,
    models,
    records,
    runs,
    text,
    topic_words,
    traffic,
)


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect public functions defined in `modules` that take `(spark, data_dir, ...)`."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs(
    text,
    line_stream,
    topic_words,
    records,
    consumer,
    ledger,
    audits,
    runs,
    traffic,
    models,
)
