"""Predefined jobs. Each takes ``(spark, data_dir)``, reads the stored tables and returns a result.

Jobs that write tables also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. A streaming job rerun with the same ``output`` resumes where it left off.

If a job's result can be expressed in plain SQL, the equivalent DuckDB query follows the job as
``<JOB>_SQL``. The tests check that both return the same result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bazaargraph.plans import (
    algorithms,
    baskets,
    behaviour,
    dashboard,
    estimates,
    graph,
    history,
    ingestion,
    moderation,
    predictions,
    reports,
    upserts,
    windows,
)

_MODULES = (
    ingestion,
    windows,
    graph,
    history,
    dashboard,
    upserts,
    behaviour,
    reports,
    baskets,
    moderation,
    algorithms,
    estimates,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
