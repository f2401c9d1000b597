"""All named queries. Each takes a session and a folder of ``<table>.parquet`` files."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quizcrate.jobs import queries as job_queries
from quizcrate.models import queries as model_queries
from quizcrate.plans import queries as plan_queries
from quizcrate.plans import steps

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that the modules define, in the order of their definition."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    return collect_queries(job_queries, plan_queries, model_queries, steps)
