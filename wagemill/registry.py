"""Query registry. A query takes a SparkSession and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import wagemill.models.feature_queries
import wagemill.models.queries
import wagemill.operators.queries
import wagemill.plans.queries
import wagemill.reports.queries
import wagemill.sources.queries
import wagemill.streaming.queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    wagemill.plans.queries,
    wagemill.streaming.queries,
    wagemill.reports.queries,
    wagemill.models.queries,
    wagemill.models.feature_queries,
    wagemill.operators.queries,
    wagemill.sources.queries,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
