"""Registry of built-in queries, keyed by name.

Each query takes a session and an input directory and returns a DataFrame. Queries that write tables
also take an ``output`` directory, which defaults to a new one in the cluster's shared directory.
"""

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from forecourt.plans.identity import queries as identity
from forecourt.plans.ingest import queries as ingest
from forecourt.plans.integrity import queries as integrity
from forecourt.plans.learning import queries as learning
from forecourt.plans.loads import queries as loads
from forecourt.plans.profiling import queries as profiling
from forecourt.plans.reports import queries as reports
from forecourt.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        loads,
        reports,
        integrity,
        profiling,
        identity,
        learning,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_options(query: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return a query's keyword-only options, such as the report year, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def writes_tables(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query takes an ``output`` directory."""
    return "output" in inspect.signature(query).parameters
