"""Query discovery. A query is a public function that takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "search.job",
    "search.queries",
    "logs.queries",
    "sources.queries",
    "warehouse.queries",
    "streaming.queries",
    "graph.queries",
    "plans.accounts",
    "plans.custom",
    "plans.enrichment",
    "plans.estimates",
    "plans.histories",
    "plans.matching",
    "plans.measures",
    "plans.prose",
    "plans.traffic",
    "plans.sales.channels",
    "plans.sales.orders",
    "plans.sales.parts",
    "plans.sales.revenue",
    "plans.sales.suppliers",
    "ml.queries.analysis",
    "ml.queries.classifiers",
    "ml.queries.clusters",
    "ml.queries.evaluation",
    "ml.queries.features",
    "ml.queries.recommendations",
    "ml.queries.regressors",
    "ml.queries.text",
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for module_name in QUERY_MODULES:
        module = importlib.import_module(f"shelfwise.{module_name}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and _is_query(member)
            ):
                queries[name] = member
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )
