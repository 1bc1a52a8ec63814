"""Discover the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    deliveries,
    feed,
    ledger,
    names,
    note_history,
    notes,
    predictions,
    report_streams,
    trending,
    wish_graph,
)

_MODULES = (
    names,
    deliveries,
    trending,
    wish_graph,
    feed,
    ledger,
    report_streams,
    notes,
    note_history,
    predictions,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
