"""Let bindings for expensive subexpressions in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced.

    Spark doesn't eliminate common subexpressions across ``CASE`` branches.
    """
    return transform(array(value), lambda x: body(x))[0]
