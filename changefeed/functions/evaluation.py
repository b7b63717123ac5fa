"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row when selected.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would parse the same text
    repeatedly. These filters can't be pushed below a generator, and this generator yields exactly one row.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. In and around lambdas, Spark otherwise recomputes it per use."""
    return transform(array(expr), lambda x: func(x))[0]
