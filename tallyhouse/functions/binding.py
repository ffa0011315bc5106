"""Bind values within column expressions to avoid repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or inside a lambda.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def once(value: Column) -> Column:
    """Wrap ``value`` so that selecting it blocks predicate pushdown.

    A filter pushed through a projection re-evaluates the projected expression for each
    reference. This hurts performance when the expression dominates the cost of the job.
    """
    return F.explode(F.array(value))
