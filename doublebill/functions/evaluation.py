"""Optimizer barriers that fix where an expression is evaluated. Both are single-row generators."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, raise_error, when


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark inlines a plain projection into every filter on it."""
    return explode(array(value))


def assert_condition(condition: Column, message: Column) -> Column:
    """Return a column that fails the job if a row violates ``condition``, even when unused.

    Spark would prune an unused projection, for example under ``count()``, and would push a filter
    down below joins that are meant to remove the invalid rows first.
    """
    return explode(when(condition, array(lit(True))).otherwise(raise_error(message)))
