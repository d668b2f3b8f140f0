"""Helpers that avoid repeated evaluation of large expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)


def apply_lambdas(value: Column, *lambdas: str) -> Column:
    """Apply SQL lambdas such as ``x -> x * x`` in sequence, evaluating each argument once per row."""
    values = array(value)
    for lambda_sql in lambdas:
        values = call_function("transform", values, expr(lambda_sql))
    return get(values, 0)
