"""Column expressions for conditional logic, value mapping and bucketing."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def case_when(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from (condition, result) pairs, falling back to ``default``."""
    if not cases:
        return lit(default)
    expr = when(*cases[0])
    for condition, result in cases[1:]:
        expr = expr.when(condition, result)
    return expr.otherwise(default)


def map_values(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in a small mapping, returning ``default`` for null or unmapped values."""
    return case_when(
        [(value == key, result) for key, result in mapping.items()], default
    )


def bucketize(value: Column, upper_bounds: Mapping[float, Any], default: Any) -> Column:
    """Return the label of the first bound above ``value``, or ``default`` if null or unmatched."""
    return case_when(
        [(value < bound, label) for bound, label in upper_bounds.items()], default
    )


def is_true(condition: Column) -> Column:
    """Coalesce a nullable ``condition`` to false."""
    return coalesce(condition, lit(False))
