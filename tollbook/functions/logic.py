"""Small helpers for conditions, conditional sums and literals."""

import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deep nesting with thousands of them."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def sum_if(column: str, condition: Column) -> Column:
    """Sum `column` over the rows matching `condition`. Other rows contribute 0."""
    return F.sum(when(condition, col(column)).otherwise(0))


def ratio_margin(count: Column, total: Column, threshold: Fraction) -> Column:
    """Return a value with the sign of `count / total - threshold`, using integers for an exact comparison."""
    return count * threshold.denominator - total * threshold.numerator


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls made by `lit`."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
