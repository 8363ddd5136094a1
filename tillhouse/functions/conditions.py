"""Helpers for combining boolean Column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def first_match(conditions: dict[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or `otherwise`."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def null_safe_equals(struct_name: str, columns: Iterable[str]) -> Column:
    """Build a null-safe equality condition between `columns` and the same-named fields of `struct_name`."""
    return all_of(
        F.col(name).eqNullSafe(F.col(f"{struct_name}.{name}")) for name in columns
    )
