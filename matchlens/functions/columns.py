"""Small combinators for building columns from lists of rules, metrics and fields."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.utils import get_active_spark_context


def reusable[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Memoise a column builder per active SparkContext.

    Every step of building a column is a JVM call, and streaming jobs build the same columns for each micro-batch.
    """
    cached_build = lru_cache(lambda _context, *args, **kwargs: build(*args, **kwargs))
    return wraps(build)(
        lambda *args, **kwargs: cached_build(
            get_active_spark_context(), *args, **kwargs
        )
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns, or null if any is null."""
    return reduce(operator.add, columns)


@reusable
def present(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(name) for name in names)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def first_match(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` branches."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def record(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct."""
    return inline(array(*structs))


def stack_columns(columns: Mapping[str, Column], name: str, value: str) -> Column:
    """Unpivot to one row per column, with its key in ``name`` and its value in ``value``.

    Unlike ``unpivot``, this preserves partitioning, so a downstream window or aggregation needs no extra shuffle.
    """
    return explode_structs(
        record(**{name: key, value: column}) for key, column in columns.items()
    )


def logistic(logit: Column) -> Column:
    """Convert a logit to a probability. Extreme values saturate to 0 or 1 without raising an error."""
    return 1 / (1 + exp(-logit))


@reusable
def checked_int(name: str) -> Column:
    """Cast the named column to int, failing the query on overflow regardless of ANSI mode."""
    int_value = col(name).try_cast("int")
    overflows = isnotnull(name) & int_value.isNull()
    return when(overflows, raise_error(f"{name} does not fit an int")).otherwise(
        int_value
    )
