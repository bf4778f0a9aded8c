"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)


def built_once(build: Callable) -> Callable:
    """Memoize the expressions returned by `build`, keyed by its arguments and the active SparkContext.

    Building a large expression takes about a thousand JVM calls, so repeated runs and micro-batches reuse the result.
    """
    cached_build = lru_cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Without this binding, an expression used inside a higher-order function is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(name: str) -> Column:
    """Explode a computed array column into one row per struct.

    For a bare column reference, Spark infers a non-empty filter and pushes it down, which evaluates the array
    two more times. Wrapping the column in an expression prevents this.
    """
    return inline(concat(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_case(
    cases: Iterable[tuple[Column, Column | str]], data_type: str = "string"
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs, returning the first matching value or null."""
    initial = when(lit(False), lit(None).cast(data_type))
    return reduce(lambda acc, case: acc.when(*case), cases, initial)
