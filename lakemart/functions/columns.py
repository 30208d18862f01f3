"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import cache, reduce, wraps
from operator import and_, or_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by exact name, for external names that may contain dots or backticks."""
    return F.expr(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def evaluate_once(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into each downstream filter that uses it.

    The result is a generator expression, so use at most one per projection.
    """
    return F.explode(F.array(expr))


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext, as large ones take thousands of JVM calls."""

    @cache
    def build_cached(spark_context: SparkContext, *args):
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))
