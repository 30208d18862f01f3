"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so results are independent of Unicode version and locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), body)[0]


def indices(length: Column) -> Column:
    """Return an array of 0 to `length` - 1, or an empty array if `length` isn't positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())
