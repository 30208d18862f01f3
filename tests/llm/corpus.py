"""Small synthetic corpora for testing the text operators."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.runtime import create_small_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "size",
    "document",
    "line",
    "place",
    "shard",
    "_working_0",
    "a.b",
)


def documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(rng: Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def index_by_id(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    values_by_id = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples, using a null-safe sort."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
